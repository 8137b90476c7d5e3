"""Clustering checked by brute force; the estimator checked on held-out published cells."""

import os

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from statstar.functions.keys import null_safe_hash
from statstar.operators.cells import current_cells
from statstar.plans.models import (cluster_series, estimate, estimation_features, series_shapes,
                                   train_estimator)
from statstar.schema import ADDRESS_COLUMNS, SERIES_COLUMNS


def test_kmeans_assigns_each_series_to_its_nearest_centre(spark, sf01):
    cells = current_cells(spark.read.parquet(os.path.join(sf01, "observations.parquet")))
    assigned, model = cluster_series(cells, k=5, seed=3)
    centres = np.array([list(c) for c in model.clusterCenters()])
    shapes = series_shapes(cells).select(*[F.col(c).alias(f"s_{c}") for c in SERIES_COLUMNS],
                                         vector_to_array("features").alias("f"))
    cond = [F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in SERIES_COLUMNS]
    joined = assigned.join(shapes, cond).select("cluster", "f", "distance").collect()
    assert joined
    for row in joined:
        d = np.linalg.norm(centres - np.array(row.f), axis=1)
        assert d[row.cluster] <= d.min() + 1e-9
        assert abs(d[row.cluster] - row.distance) < 1e-9
    again, _ = cluster_series(cells, k=5, seed=3)
    assert sorted(r.cluster for r in again.collect()) == sorted(r.cluster for r in assigned.collect())


def test_estimator_beats_peer_mean_on_held_out_cells(spark, sf01):
    feats = estimation_features(*(spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("observations", "positions")))
    u = F.pmod(null_safe_hash(F.lit(11), *ADDRESS_COLUMNS), F.lit(100))
    published = feats.where(F.col("label").isNotNull() & ~F.col("withheld")).withColumn("_u", u).cache()
    train, test = published.where("_u >= 20"), published.where("_u < 20")
    model = train_estimator(train)
    scored = estimate(model, test)
    fallback = train.agg(F.avg("label")).first()[0]
    err = scored.select(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.coalesce("peer_mean", F.lit(fallback)) - F.col("label"))).alias("peer")).first()
    assert err.model < err.peer


def test_cells_that_trees_cannot_tell_apart_are_one_training_row(spark, sf001, monkeypatch):
    feats = estimation_features(*(spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("observations", "positions"))).cache()
    seen, fit = [], GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, rows: seen.append(rows.agg(F.count("label"), F.sum("cells")).first()) or fit(self, rows))
    for rows in (feats, feats.union(feats).union(feats)):
        train_estimator(rows, max_iter=1)
    published = feats.where(F.col("label").isNotNull() & ~F.col("withheld")).count()
    assert [cells for _, cells in seen] == [published, 3 * published]
    assert seen[1][0] < 1.2 * seen[0][0]


def test_one_mistyped_year_adds_one_element(spark, sf001):
    observations = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    mistyped = observations.limit(1).withColumn("year_id", F.lit("9999"))  # made up for the test
    sizes = [series_shapes(current_cells(rows)).select(F.size(vector_to_array("features")).alias("n")).first().n
             for rows in (observations, observations.union(mistyped))]
    assert sizes[1] == sizes[0] + 1
