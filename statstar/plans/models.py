"""Learned models over observation series, trained and applied with Spark ML.

* ``series_kmeans_clusters`` groups series by the shape of their yearly values:
  each series is standardised over its valued years (missing years sit at the
  series mean) and clustered with MLlib's k-means, whose iterations aggregate
  partial centre sums on the executors.
* ``suppressed_value_estimator`` learns, from published cells, to estimate cells
  withheld as confidential or missing.  Features come from the cell's own series
  and its peers (other members of the same variable, section, period and year),
  always leaving the cell's own value out, and a gradient-boosted tree model is fit
  on a log scale.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.functions.numbers import is_four_digit_year, plain_number
from statstar.operators.cells import current_cells
from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS, SERIES_COLUMNS
from statstar.session import cut_lineage
from statstar.sources.landing import landing_table

SERIES = list(SERIES_COLUMNS)


def series_shapes(cells: DataFrame, min_years: int = 0) -> DataFrame:
    """Series with a standardised yearly shape vector (``features``) and valued years.

    The vector has an element for each year that occurs in the data, so one mistyped year adds
    one element.  A series with a single value, or none, has a flat shape.  The series' values are
    stored first: the years are read from them, and each use of the shapes is one scan.
    """
    wide = cut_lineage(cells.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("_by_year")), "series-values")
    years = sorted(r[0] for r in wide.select(F.explode(F.map_keys("_by_year"))).distinct().collect())  # 10,000 at most
    vals = F.transform(F.array(*map(F.lit, years or [0])), lambda y: F.try_element_at("_by_year", y))
    known = F.filter(vals, lambda x: x.isNotNull())
    n = F.size(known)
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x), n)
    w = wide.select(*SERIES, vals.alias("_v"), n.alias("years"), mean.alias("_mean"))
    var = F.try_divide(F.aggregate(F.filter("_v", lambda x: x.isNotNull()), F.lit(0.0),
                                   lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean"))),
                       F.col("years"))
    w = w.where(F.col("years") >= min_years).withColumn("_sd", F.sqrt(var))
    shape = F.transform("_v", lambda x: F.when(F.col("_sd") > 0, F.coalesce(
        (x - F.col("_mean")) / F.col("_sd"), F.lit(0.0))).otherwise(F.lit(0.0)))
    return w.select(*SERIES, F.col("years").cast("int").alias("years"),
                    array_to_vector(shape).alias("features"))


def cluster_series(cells: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40,
                   min_years: int = 0):
    """Fit k-means on series shapes; returns (assignments DataFrame, fitted model)."""
    shapes = series_shapes(cells, min_years)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(shapes)
    assigned = model.transform(shapes)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre = F.element_at(F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]),
                          F.col("cluster") + 1)
    f = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(f, centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    out = assigned.select(*SERIES, "years", F.col("cluster").cast("int").alias("cluster"),
                          dist.alias("distance"))
    return out, model


def series_kmeans_clusters(spark: SparkSession, landing_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Series grouped into ``k`` clusters of similar yearly shape."""
    cells = current_cells(landing_table(spark, landing_dir, "observations"))
    return cluster_series(cells, k, seed)[0]


# ---------------------------------------------------------------- withheld-value estimates

PEER_GROUP = ["variable_id", "section_id", "period_id", "presentation_id", "year"]


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def _signed_exp(c):
    return F.signum(c) * F.expm1(F.abs(c))


def _flag(c):
    return F.col(c).isNotNull() & (F.col(c) != "0")


def estimation_features(observations: DataFrame, positions: DataFrame) -> DataFrame:
    """Current cells with leave-one-out features, a target (published cells) and a
    ``withheld`` flag for cells to estimate.

    ``breakdown`` is the size of the slot-1 dimension in the cell's section, on a log scale:
    the more members share a total, the smaller each one tends to be.
    """
    obs = by_key(observations, SERIES).where(is_four_digit_year("year_id"))
    per_cell = obs.groupBy(*ADDRESS_COLUMNS).agg(F.max(F.struct(
        "run_time", plain_number("value").alias("num"),
        (_flag("confidentiality_id") | _flag("missing_reason_id") | F.col("value").isNull()).alias("withheld"))).alias("_b"))
    cells = per_cell.select(*ADDRESS_COLUMNS, F.col("year_id").cast("int").alias("year"),
                            F.col("_b.num").alias("value"), F.col("_b.withheld").alias("withheld"))
    y = _signed_log(F.col("value"))
    cells = cells.withColumn("_y", y)
    series_w = Window.partitionBy(*SERIES)
    peer_totals = cells.groupBy(*PEER_GROUP).agg(F.sum("_y").alias("_ps"), F.count("_y").alias("_pn"))
    cells = cells.join(peer_totals, [c for c in PEER_GROUP], "left")
    members = positions.groupBy("section_id", F.col("dimension_id").alias("dimension_id_1")).agg(
        F.log1p(F.count_distinct("position_id")).alias("breakdown"))
    cells = cells.join(members, ["section_id", "dimension_id_1"], "left")
    own = F.coalesce(F.col("_y"), F.lit(0.0))
    own_n = F.when(F.col("_y").isNotNull(), 1).otherwise(0)
    s_sum = F.sum("_y").over(series_w)
    s_n = F.count("_y").over(series_w)
    feats = cells.select(
        *ADDRESS_COLUMNS, "year", "value", "withheld", F.col("_y").alias("label"),
        F.try_divide(s_sum - own, s_n - own_n).alias("series_mean"),
        F.try_divide(F.col("_ps") - own, F.col("_pn") - own_n).alias("peer_mean"),
        (F.col("year") - 2010).cast("double").alias("year_offset"), F.coalesce("breakdown", F.lit(0.0)).alias("breakdown"))
    return feats.select("*",
                        F.col("series_mean").isNull().cast("double").alias("no_series"),
                        F.col("peer_mean").isNull().cast("double").alias("no_peers"))


MEASURED = ["series_mean", "peer_mean", "year_offset", "breakdown"]
BINS = [f"{c}_bin" for c in MEASURED]
FLAGS = ["no_series", "no_peers"]


def _filled(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=["series_mean", "peer_mean"])


def train_estimator(features: DataFrame, seed: int = 7, max_iter: int = 30):
    """Fit the model on all published cells (label known, not withheld).

    Trees split a feature at the borders of at most 32 bins, so they can't tell cells apart
    that share all bins.  Such cells are one training row: their mean label, weighted by their
    number, which gives every split the same gain as the single cells do.  The number of
    training rows is then bounded by the combinations of bins.
    """
    train = _filled(features.where(F.col("label").isNotNull() & ~F.col("withheld")))
    bins = QuantileDiscretizer(numBuckets=32, relativeError=0.001, inputCols=MEASURED, outputCols=BINS).fit(train)
    alike = bins.transform(train).groupBy(*BINS, *FLAGS).agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("cells"))
    vector = VectorAssembler(inputCols=BINS + FLAGS, outputCol="features")
    trees = GBTRegressor(featuresCol="features", labelCol="label", weightCol="cells", maxIter=max_iter,
                         maxDepth=5, seed=seed).fit(vector.transform(alike))
    return PipelineModel([bins, vector, trees])


def estimate(model, features: DataFrame) -> DataFrame:
    """Apply the model; ``estimate`` is back on the value scale."""
    scored = model.transform(_filled(features))
    return scored.withColumn("estimate", _signed_exp(F.col("prediction")))


def suppressed_value_estimator(spark: SparkSession, landing_dir: str, seed: int = 7) -> DataFrame:
    """Estimates for current cells withheld as confidential or missing."""
    feats = cut_lineage(estimation_features(*(landing_table(spark, landing_dir, t) for t in ("observations", "positions"))),
                        "estimation-features")
    model = train_estimator(feats, seed)
    targets = feats.where(F.col("withheld") & F.col("value").isNull())
    return estimate(model, targets).select(*ADDRESS_COLUMNS, "estimate", "series_mean", "peer_mean")
