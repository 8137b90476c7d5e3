"""Physical plans: the shapes that keep the jobs cheap at scale."""

import os

import pytest
from pyspark.sql import functions as F

from statstar.operators.cells import current_cells
from statstar.operators.dealing import by_key
from statstar.operators.dedup import data_rows
from statstar.operators.history import run_values
from statstar.plans.history import as_of, first_seen
from statstar.plans.models import series_shapes
from statstar.plans.revocation import _slot_uses
from statstar.plans.series import interpolate_gaps, linear_trends, robust_outliers, running_totals, year_over_year
from statstar.plans.star import fact_rows, slot_dimension, star_tables
from statstar.session import cut_lineage
from statstar.sinks.buckets import BUCKET


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_projection_has_no_shuffle_or_python(spark, sf001):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    p = plan(fact_rows(obs))
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_star_tables_stay_on_the_jvm(spark, sf001):
    def r(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    for name, df in star_tables(r("observations"), r("positions"), r("section_periods"),
                                r("periods"), r("year_dictionary")).items():
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_slot_dimension_reads_two_observation_columns(spark, sf001):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    pos = spark.read.parquet(os.path.join(sf001, "positions.parquet"))
    p = plan(slot_dimension(pos, obs, 1))
    assert "ReadSchema: struct<dimension_id_1:string,position_id_1:string>" in p
    assert "PushedFilters: [IsNotNull(dimension_id_1), IsNotNull(position_id_1)]" in p


def test_current_cells_is_one_shuffle(spark, sf001):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    p = plan(current_cells(obs))
    assert p.count("Exchange") == 1


@pytest.mark.parametrize("group", [
    current_cells, data_rows, run_values, lambda obs: as_of(obs, "2025-04-14"),
    lambda obs: first_seen(None, obs.withColumn("snapshot_date", F.col("run_time"))),
    *[lambda obs, of=of: of(current_cells(obs)) for of in (
        year_over_year, running_totals, interpolate_gaps, robust_outliers, linear_trends)]])
def test_observations_are_dealt_once_and_grouped_after(spark, sf001, group):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    p = plan(group(obs))
    assert p.count("Exchange") == 1
    assert "Aggregate" not in p[p.index("Exchange"):]


def test_dealing_keeps_tasks_small(spark):
    rows = spark.range(1_000_000).withColumn("key", F.col("id") % 50_000)
    assert by_key(rows, ["key"]).rdd.getNumPartitions() == 6
    assert by_key(rows.limit(10), ["key"]).rdd.getNumPartitions() == 1


def test_dealing_large_tables_needs_no_memory_in_reading_tasks(spark):
    assert "hashpartitioning(id#" in (p := plan(by_key(spark.range(170_000_000), ["id"]))) and "L, 200)" in p
    assert "L, 301)" in plan(by_key(spark.range(300_000_000), ["id"]))


def test_cut_lineage_stores_parquet(spark):
    assert "FileScan parquet" in plan(cut_lineage(spark.range(3)))


def test_series_shapes_are_read_from_stored_values(spark, sf001):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    assert "Exchange" not in plan(series_shapes(current_cells(obs)))


def test_slot_uses_shuffle_only_counts(spark, sf001):
    obs = spark.read.parquet(os.path.join(sf001, "observations.parquet"))
    assert plan(_slot_uses(obs.withColumn(BUCKET, F.lit(1)))).count("Exchange") == 1
