"""Run-by-run loads agree with the batch answers; stored tables behave as documented."""

import os

from pyspark.sql import functions as F

from statstar.operators.history import scd2_versions
from statstar.plans.history import (POSITION_KEY, POSITION_LABELS, first_seen, latest_values, load_run,
                                    loaded_runs, merge_latest, merge_scd2)
from statstar.schema import ADDRESS_COLUMNS, OBSERVATION_COLUMNS, SLICE_COLUMNS
from statstar.sinks.buckets import merge_buckets, read_buckets
from statstar.sinks.tables import EmptyInputError, store_table
from statstar.operators.members import used_members


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_scd2_merge_run_by_run_equals_batch(spark, odd_dir):
    pos = spark.read.parquet(os.path.join(odd_dir, "positions.parquet"))
    cols = [*POSITION_KEY, *POSITION_LABELS, "valid_from", "valid_to", "is_current"]
    batch = scd2_versions(pos, POSITION_KEY, POSITION_LABELS).select(*cols)
    history = None
    for run in sorted(r[0] for r in pos.select("run_time").distinct().collect()):
        history = merge_scd2(history, pos.where(F.col("run_time") == run), POSITION_KEY,
                             POSITION_LABELS).checkpoint()
    again = merge_scd2(history, pos.where(F.col("run_time") == "2025-07-21"), POSITION_KEY,
                       POSITION_LABELS)
    assert _rows(history, cols) == _rows(batch)
    assert _rows(again, cols) == _rows(batch)


def test_latest_merge_batches_equal_batch_and_ignore_late_older_runs(spark, odd_dir):
    obs = spark.read.parquet(os.path.join(odd_dir, "observations.parquet"))
    want = latest_values(obs).drop("versions")
    table = None
    # Newest run first, so older runs arrive late and must not win.
    for run in sorted((r[0] for r in obs.select("run_time").distinct().collect()), reverse=True):
        table = merge_latest(table, obs.where(F.col("run_time") == run)).checkpoint()
    again = merge_latest(table, obs.where(F.col("run_time") == "2025-01-09"))
    cols = want.columns
    assert _rows(table, cols) == _rows(want)
    assert _rows(again, cols) == _rows(want)


def test_incremental_load_is_idempotent_and_restartable(spark, odd_dir, scratch_dir):
    obs = spark.read.parquet(os.path.join(odd_dir, "observations.parquet"))
    table, state = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "s")
    runs = sorted(r[0] for r in obs.select("run_time").distinct().collect())
    load_run(spark, obs, runs[0], table, state)
    # A stop after merging run 2 but before recording it: loading it again changes nothing.
    batch = obs.where(F.col("run_time") == runs[1]).select(*OBSERVATION_COLUMNS, F.col("run_time").alias("snapshot_date"))
    merge_buckets(batch, table, SLICE_COLUMNS, first_seen)
    for run in runs:
        load_run(spark, obs, run, table, state)
    assert loaded_runs(spark, state) == set(runs)
    assert load_run(spark, obs, runs[-1], table, state) == 0
    got = read_buckets(spark, table)
    assert got.count() == obs.select(*OBSERVATION_COLUMNS).distinct().count()
    firsts = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.min("run_time").alias("snapshot_date"))
    assert _rows(got.withColumn("snapshot_date", F.col("snapshot_date").cast("string"))) == _rows(
        firsts.select(*OBSERVATION_COLUMNS, "snapshot_date"))


def test_overwrite_is_idempotent_and_append_adds_rows(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    first = _rows(store_table(spark, df, "inv_ns", "t", scratch_dir))
    second = _rows(store_table(spark, df, "inv_ns", "t", scratch_dir))
    assert first == second == [("a", 1), ("b", 2)]
    t3 = store_table(spark, df.select("v", "k"), "inv_ns", "t", scratch_dir, mode="append")
    assert t3.count() == 4 and t3.columns == ["k", "v"]


def test_empty_input_is_refused(spark, scratch_dir):
    empty = spark.createDataFrame([], "k string")
    try:
        store_table(spark, empty, "inv_ns", "empty", scratch_dir)
        raise AssertionError("expected a refusal")
    except EmptyInputError:
        pass
    assert store_table(spark, empty, "inv_ns", "empty", scratch_dir, allow_empty=True).count() == 0


def test_semi_join_equals_left_join_filter_distinct(spark, odd_dir):
    obs = spark.read.parquet(os.path.join(odd_dir, "observations.parquet"))
    pos = spark.read.parquet(os.path.join(odd_dir, "positions.parquet"))
    cols = ["dimension_id", "position_id", "dimension_name", "position_name"]
    semi = used_members(pos, obs, 2).select(*cols).distinct()
    j = pos.join(obs, (pos.dimension_id == obs.dimension_id_2) & (pos.position_id == obs.position_id_2),
                 "left").where(obs.dimension_id_2.isNotNull()).select(*[pos[c] for c in cols]).distinct()
    assert _rows(semi) == _rows(j)


def test_address_columns_are_a_prefix_of_data_columns():
    assert OBSERVATION_COLUMNS[:13] == ADDRESS_COLUMNS
