"""Merges that rewrite only the touched part of a stored table."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from statstar.plans.history import latest_observation_values
from statstar.sinks.buckets import (current_manifest, merge_buckets, read_buckets, replacing, superseded_folders,
                                    written_rows)


def _table(spark, rows):
    return spark.createDataFrame(rows, "part string, id int, value string")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_replaces_keys_and_leaves_other_buckets_alone(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert read_buckets(spark, path) is None
    first = [(p, i, "a") for p in ("x", "y", "z", None) for i in range(20)]
    merge_buckets(_table(spark, first), path, ["part"], replacing(["part", "id"]), buckets=64)
    before = current_manifest(spark, path).folders
    changed = [(None, 3, "b"), (None, 50, "b")]
    assert merge_buckets(_table(spark, changed), path, ["part"], replacing(["part", "id"])) == 1
    after = current_manifest(spark, path).folders
    assert sum(before[b] != after[b] for b in before) == 1
    want = [r for r in first if r[:2] != (None, 3)] + changed
    assert _rows(read_buckets(spark, path)) == _rows(_table(spark, want))
    assert _rows(written_rows(spark, path)) == _rows(_table(spark, [r for r in want if r[0] is None]))
    later = datetime.now(timezone.utc) + timedelta(minutes=1)
    assert [os.path.relpath(f, path) for f in superseded_folders(spark, path, later)] == sorted(set(before.values()) - set(after.values()))
    assert superseded_folders(spark, path, later - timedelta(days=1)) == []


def test_stopped_merge_changes_nothing_and_is_repeated(spark, scratch_dir, monkeypatch):
    from statstar.sinks import buckets
    path = f"{scratch_dir}/table"
    merge_buckets(_table(spark, [("x", 1, "a")]), path, ["part"], replacing(["id"]), step="one")
    batch = _table(spark, [("x", 2, "b")])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(buckets, "_write_whole", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_buckets(batch, path, ["part"], replacing(["id"]), step="two")
    assert read_buckets(spark, path).count() == 1
    assert merge_buckets(batch, path, ["part"], replacing(["id"]), step="two") == 1
    assert merge_buckets(_table(spark, [("x", 3, "c")]), path, ["part"], replacing(["id"]), step="two") == 0
    assert read_buckets(spark, path).count() == 2


def test_buckets_can_become_empty(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    merge_buckets(_table(spark, [("x", 1, "a")]), path, ["part"], replacing(["id"]))
    merge_buckets(_table(spark, [("x", 1, "a")]), path, ["part"], lambda stored, batch: stored.where("false"))
    assert read_buckets(spark, path).count() == 0
    assert merge_buckets(_table(spark, []), path, ["part"], replacing(["id"])) == 0


def test_small_run_rewrites_few_buckets_of_latest_values(spark, sf001, scratch_dir):
    rows = spark.read.parquet(f"{sf001}/observations.parquet")
    table = f"{scratch_dir}/table"
    latest_observation_values(spark, sf001, table)
    before = current_manifest(spark, table)
    one = rows.where("value is not null").orderBy("variable_id", "landed_at").limit(1)
    one.withColumn("run_time", F.lit("2025-12-31")).withColumn("value", F.lit("123456")).write.parquet(
        f"{scratch_dir}/next/observations.parquet")
    result = latest_observation_values(spark, f"{scratch_dir}/next", table)
    after = current_manifest(spark, table)
    assert len(before.folders) > 8 and sum(before.folders[b] != after.folders[b] for b in before.folders) == 1
    assert result.where("run_time = '2025-12-31' and value = '123456'").count() == 1
