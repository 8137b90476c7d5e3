"""Run-by-run refreshes, stable numbers and revoked runs against full rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from statstar.plans import incremental_star, revocation
from statstar.plans.incremental_star import DATASETS, TABLES, refresh_star_incrementally
from statstar.plans.revocation import (REVOKE_INGESTION_RUN_SQL, current_figures, load_figures, revoke_ingestion_run,
                                       revoke_run, slot_members)
from statstar.plans.stable_keys import stable_dimension_keys
from statstar.plans.star import star_tables
from statstar.schema import DICTIONARY_COLUMNS, OBSERVATION_COLUMNS
from statstar.sinks.buckets import read_buckets


def _rows(df):
    return sorted(map(repr, df.collect()))


def _landing(spark, source, target, last_run):
    for name in DATASETS:
        spark.read.parquet(f"{source}/{name}.parquet").where(F.col("run_time") <= last_run).write.parquet(f"{target}/{name}.parquet")


def test_refresh_equals_a_rebuild_after_every_run(spark, odd_dir, scratch_dir, monkeypatch):
    landed = {n: spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in DATASETS}
    runs = sorted({r[0] for df in landed.values() for r in df.select("run_time").distinct().collect()})
    _landing(spark, odd_dir, f"{scratch_dir}/early", runs[-2])
    table = f"{scratch_dir}/table"

    # The last load before this one stops after some tables; it is repeated below.
    with monkeypatch.context() as patch:
        patch.setattr(incremental_star, "year_dimension", None)
        patch.setitem(incremental_star.DICTIONARY_TABLES, "dim_year", ("year_dictionary", None))
        with pytest.raises(TypeError):
            refresh_star_incrementally(spark, f"{scratch_dir}/early", table)
    refresh_star_incrementally(spark, f"{scratch_dir}/early", table)
    log = {(r.run_time, r.table_name): (r.rows, r.added) for r in refresh_star_incrementally(spark, odd_dir, table).collect()}
    assert sorted(log) == sorted((run, t) for run in runs for t in TABLES)
    before = dict.fromkeys(TABLES, 0)
    for run in runs:
        upto = {n: df.where(F.col("run_time") <= run).select(*(
            OBSERVATION_COLUMNS if n == "observations" else DICTIONARY_COLUMNS[n])).distinct() for n, df in landed.items()}
        for name, rows in star_tables(*(upto[n] for n in DATASETS)).items():
            n = rows.count()
            assert log[run, name] == (n, n - before[name]), (run, name)
            before[name] = n
    last = star_tables(*(upto[n] for n in DATASETS))
    for name in ("fact_observations", "dim_slot_1", "dim_variable", "dim_year"):
        stored = read_buckets(spark, f"{table}/{name}")
        assert _rows(stored.select(*[c for c in last[name].columns if c in stored.columns])) == _rows(
            last[name].select(*[c for c in last[name].columns if c in stored.columns]))


def test_revoked_run_leaves_no_trace(spark, odd_dir, scratch_dir):
    run, table = "2025-04-14", f"{scratch_dir}/figures"
    oracle.assert_same(revoke_ingestion_run(spark, odd_dir, run, table), oracle.duck(odd_dir), REVOKE_INGESTION_RUN_SQL)
    observations = spark.read.parquet(f"{odd_dir}/observations.parquet")
    load_figures(observations.where(F.col("run_time") != run), f"{scratch_dir}/without")
    for _ in range(2):
        for state in (current_figures, slot_members):
            assert _rows(state(spark, table)) == _rows(state(spark, f"{scratch_dir}/without"))
        load_figures(observations, table)  # the revoked run doesn't come back
    assert revoke_run(spark, table, run).count() == 0


def test_derived_tables_catch_up_after_a_missed_merge(spark, odd_dir, scratch_dir, monkeypatch):
    observations = spark.read.parquet(f"{odd_dir}/observations.parquet")
    runs = sorted(r[0] for r in observations.select("run_time").distinct().collect())
    table = f"{scratch_dir}/figures"
    load_figures(observations.where(F.col("run_time") == runs[0]), table)
    with monkeypatch.context() as patch:
        patch.setattr(revocation, "_update_derived", lambda *_: None)  # stopped before the derived tables
        load_figures(observations.where(F.col("run_time") == runs[1]), table)
    load_figures(observations, table)
    load_figures(observations, f"{scratch_dir}/once")
    assert _rows(current_figures(spark, table)) == _rows(current_figures(spark, f"{scratch_dir}/once"))
