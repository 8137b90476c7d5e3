"""Nightly loads, published dictionaries, compaction and user tasks against a plain replay."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from page_replay import newest, records
from statstar.plans.compaction import compact_files, compact_landed_pages, compaction_report
from statstar.sinks.buckets import read_buckets
from statstar.plans.nightly import nightly_incremental_load
from statstar.plans.pages import PAGE
from statstar.plans.tasks import Task, run_user_tasks
from statstar.schema import ADDRESS_COLUMNS, MEASURE_COLUMNS
from statstar.sinks.tables import EmptyInputError


@pytest.fixture(params=["sf0.001", "odd"])
def landing(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def _table(landing, name):
    return pq.read_table(os.path.join(landing, f"{name}.parquet")).to_pylist()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _replayed_loads(pages):
    stored, seen, log = {}, {}, []
    for run in sorted({p["run_time"] for p in pages if p["status"] == 200}):
        of_run = newest([p for p in pages if p["run_time"] == run], PAGE)
        counts, latest = defaultdict(int), {}
        for key, page in of_run.items():
            content = page["body"].removeprefix("\ufeff").replace("\r\n", "\n").rstrip("\r\n")
            if seen.get(key) == content:
                counts["skipped"] += 1
                continue
            seen[key] = content
            for number, record in enumerate(records(page["body"])[1]):
                value = record.get("value")
                if value is not None and not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", value.strip(), re.ASCII):
                    counts["bad"] += 1
                    continue
                address = tuple(record.get(c) for c in ADDRESS_COLUMNS)
                row = (page["reply_id"], number, tuple(record.get(c) for c in MEASURE_COLUMNS))
                latest[address] = max(latest.get(address, row), row, key=lambda r: r[:2])
        for address, (_, _, row) in latest.items():
            counts["new" if address not in stored else "same" if stored[address] == row else "changed"] += 1
            stored[address] = row
        log.append((run, len(of_run), *[counts[c] for c in ("skipped", "bad", "new", "changed", "same")]))
    return log, stored


def test_nightly_load_equals_a_replay_and_repeats_nothing(spark, landing, scratch_dir):
    log, stored = _replayed_loads(_table(landing, "landed_pages"))
    first = f"{scratch_dir}/first/landed_pages.parquet"
    spark.read.parquet(f"{landing}/landed_pages.parquet").where(F.col("run_time") == log[0][0]).write.parquet(first)
    table = f"{scratch_dir}/table"
    assert _rows(nightly_incremental_load(spark, os.path.dirname(first), table)) == log[:1]
    for _ in range(2):
        assert _rows(nightly_incremental_load(spark, landing, table)) == log
    merged = read_buckets(spark, f"{table}/observations").select(*ADDRESS_COLUMNS, *MEASURE_COLUMNS)
    assert _rows(merged) == sorted(((*a, *m) for a, m in stored.items()), key=repr)


def test_nightly_load_refuses_a_run_older_than_a_loaded_one(spark, sf001, scratch_dir):
    pages = spark.read.parquet(f"{sf001}/landed_pages.parquet")
    last = pages.agg(F.max("run_time")).first()[0]
    pages.where(F.col("run_time") == last).write.parquet(f"{scratch_dir}/last/landed_pages.parquet")
    nightly_incremental_load(spark, f"{scratch_dir}/last", f"{scratch_dir}/table")
    with pytest.raises(ValueError, match="landed after"):
        nightly_incremental_load(spark, sf001, f"{scratch_dir}/table")


def test_compacted_files_keep_every_record_and_column(spark, landing, scratch_dir):
    expected = defaultdict(lambda: [0, 0, set(), 0])
    for page in _table(landing, "landed_pages"):
        if page["status"] == 200:
            header, rows = records(page["body"])
            entry = expected[page["dataset"], page["run_time"]]
            entry[0] += 1
            entry[1] += len(rows)
            entry[2] |= set(header)
            entry[3] += sum(v is not None for r in rows for v in r.values())
    report = compact_landed_pages(spark, landing, scratch_dir).collect()
    assert {(r.dataset, r.run_time): (r.pages, r.records, r.columns, r.filled) for r in report} == {
        k: (p, n, sorted(c), f) for k, (p, n, c, f) in expected.items()}
    assert all(1 <= r.files <= r.pages for r in report)
    again = compaction_report(compact_files(spark, f"{scratch_dir}/landing", f"{scratch_dir}/compacted", file_bytes=1000))
    assert {r[:-1] for r in map(tuple, again.withColumn("columns", F.concat_ws(",", "columns")).collect())} == {
        (*r[:4], ",".join(r.columns), r.filled) for r in report}


def test_user_tasks(spark, landing, scratch_dir):
    got = {r.task: (r.rows, r.columns) for r in run_user_tasks(spark, landing).collect()}
    areas, flags = _table(landing, "areas"), _table(landing, "flags")
    used = {o["presentation_id"] for o in _table(landing, "observations")}
    chosen = {(p["presentation_id"], p["name"], p["unit"]) for p in _table(landing, "presentations") if p["presentation_id"] in used}
    assert got == {"areas_copy": (len(areas), [*areas[0], "snapshot_date"]),
                   "flag_log": (2 * len(flags), [*flags[0], "snapshot_date"]),
                   "used_presentations": (len(chosen), ["presentation_id", "name", "unit", "snapshot_date"])}


def test_user_task_errors_and_empty_inputs_are_raised(spark, sf001, scratch_dir):
    def broken(flags):
        raise KeyError("made up for this test")
    with pytest.raises(KeyError):
        run_user_tasks(spark, sf001, [Task("broken", ("flags",), broken)])
    spark.read.parquet(f"{sf001}/flags.parquet").limit(0).write.parquet(f"{scratch_dir}/flags.parquet")
    with pytest.raises(EmptyInputError):
        run_user_tasks(spark, scratch_dir, [Task("flags", ("flags",))])
    assert run_user_tasks(spark, scratch_dir, [Task("flags", ("flags",))], allow_empty=True).first().rows == 0
