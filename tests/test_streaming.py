"""Streams fed file by file in landing order, stopped and restarted, equal the batch answer."""

import os

import pyarrow.parquet as pq
import pytest

import oracle
from statstar.streaming import queries as streams


def _write_in_order(source, column, folder, name, pieces, first=None):
    """Write ``source`` as numbered files in ``column`` order; only the first ``first``."""
    table = pq.read_table(source).sort_by(column)
    size = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in range(pieces):
        if first is not None and i >= first:
            break
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(i * size, size), target)


CASES = [
    ("observations", "landed_at", streams.stream_harmonize_observations,
     streams.STREAM_HARMONIZE_OBSERVATIONS_SQL),
    ("observations", "landed_at", streams.stream_latest_values, streams.STREAM_LATEST_VALUES_SQL),
    ("observations", "landed_at", streams.stream_landing_windows, streams.STREAM_LANDING_WINDOWS_SQL),
    ("observations", "landed_at", streams.stream_revision_events, streams.STREAM_REVISION_EVENTS_SQL),
    ("landed_pages", "received_at", streams.stream_fetch_monitor, streams.STREAM_FETCH_MONITOR_SQL),
]


@pytest.mark.parametrize("dataset,order,query,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_restarts_to_the_batch_answer(spark, odd_dir, scratch_dir, dataset, order, query, sql):
    source = os.path.join(odd_dir, f"{dataset}.parquet")
    landing = os.path.join(scratch_dir, "landing")
    workspace = os.path.join(scratch_dir, "work")
    _write_in_order(source, order, landing, dataset, pieces=4, first=2)
    query(spark, landing, workspace=workspace, max_files_per_trigger=1)
    _write_in_order(source, order, landing, dataset, pieces=4)
    query(spark, landing, workspace=workspace, max_files_per_trigger=1)
    # A third start with nothing new changes nothing.
    result = query(spark, landing, workspace=workspace)
    oracle.assert_same(result, oracle.duck(odd_dir), sql)


def test_streams_read_folders_of_part_files(spark, sf001, scratch_dir):
    from statstar.streaming.queries import stream_landing_windows
    rows = spark.read.parquet(f"{sf001}/observations.parquet")
    rows.repartition(3).write.parquet(f"{scratch_dir}/observations.parquet")
    assert sorted(map(str, stream_landing_windows(spark, scratch_dir).collect())) == sorted(
        map(str, stream_landing_windows(spark, sf001).collect()))


def test_reply_monitor_gaps_and_outcomes(spark, scratch_dir):
    # Made-up replies: three within a second, one 5.5 s later, one on the next day.
    spark.sql("""SELECT 'obs' AS dataset, status, timestamp_micros(at) AS received_at FROM VALUES
        (200, 100000), (429, 200000), (200, 900000), (500, 6400000), (200, 86400000000) AS r(status, at)
        """).write.parquet(f"{scratch_dir}/landed_pages.parquet")
    found = streams.stream_fetch_monitor(spark, scratch_dir).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in found] == [("obs", 4, 2, 1, 1, 5), ("obs", 1, 1, 0, 0, 0)]


def test_file_landed_twice_stores_no_row_twice(spark, sf001, scratch_dir):
    from statstar.sinks.buckets import read_buckets
    rows = spark.read.parquet(f"{sf001}/observations.parquet")
    for name in ("observations-1", "observations-2"):
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
        found = streams.stream_harmonize_observations(spark, scratch_dir, workspace=f"{scratch_dir}/work")
    assert found.count() == read_buckets(spark, f"{scratch_dir}/work/table").count()
    assert found.count() == rows.select(*found.columns[:-2]).distinct().count()
