"""Streaming jobs run over a landing folder until all present files are processed.

Each function starts its stream with ``availableNow`` (process what is there, then
stop), waits for it, and returns the resolved output table.  On a schedule the same
call picks up only files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from statstar.schema import ADDRESS_COLUMNS, OBSERVATION_COLUMNS
from statstar.session import new_workspace
from statstar.sinks.buckets import read_buckets
from statstar.streaming.jobs import (daily_outcomes, fetch_monitor_stream,
                                     harmonize_stream, landing_windows_stream, latest_values_stream,
                                     revision_events_stream, run_to_completion)


def file_stream(spark: SparkSession, folder: str, dataset: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``dataset`` landed in ``folder``.

    ``{dataset}.parquet`` and ``{dataset}-*.parquet`` are single files or folders of part
    files; the schema is taken from what is already there.
    """
    pattern = f"{folder.rstrip('/')}/{dataset}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _run(spark, landing_dir, dataset, start, label, workspace=None, **kw):
    ws = workspace or new_workspace(spark, label)
    src = file_stream(spark, landing_dir, dataset, kw.pop("max_files_per_trigger", None))
    run_to_completion(start(src, f"{ws}/table", f"{ws}/checkpoint"))
    return ws


def stream_harmonize_observations(spark: SparkSession, landing_dir: str, workspace: str | None = None,
                                  **kw) -> DataFrame:
    """Distinct observation data rows with first landing time and run, kept by a stream."""
    ws = _run(spark, landing_dir, "observations", harmonize_stream, "stream-harmonize", workspace, **kw)
    return read_buckets(spark, f"{ws}/table")


def stream_latest_values(spark: SparkSession, landing_dir: str, workspace: str | None = None,
                         **kw) -> DataFrame:
    """Current value of every cell, maintained by a stream."""
    ws = _run(spark, landing_dir, "observations", latest_values_stream, "stream-latest", workspace, **kw)
    return read_buckets(spark, f"{ws}/table").select(*ADDRESS_COLUMNS, "value", "value_text", "flag_id", "run_time", "landed_at")


def stream_landing_windows(spark: SparkSession, landing_dir: str, workspace: str | None = None,
                           **kw) -> DataFrame:
    """Hourly landing volume per variable, maintained by a stream."""
    ws = _run(spark, landing_dir, "observations", landing_windows_stream, "stream-windows",
              workspace, **kw)
    return read_buckets(spark, f"{ws}/table")


def stream_fetch_monitor(spark: SparkSession, landing_dir: str, workspace: str | None = None,
                         **kw) -> DataFrame:
    """Daily reply outcomes per dataset, maintained by a stream."""
    ws = _run(spark, landing_dir, "landed_pages", fetch_monitor_stream, "stream-monitor",
              workspace, **kw)
    return daily_outcomes(read_buckets(spark, f"{ws}/table"))


def stream_revision_events(spark: SparkSession, landing_dir: str, workspace: str | None = None,
                           **kw) -> DataFrame:
    """Value revisions of every cell, maintained by a stream."""
    ws = _run(spark, landing_dir, "observations", revision_events_stream, "stream-revisions",
              workspace, **kw)
    return read_buckets(spark, f"{ws}/table").drop("withdrawn")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATA = ", ".join(OBSERVATION_COLUMNS)
_ADDR = ", ".join(ADDRESS_COLUMNS)

STREAM_HARMONIZE_OBSERVATIONS_SQL = f"""
SELECT {_DATA}, min(landed_at) AS first_landed_at, min(run_time) AS first_run
FROM observations GROUP BY ALL
"""

STREAM_LATEST_VALUES_SQL = f"""
SELECT {_ADDR}, value, value_text, flag_id, run_time, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY {_ADDR} ORDER BY run_time DESC NULLS LAST,
             landed_at DESC NULLS LAST, source_file DESC NULLS LAST, value DESC NULLS LAST,
             value_text DESC NULLS LAST, flag_id DESC NULLS LAST, missing_reason_id DESC NULLS LAST,
             confidentiality_id DESC NULLS LAST, value_precision DESC NULLS LAST) AS rn
      FROM observations) t WHERE rn = 1
"""

STREAM_LANDING_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, landed_at) + INTERVAL 1 HOUR AS window_end,
       variable_id, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE landed_at >= CAST(run_time AS DATE)::TIMESTAMPTZ + INTERVAL 3 DAY) AS late_rows
FROM observations GROUP BY ALL
"""

STREAM_FETCH_MONITOR_SQL = """
WITH r AS (SELECT *, time_bucket(INTERVAL 1 DAY, received_at) AS window_start FROM landed_pages),
g AS (SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER
             (PARTITION BY window_start, dataset ORDER BY received_at) AS gap FROM r)
SELECT window_start, dataset, count(*) AS replies, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status NOT IN (200, 429)) AS failed,
       coalesce(max(gap) // 1000000, 0) AS max_gap_seconds
FROM g GROUP BY window_start, dataset
"""

STREAM_REVISION_EVENTS_SQL = f"""
WITH v AS (SELECT {_ADDR}, run_time, max(value) AS value FROM observations
           GROUP BY {_ADDR}, run_time),
p AS (SELECT *, lag(run_time) OVER w AS previous_run, lag(value) OVER w AS previous_value
      FROM v WINDOW w AS (PARTITION BY {_ADDR} ORDER BY run_time))
SELECT {_ADDR}, previous_run, run_time, previous_value, value FROM p
WHERE previous_run IS NOT NULL AND previous_value IS DISTINCT FROM value
"""
