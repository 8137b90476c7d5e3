"""Audits: where a published figure came from, how reliable first figures are, and
whether ingestion kept its request budget."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.functions.numbers import plain_number
from statstar.schema import ADDRESS_COLUMNS
from statstar.sources.landing import landing_table

ADDRESS = list(ADDRESS_COLUMNS)
VERSION = ["run_time", "value", "value_text", "flag_id", "missing_reason_id", "confidentiality_id",
           "value_precision"]


def cell_versions(observations: DataFrame, cell: dict | None = None) -> DataFrame:
    """One row per cell, run and distinct content, with landing times, source files and copies.

    ``cell`` maps address columns to text (None for NULL) and narrows the result to the cells
    that match; the filter reaches the scan.
    """
    if cell:
        unknown = set(cell) - set(ADDRESS)
        if unknown:
            raise ValueError(f"not address columns: {sorted(unknown)}")
        observations = observations.where(reduce(
            lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in cell.items()]))
    return observations.groupBy(*ADDRESS, *VERSION).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.array_sort(F.collect_set("source_file")).alias("source_files"), F.count(F.lit(1)).alias("copies"))


def cell_history(spark: SparkSession, landing_dir: str, cell: dict | None = None) -> DataFrame:
    """Every version of every observation cell, or of the one given."""
    return cell_versions(landing_table(spark, landing_dir, "observations"), cell)


def first_and_last_figures(observations: DataFrame) -> DataFrame:
    """Per cell published in at least two runs: its number in the first and in the last of them.

    A run's number is the greatest among its rows.  One grouped aggregate on the address
    gives both ends: the least (run, -number) and the greatest (run, number).
    """
    numbers = observations.select(*ADDRESS, "run_time", plain_number("value").alias("number")).where("number is not null")
    ends = numbers.groupBy(*ADDRESS).agg(
        F.min(F.struct("run_time", (-F.col("number")).alias("negated"))).alias("a"),
        F.max(F.struct("run_time", "number")).alias("b")).where("a.run_time < b.run_time")
    return ends.select(*ADDRESS, (-F.col("a.negated")).alias("first"), F.col("b.number").alias("last"))


def revision_reliability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per variable, how far first published figures are from their latest revision."""
    cells = first_and_last_figures(landing_table(spark, landing_dir, "observations"))
    percent = F.when(F.col("first") != 0, 100 * (F.col("last") - F.col("first")) / F.abs("first"))
    return cells.groupBy("variable_id").agg(
        F.count(F.lit(1)).alias("cells"), F.count(F.when(F.col("first") != F.col("last"), 1)).alias("revised"),
        F.avg(percent).alias("mean_revision_pct"), F.avg(F.abs(percent)).alias("mean_abs_revision_pct"))


def request_pace(attempts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Request rate reached per run and task, and per run (``task_id`` NULL), beside the budget.

    ``early_requests`` counts requests sent sooner after the one before than the budget allows.
    Gaps are taken within each minute, then between the minutes' ends, so that a
    run of any length is spread over many tasks.
    """
    sent = attempts.select("run_time", "task_id", F.unix_micros("sent_at").alias("at")).join(
        F.broadcast(budgets.select("run_time", "requests_per_minute")), "run_time", "left")
    sent = sent.withColumn("whole_run", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "task_id", F.when(~F.col("whole_run"), F.col("task_id")))
    group = ["run_time", "whole_run", "task_id", "requests_per_minute"]
    minute = F.floor(F.col("at") / 60_000_000)

    def early(gap):  # whole microseconds, so a gap exactly as long as allowed is not early
        return F.when(gap * F.col("requests_per_minute") < 60_000_000, 1).otherwise(0)

    within = Window.partitionBy(*group, "minute").orderBy("at")
    gaps = sent.withColumn("minute", minute).withColumn("gap", F.col("at") - F.lag("at").over(within))
    minutes = gaps.groupBy(*group, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.sum(early(F.col("gap"))).alias("early"))
    between = Window.partitionBy(*group).orderBy("minute")
    minutes = minutes.withColumn("early", F.col("early") + early(F.col("first") - F.lag("last").over(between)))
    runs = minutes.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("early").alias("early"))
    return runs.select(
        "run_time", "task_id", "requests", F.timestamp_micros("first").alias("first_sent"), F.timestamp_micros("last").alias("last_sent"),
        F.when(F.col("last") > F.col("first"), (F.col("requests") - 1) * 1e6 / (F.col("last") - F.col("first"))).alias("requests_per_second"),
        (F.col("requests_per_minute") / 60).alias("budget_per_second"),
        F.when(F.col("requests_per_minute") > 0, F.col("early")).alias("early_requests"))


def fetch_budget_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Request rate of every ingestion run and task against the run's budget."""
    return request_pace(landing_table(spark, landing_dir, "fetch_attempts"), landing_table(spark, landing_dir, "run_budgets"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADDR = ", ".join(ADDRESS)
_NUMBER = ("CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
           "THEN CAST(trim(value) AS DOUBLE) END")

CELL_HISTORY_SQL = f"""
SELECT {_ADDR}, {", ".join(VERSION)}, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       list_sort(list_distinct(list(source_file))) AS source_files, count(*) AS copies
FROM observations GROUP BY ALL
"""

REVISION_RELIABILITY_SQL = f"""
WITH n AS (SELECT {_ADDR}, run_time, max({_NUMBER}) AS number FROM observations
           GROUP BY ALL HAVING number IS NOT NULL),
c AS (SELECT {_ADDR}, arg_min(number, run_time) AS a, arg_max(number, run_time) AS b
      FROM n GROUP BY {_ADDR} HAVING count(*) > 1)
SELECT variable_id, count(*) AS cells, count(*) FILTER (WHERE a <> b) AS revised,
       avg(100 * (b - a) / abs(a)) FILTER (WHERE a <> 0) AS mean_revision_pct,
       avg(abs(100 * (b - a) / abs(a))) FILTER (WHERE a <> 0) AS mean_abs_revision_pct
FROM c GROUP BY variable_id
"""

FETCH_BUDGET_REPORT_SQL = """
WITH r AS (SELECT run_time, task_id, false AS whole_run, epoch_us(sent_at) AS sent FROM fetch_attempts
           UNION ALL SELECT run_time, NULL, true, epoch_us(sent_at) FROM fetch_attempts),
g AS (SELECT r.*, requests_per_minute AS rpm,
             sent - lag(sent) OVER (PARTITION BY r.run_time, whole_run, task_id ORDER BY sent) AS gap
      FROM r LEFT JOIN run_budgets b ON b.run_time = r.run_time)
SELECT run_time, task_id, count(*) AS requests, make_timestamptz(min(sent)) AS first_sent,
       make_timestamptz(max(sent)) AS last_sent,
       CASE WHEN max(sent) > min(sent) THEN (count(*) - 1) * 1e6 / (max(sent) - min(sent)) END AS requests_per_second,
       rpm / 60.0 AS budget_per_second,
       CASE WHEN rpm > 0 THEN count(*) FILTER (WHERE gap * rpm < 60000000) END AS early_requests
FROM g GROUP BY run_time, whole_run, task_id, rpm
"""
