"""Queries over the raw API replies (``landed_pages``): parsing CSV bodies by header
name, header drift, per-run logs, paging completeness and changed pages.

Bodies stay inside the row that carries them; only counts, headers or parsed records
leave it, and each reply is at most one API page.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.functions.csvtext import csv_record_count, header_line, normalized_body
from statstar.plans.harmonize import harmonized
from statstar.schema import DEFAULT_SNAPSHOT_DATE, OBSERVATION_COLUMNS
from statstar.session import new_workspace, unique_namespace
from statstar.sinks.tables import store_table
from statstar.sinks.versions import read_if_present
from statstar.sources.csvpages import parse_csv_pages
from statstar.sources.landing import landing_table

SLICE = ["dataset", "section_id", "year", "period_id"]
PAGE = SLICE + ["page_no"]
CANONICAL_HEADER = ",".join(OBSERVATION_COLUMNS)


def _ok_pages(spark, landing_dir) -> DataFrame:
    return landing_table(spark, landing_dir, "landed_pages").where(F.col("status") == 200)


def page_rows(pages: DataFrame) -> DataFrame:
    """Records of successful replies, the 19 observation columns matched by header name."""
    return parse_csv_pages(pages, OBSERVATION_COLUMNS, keep=("reply_id",))


def csv_page_rows(spark, landing_dir):
    """One row per CSV record of every successful observation reply."""
    return page_rows(_ok_pages(spark, landing_dir))


def different_pages(pages: DataFrame) -> DataFrame:
    """One reply for each content that a page has had; only digests are shuffled."""
    chosen = pages.groupBy(*PAGE, F.sha2(normalized_body("body"), 256).alias("digest")).agg(F.min("reply_id").alias("reply_id"))
    return pages.join(chosen.select("reply_id"), "reply_id", "left_semi")


def harmonize_landed_pages(spark: SparkSession, landing_dir: str,
                           snapshot_date: str = DEFAULT_SNAPSHOT_DATE, base_uri: str | None = None,
                           namespace: str | None = None, allow_empty: bool = False) -> DataFrame:
    """Parse the successful replies and store the distinct records, stamped.

    A page that later runs landed unchanged is parsed once.  Blank lines are no records.
    """
    pages = _ok_pages(spark, landing_dir)
    rows = parse_csv_pages(different_pages(pages), OBSERVATION_COLUMNS, skip_blank=True)
    df = harmonized(rows, OBSERVATION_COLUMNS, snapshot_date)
    return store_table(spark, df, namespace or unique_namespace("harmonized"), "observations",
                       base_uri or new_workspace(spark, "harmonized"), allow_empty=allow_empty,
                       source=rows)


def header_drift(pages: DataFrame) -> DataFrame:
    """Distinct header lines with their column count, use and canonical flag."""
    h = pages.select(header_line("body").alias("header"), "dataset")
    g = h.groupBy("header").agg(F.count(F.lit(1)).alias("replies"),
                                F.count_distinct("dataset").alias("datasets"))
    return g.select("header", F.size(F.split("header", ",", -1)).cast("int").alias("columns"),
                    "replies", "datasets", (F.col("header") == CANONICAL_HEADER).alias("canonical"))


def header_drift_report(spark, landing_dir):
    """Every distinct CSV header among successful replies and whether it is canonical."""
    return header_drift(_ok_pages(spark, landing_dir))


def run_log(pages: DataFrame) -> DataFrame:
    """Per (dataset, run): replies by outcome, records and bytes landed, time span."""
    ok = F.col("status") == 200
    return pages.groupBy("dataset", "run_time").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("status") == 429, 1)).alias("throttled"),
        F.count(F.when(~ok & (F.col("status") != 429), 1)).alias("failed"),
        F.coalesce(F.sum(F.when(ok, csv_record_count("body"))), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(ok, F.octet_length("body"))), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def ingestion_run_log(spark, landing_dir, log_path: str | None = None):
    """Append the summary of each run and dataset not logged yet to the log table; return the log.

    A run is summarised once, so call this when its ingestion has ended.
    """
    path = log_path or new_workspace(spark, "run-log")
    summary = run_log(landing_table(spark, landing_dir, "landed_pages"))
    logged = read_if_present(spark, path)
    if logged is not None:
        summary = summary.join(logged.select("dataset", "run_time"), ["dataset", "run_time"], "left_anti")
    summary.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _page_sizes(specs: DataFrame) -> DataFrame:
    return specs.select("dataset", "paged", "page_size")


def slice_completeness(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Per slice and run: replies, throttling, pages landed and whether paging finished.

    A paged slice is complete when some page p has a 200 reply with fewer than
    page_size records and pages 0..p all have a 200 reply; an unpaged slice when any
    200 reply exists.  Per slice the landed pages are few, so they are gathered into
    a small array and checked with array functions.
    """
    sizes = _page_sizes(specs)
    p = pages.join(sizes, "dataset", "left")
    ok = F.col("status") == 200
    short = ok & (csv_record_count("body") < F.col("page_size"))
    keys = ["dataset", "run_time", "section_id", "year", "period_id"]
    g = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("status") == 429, 1)).alias("throttled"),
        F.count_distinct(F.when(ok, F.col("page_no"))).alias("pages_landed"),
        F.array_sort(F.collect_set(F.when(ok, F.col("page_no")))).alias("_landed"),
        F.collect_set(F.when(short, F.col("page_no"))).alias("_short"),
        F.count(F.when(ok, 1)).alias("_ok"),
        F.max(F.col("paged")).alias("_paged"))
    # pages 0..p all landed <=> p < number of leading pages 0,1,2,... in the sorted set
    leading = F.aggregate("_landed", F.lit(0),
                          lambda acc, x: F.when(x == acc, acc + 1).otherwise(acc))
    finished = F.exists("_short", lambda s: s < leading)
    complete = F.when(F.coalesce(F.col("_paged"), F.lit(False)), finished).otherwise(F.col("_ok") > 0)
    return g.select(*keys, "replies", "throttled", "pages_landed", complete.alias("complete"))


def paging_completeness(spark, landing_dir):
    """Whether each slice's paging finished in each run."""
    return slice_completeness(landing_table(spark, landing_dir, "landed_pages"),
                              landing_table(spark, landing_dir, "request_specs"))


def page_changes(pages: DataFrame) -> DataFrame:
    """For every page fetched again in a later run, whether its content changed.

    A page's body in a run is its newest reply's; bodies compare without BOM, with LF
    line ends and without trailing line breaks.  Only a 64-bit digest of each body
    travels through the window's shuffle.
    """
    keyed = pages.select(*PAGE, "run_time", "received_at", "reply_id",
                         F.sha2(normalized_body("body"), 256).alias("_digest"))
    per_run = keyed.groupBy(*PAGE, "run_time").agg(
        F.max(F.struct("received_at", "reply_id", "_digest")).alias("_b"))
    w = Window.partitionBy(*PAGE).orderBy("run_time")
    seq = per_run.select(*PAGE, "run_time", F.lag("run_time").over(w).alias("previous_run"),
                         F.col("_b._digest").alias("_d"), F.lag("_b._digest").over(w).alias("_pd"))
    return seq.where(F.col("previous_run").isNotNull()).select(
        *PAGE, "run_time", "previous_run", (F.col("_d") != F.col("_pd")).alias("changed"))


def changed_pages_between_runs(spark, landing_dir):
    """Pages fetched again in a later run, flagged when their content changed."""
    return page_changes(_ok_pages(spark, landing_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = ("(length(regexp_replace(body, '\\r?\\n$', '')) "
            "- length(replace(regexp_replace(body, '\\r?\\n$', ''), chr(10), '')))")

INGESTION_RUN_LOG_SQL = f"""
SELECT dataset, run_time, count(*) AS replies, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status NOT IN (200, 429)) AS failed,
       coalesce(sum(CASE WHEN status = 200 THEN {_RECORDS} END), 0) AS records,
       coalesce(sum(CASE WHEN status = 200 THEN octet_length(encode(body)) END), 0) AS body_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM landed_pages GROUP BY dataset, run_time
"""

HEADER_DRIFT_REPORT_SQL = f"""
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS columns, count(*) AS replies,
       count(DISTINCT dataset) AS datasets, header = '{CANONICAL_HEADER}' AS canonical
FROM (SELECT regexp_extract(regexp_replace(body, '^\\x{{FEFF}}', ''), '^([^\\r\\n]*)', 1) AS header, dataset
      FROM landed_pages WHERE status = 200) t
GROUP BY header
"""

PAGING_COMPLETENESS_SQL = f"""
WITH p AS (SELECT l.*, s.paged, s.page_size, {_RECORDS} AS records
           FROM landed_pages l LEFT JOIN request_specs s USING (dataset)),
g AS (SELECT dataset, run_time, section_id, year, period_id, count(*) AS replies,
             count(*) FILTER (WHERE status = 429) AS throttled,
             count(DISTINCT CASE WHEN status = 200 THEN page_no END) AS pages_landed,
             list_distinct(list(page_no) FILTER (WHERE status = 200)) AS landed,
             list(page_no) FILTER (WHERE status = 200 AND records < page_size) AS short,
             count(*) FILTER (WHERE status = 200) AS ok, bool_or(paged) AS paged
      FROM p GROUP BY dataset, run_time, section_id, year, period_id)
SELECT dataset, run_time, section_id, year, period_id, replies, throttled, pages_landed,
       CASE WHEN coalesce(paged, false)
            THEN coalesce(len(list_filter(short, lambda s: len(list_filter(range(0, s + 1),
                     lambda q: NOT list_contains(landed, q))) = 0)) > 0, false)
            ELSE ok > 0 END AS complete
FROM g
"""

CHANGED_PAGES_BETWEEN_RUNS_SQL = """
WITH b AS (
  SELECT dataset, section_id, year, period_id, page_no, run_time,
         regexp_replace(replace(regexp_replace(body, '^\\x{FEFF}', ''), chr(13) || chr(10), chr(10)),
                        '[\\r\\n]+$', '') AS nb,
         row_number() OVER (PARTITION BY dataset, section_id, year, period_id, page_no, run_time
                            ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM landed_pages WHERE status = 200),
s AS (SELECT *, lag(run_time) OVER w AS previous_run, lag(nb) OVER w AS pb FROM b WHERE rn = 1
      WINDOW w AS (PARTITION BY dataset, section_id, year, period_id, page_no ORDER BY run_time))
SELECT dataset, section_id, year, period_id, page_no, run_time, previous_run, nb <> pb AS changed
FROM s WHERE previous_run IS NOT NULL
"""
