"""The nightly load: new ingestion runs merged into the stored observations.

The merged ``observations`` are a bucketed table, of which a run rewrites only the slices' buckets
that it changes.  Beside it each load has a folder of its own with the newest ``pages`` seen and
the ``quarantine`` of the run.  A load counts once its row stands in ``log``, which is written
last: a job that stops halfway is repeated by the next one, and a run already merged isn't
merged twice.  One loader at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.functions.csvtext import normalized_body
from statstar.functions.numbers import is_plain_decimal
from statstar.plans.pages import PAGE
from statstar.schema import ADDRESS_COLUMNS, MEASURE_COLUMNS, OBSERVATION_COLUMNS, SLICE_COLUMNS
from statstar.session import new_workspace
from statstar.sinks.buckets import merge_buckets, written_rows
from statstar.sinks.versions import read_if_present
from statstar.sources.csvpages import parse_csv_pages
from statstar.sources.landing import landing_table

LOG_COLUMNS = ["run_time", "pages", "skipped_pages", "quarantined", "inserted", "updated", "unchanged"]
LOG_SCHEMA = ("run_time string, pages bigint, skipped_pages bigint, quarantined bigint, inserted bigint, "
              "updated bigint, unchanged bigint, folder string")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seen_pages(replies: DataFrame, before: DataFrame | None, run: str) -> DataFrame:
    """Every page's newest content up to ``run``: digest, run, reply and whether that run changed it.

    Bodies stay where they are; only their digests are shuffled.
    """
    reply = F.struct("received_at", "reply_id", F.sha2(normalized_body("body"), 256).alias("digest"))
    new = replies.groupBy(*PAGE).agg(F.max(reply).alias("new"), F.lit(None).cast("string").alias("old"),
                                     F.lit(None).cast("string").alias("old_run"))
    if before is not None:
        new = new.unionByName(before.select(*PAGE, F.lit(None).cast(new.schema["new"].dataType).alias("new"),
                                            F.col("digest").alias("old"), F.col("run_time").alias("old_run")))
    both = new.groupBy(*PAGE).agg(F.max("new").alias("new"), F.max("old").alias("old"), F.max("old_run").alias("old_run"))
    fresh = F.col("new").isNotNull()
    return both.select(
        *PAGE, F.coalesce("new.digest", "old").alias("digest"), F.when(fresh, F.lit(run)).otherwise(F.col("old_run")).alias("run_time"),
        F.col("new.reply_id").alias("reply_id"), (fresh & ~F.col("new.digest").eqNullSafe(F.col("old"))).alias("changed"))


def merge_records(records: DataFrame, before: DataFrame | None, run: str) -> DataFrame:
    """The observations after ``run``: one row per address, with the run that last wrote it and the outcome.

    Of an address's records in the run, the one of the greatest reply, then the last one, counts.
    ``outcome`` is 'inserted', 'updated' or 'unchanged', and NULL where the run has no record.
    """
    measures = F.struct(*MEASURE_COLUMNS)
    rows = records.select(*ADDRESS_COLUMNS, F.struct("reply_id", "record_no", measures.alias("row")).alias("new"),
                          F.lit(None).cast("struct<run_time: string, row: struct<%s>>" % ", ".join(
                              f"{c}: string" for c in MEASURE_COLUMNS)).alias("old"))
    if before is not None:
        rows = rows.unionByName(before.select(
            *ADDRESS_COLUMNS, F.lit(None).cast(rows.schema["new"].dataType).alias("new"),
            F.struct("run_time", measures.alias("row")).alias("old")))
    both = rows.groupBy(*ADDRESS_COLUMNS).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    outcome = (F.when(F.col("new").isNull(), F.lit(None).cast("string")).when(F.col("old").isNull(), "inserted")
               .when(F.col("new.row").eqNullSafe(F.col("old.row")), "unchanged").otherwise("updated"))
    both = both.withColumn("outcome", outcome).withColumn("row", F.coalesce("new.row", "old.row"))
    return both.select(*ADDRESS_COLUMNS, *[F.col(f"row.{c}").alias(c) for c in MEASURE_COLUMNS],
                       F.when(F.col("outcome").isin("inserted", "updated"), F.lit(run)).otherwise(
                           F.col("old.run_time")).alias("run_time"), "outcome")


def load_pages(replies: DataFrame, run: str, path: str, previous: str | None) -> tuple:
    """Load one run's successful replies on top of the load in folder ``previous``; return its log row."""
    spark, folder = replies.sparkSession, f"load-{run}-{uuid.uuid4().hex[:8]}"

    def before(table):
        return spark.read.parquet(f"{path}/{previous}/{table}") if previous else None

    pages = _written(seen_pages(replies, before("pages"), run), f"{path}/{folder}/pages")
    of_run = pages.where(F.col("run_time") == run)
    changed = replies.join(of_run.where("changed").select("reply_id"), "reply_id", "left_semi")
    records = _written(parse_csv_pages(changed, OBSERVATION_COLUMNS).withColumn(
        "readable", F.coalesce(is_plain_decimal("value"), F.lit(True))), f"{path}/{folder}/records")
    quarantine = _written(records.where("not readable").drop("readable"), f"{path}/{folder}/quarantine")
    table = f"{path}/observations"
    merge_buckets(records.where("readable"), table, SLICE_COLUMNS, lambda stored, batch: merge_records(batch, stored, run), step=run)
    outcomes = {r.outcome: r["count"] for r in written_rows(spark, table, run).groupBy("outcome").count().collect()}
    return (run, of_run.count(), of_run.where("not changed").count(), quarantine.count(),
            *[outcomes.get(x, 0) for x in ("inserted", "updated", "unchanged")], folder)


def nightly_incremental_load(spark: SparkSession, landing_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every run not loaded yet, oldest first, and return the log: one row per run.

    Pages whose content is that of the last run having them are skipped, records with
    an unreadable value go to the quarantine, and the others are merged by address.  Runs must
    arrive in order: one older than a loaded run raises an error, since it would
    replace newer figures.
    """
    path = table_path or new_workspace(spark, "nightly")
    pages = landing_table(spark, landing_dir, "landed_pages").where("status = 200")
    log = read_if_present(spark, f"{path}/log")
    loaded = {} if log is None else {r.run_time: r.folder for r in log.select("run_time", "folder").collect()}
    new = sorted({r.run_time for r in pages.select("run_time").distinct().collect()} - set(loaded))
    if loaded and new and new[0] < max(loaded):
        raise ValueError(f"run {new[0]} landed after run {max(loaded)} was loaded; load all runs into a new table")
    for run in new:
        previous = loaded[max(loaded)] if loaded else None
        row = load_pages(pages.where(F.col("run_time") == run), run, path, previous)
        spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
        loaded[run] = row[-1]
    if not loaded:
        return spark.createDataFrame([], LOG_SCHEMA).select(*LOG_COLUMNS)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").select(*LOG_COLUMNS)
