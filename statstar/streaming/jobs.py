"""Streaming jobs over landed observations and API replies.

No job drops rows for lateness: results are exact once all input is in.  Every
micro-batch is merged into a bucketed table (``sinks.buckets``), of which it rewrites
only the buckets it touches.  Distinct rows and latest values need no state besides
that table.  The other jobs keep one row of state per key (window, second of a
dataset's replies, or cell) and replace the keys that changed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statstar.operators.cells import LATEST_ROW_ORDER
from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS, OBSERVATION_COLUMNS, SLICE_COLUMNS
from statstar.sinks.buckets import merge_buckets, replacing

ADDRESS = list(ADDRESS_COLUMNS)


def _sink(changes: DataFrame, output_path: str, checkpoint: str, name: str, by, merge,
          output_mode: str = "update", trigger=None):
    """Merge every micro-batch into the table at ``output_path``; a replayed batch changes nothing."""
    def batch(df, batch_id):
        if output_mode == "append":  # rows as landed: reading the few columns that name the buckets again is cheap
            merge_buckets(df, output_path, by, merge)
            return
        df.persist()  # grouped with state: computed once for its buckets and its rows
        try:
            merge_buckets(df, output_path, by, merge)
        finally:
            df.unpersist()
    writer = (changes.writeStream.outputMode(output_mode).queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(batch))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_completion(query, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process what is there and stop."""
    query.awaitTermination(timeout_seconds)
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- harmonize

def merge_first_landed(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Distinct data rows of both inputs with when they first landed."""
    return (batch if stored is None else stored.unionByName(batch)).groupBy(*OBSERVATION_COLUMNS).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.min("first_run").alias("first_run"))


def harmonize_stream(observations: DataFrame, output_path: str, checkpoint: str, trigger=None):
    """Start the harmonize stream; the current table is ``read_buckets``."""
    rows = observations.select(*OBSERVATION_COLUMNS, F.col("landed_at").alias("first_landed_at"),
                               F.col("run_time").alias("first_run"))
    return _sink(rows, output_path, checkpoint, "harmonize_observations", SLICE_COLUMNS, merge_first_landed,
                 "append", trigger)


# ---------------------------------------------------------------- latest values

def merge_latest_rows(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current row of every cell: the greatest by run, landing, file, then measure columns.

    A late row of an older run orders below the stored one, so it never replaces it.
    """
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ROW_ORDER])).alias("_b")
    rows = by_key(batch if stored is None else stored.unionByName(batch), ADDRESS)
    return rows.groupBy(*ADDRESS).agg(best).select(*ADDRESS, "_b.*")


def latest_values_stream(observations: DataFrame, output_path: str, checkpoint: str, trigger=None):
    """Start the latest-values stream; the current table is ``read_buckets``."""
    return _sink(observations.select(*ADDRESS, *LATEST_ROW_ORDER), output_path, checkpoint, "latest_values",
                 SLICE_COLUMNS, merge_latest_rows, "append", trigger)


# ---------------------------------------------------------------- landing windows

def landing_window_changes(observations: DataFrame, late_days: int = 3) -> DataFrame:
    """Rows, empty values and late landings per variable and hour of landing (UTC)."""
    run_midnight = F.timestamp_seconds(F.unix_date(F.to_date("run_time")).cast("bigint") * 86400)
    late = F.col("landed_at") >= run_midnight + F.expr(f"INTERVAL {late_days} DAYS")
    g = observations.groupBy(F.window("landed_at", "1 hour"), "variable_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(late, 1)).alias("late_rows"))
    return g.select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "variable_id", "rows",
                    "null_values", "late_rows")


def landing_windows_stream(observations: DataFrame, output_path: str, checkpoint: str, trigger=None):
    """Start the landing-volume stream; the current table is ``read_buckets``."""
    return _sink(landing_window_changes(observations), output_path, checkpoint, "landing_windows",
                 ["window_start"], replacing(["window_start", "variable_id"]), trigger=trigger)


# ---------------------------------------------------------------- fetch monitor

REPLY_SECOND = ("received_second", "dataset")


def reply_second_changes(replies: DataFrame) -> DataFrame:
    """Reply outcomes per dataset and second, with the second's first and last reply time.

    The state is one small row per second with replies, whatever the number of replies.
    """
    ok = F.col("status") == 200
    return replies.groupBy(F.date_trunc("second", "received_at").alias("received_second"), "dataset").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(F.col("status") == 429, 1)).alias("throttled"),
        F.count(F.when(~ok & (F.col("status") != 429), 1)).alias("failed"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


def daily_outcomes(seconds: DataFrame) -> DataFrame:
    """Replies per dataset and UTC day: outcomes and the longest gap between replies.

    Replies within one second are less than a second apart, so only gaps between seconds
    count towards whole seconds.  A day has at most 86,400 rows per dataset.
    """
    day = F.window("received_second", "1 day").start
    in_order = Window.partitionBy("window_start", "dataset").orderBy("received_second")
    gap = F.unix_micros("first_received") - F.lag(F.unix_micros("last_received")).over(in_order)
    days = seconds.withColumn("window_start", day).withColumn("_gap", gap)
    longest = F.floor(F.coalesce(F.max("_gap"), F.lit(0)) / 1_000_000).cast("bigint")
    return days.groupBy("window_start", "dataset").agg(
        *[F.sum(c).alias(c) for c in ("replies", "ok", "throttled", "failed")],
        longest.alias("max_gap_seconds"))


def fetch_monitor_stream(replies: DataFrame, output_path: str, checkpoint: str, trigger=None):
    """Start the reply monitor; read with ``daily_outcomes(read_buckets(..))``."""
    return _sink(reply_second_changes(replies), output_path, checkpoint, "fetch_monitor",
                 [F.to_date("received_second")], replacing(REPLY_SECOND), trigger=trigger)


# ---------------------------------------------------------------- revision events

def revision_state(observations: DataFrame) -> DataFrame:
    """Per cell, the set of (run_time, value) pairs seen so far (a handful per cell)."""
    return observations.groupBy(*ADDRESS).agg(
        F.collect_set(F.struct("run_time", "value")).alias("pairs"))


def events_from_state(state: DataFrame) -> DataFrame:
    """A cell's full current list of revisions, or one ``withdrawn`` row when it has none.

    Each run's value is the greatest text among its rows (NULL lowest); consecutive
    runs whose values differ (NULL equal to NULL) give an event.
    """
    runs = F.array_sort(F.array_distinct(F.transform("pairs", lambda p: p["run_time"])))
    per_run = F.transform(runs, lambda r: F.struct(
        r.alias("run"),
        F.array_max(F.transform(F.filter("pairs", lambda p: p["run_time"] == r),
                                lambda p: p["value"])).alias("value")))
    s = state.select(*ADDRESS, per_run.alias("_v"))
    steps = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_v") - 1, F.lit(1))),
                        lambda i: F.struct(F.element_at("_v", i).alias("p"),
                                           F.element_at("_v", i + 1).alias("c")))
    changed = F.filter(steps, lambda e: e["c"].isNotNull()
                       & ~e["p"]["value"].eqNullSafe(e["c"]["value"]))
    e = s.select(*ADDRESS, F.explode_outer(F.when(F.size("_v") > 1, changed)).alias("_e"))
    return e.select(*ADDRESS,
                    F.col("_e.p.run").alias("previous_run"), F.col("_e.c.run").alias("run_time"),
                    F.col("_e.p.value").alias("previous_value"), F.col("_e.c.value").alias("value"),
                    F.col("_e").isNull().alias("withdrawn"))


def revision_events_stream(observations: DataFrame, output_path: str, checkpoint: str, trigger=None):
    """Start the revision stream; the current table is ``read_buckets``.

    The state store keeps each cell's (run, value) pairs; every micro-batch re-derives
    the full event list of the cells it touched, which replaces their earlier events,
    so events disproved by late rows of an older run are withdrawn.
    """
    def merge(stored, batch):
        return replacing(ADDRESS)(stored, events_from_state(batch)).where("not withdrawn")
    return _sink(revision_state(observations), output_path, checkpoint, "revision_events", SLICE_COLUMNS, merge,
                 trigger=trigger)
