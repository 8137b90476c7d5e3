"""Run history of observations and dictionaries: latest values, point-in-time views,
revisions, type-2 label histories and incremental loads.

Batch forms compute the answer from all landed runs; the ``merge_*`` and
``load_run`` forms apply one run at a time to a stored table, giving the same result
when runs are applied in order and changing nothing when a run is applied again.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators.cells import LATEST_ROW_ORDER, latest_rows
from statstar.operators.dealing import by_key
from statstar.operators.dedup import data_rows
from statstar.operators.history import run_values, scd2_versions, value_changes
from statstar.schema import ADDRESS_COLUMNS, DEFAULT_SNAPSHOT_DATE, OBSERVATION_COLUMNS, SLICE_COLUMNS
from statstar.session import new_workspace, unique_namespace
from statstar.sinks.tables import (append_table, ensure_namespace, overwrite_table,
                                   partitioned_snapshot_write, snapshot_stamp)
from statstar.sinks.buckets import merge_buckets, read_buckets, written_rows
from statstar.sinks.versions import current_version, read_if_present, replace_version
from statstar.sources.landing import landing_table

ADDRESS = list(ADDRESS_COLUMNS)


def _obs(spark, landing_dir):
    return landing_table(spark, landing_dir, "observations")


# ---------------------------------------------------------------- latest and as-of

def latest_values(observations: DataFrame) -> DataFrame:
    """One current row per address, with the number of runs that landed it."""
    payload = ("missing_reason_id", "confidentiality_id", "flag_id", "value", "value_text",
               "value_precision", "run_time", "landed_at")
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ROW_ORDER])).alias("_best")
    g = observations.groupBy(*ADDRESS).agg(best, F.count_distinct("run_time").alias("versions"))
    return g.select(*ADDRESS, *[F.col(f"_best.{c}").alias(c) for c in payload], "versions")


def latest_observation_values(spark, landing_dir, table_path: str | None = None):
    """Merge the landed rows into the table of current cells at ``table_path`` and return it.

    Newer rows replace older ones, whatever order runs arrive in; landing a run again
    changes nothing.  Without a path the table starts empty in a folder of its own.
    """
    path = table_path or new_workspace(spark, "latest-values")
    merge_buckets(_obs(spark, landing_dir), path, SLICE_COLUMNS, merge_latest)
    return read_buckets(spark, path).select(*ADDRESS, "missing_reason_id", "confidentiality_id", "flag_id", "value",
                         "value_text", "value_precision", "run_time", "landed_at",
                         F.size("runs").cast("bigint").alias("versions"))


def as_of(observations: DataFrame, as_of_run: str) -> DataFrame:
    """Each cell as it stood after run ``as_of_run`` (runs compared as text)."""
    rows = observations.where(F.col("run_time") <= F.lit(as_of_run))
    best = latest_rows(rows, ADDRESS, LATEST_ROW_ORDER)
    return best.select(*ADDRESS, "value", "value_text", "flag_id", "run_time")


def observations_as_of_run(spark, landing_dir, as_of_run: str = "2025-04-14"):
    """Point-in-time view of every cell after a given ingestion run."""
    return as_of(_obs(spark, landing_dir), as_of_run)


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landed rows into a latest-values table.

    A batch row replaces the stored row of its address only when it orders after it
    (newer run, then later landing, ...), so older runs arriving late never win and
    re-applying a batch changes nothing.  ``versions`` counts distinct runs and is
    kept per address as the set of runs seen.
    """
    cols = ADDRESS + ["missing_reason_id", "confidentiality_id", "flag_id", "value",
                      "value_text", "value_precision", "run_time", "landed_at", "source_file"]
    incoming = batch.select(*cols, F.array(F.col("run_time")).alias("runs"))
    rows = incoming if current is None else current.select(*cols, "runs").unionByName(incoming)
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ROW_ORDER])).alias("_best")
    g = by_key(rows, ADDRESS).groupBy(*ADDRESS).agg(best, F.array_distinct(F.flatten(F.collect_list("runs")))
                                   .alias("runs"))
    payload = [c for c in cols if c not in ADDRESS]
    return g.select(*ADDRESS, *[F.col(f"_best.{c}").alias(c) for c in payload],
                    F.array_sort("runs").alias("runs"))


# ---------------------------------------------------------------- revisions

def revisions(observations: DataFrame) -> DataFrame:
    """Every change of a cell's value from one run to the next."""
    return value_changes(run_values(observations))


def observation_revisions(spark, landing_dir):
    """Value revisions between consecutive runs of every cell."""
    return revisions(_obs(spark, landing_dir))


# ---------------------------------------------------------------- type-2 histories

POSITION_KEY = ("section_id", "dimension_id", "position_id")
POSITION_LABELS = ("dimension_name", "position_name")
VARIABLE_KEY = ("variable_id", "section_id", "period_id")
VARIABLE_LABELS = ("variable_name", "section_name")


def update_label_history(rows: DataFrame, keys, labels, path: str) -> DataFrame:
    """Bring the type-2 history stored at ``path`` up to date with the landed dictionary rows.

    Runs not merged before are merged one by one, oldest first.  The first load, and a run that
    lands after newer ones were merged, compute the history from all landed runs instead.  A run
    counts as landed whole: once merged it is not read again.
    """
    spark = rows.sparkSession
    cols = [*keys, *labels, "valid_from", "valid_to", "is_current"]
    merged = read_if_present(spark, f"{path}/runs")
    done = set() if merged is None else {r.run_time for r in merged.collect()}
    landed = {r.run_time for r in rows.select("run_time").distinct().collect()}
    new = sorted(landed - done)
    history = current_version(spark, path)
    if history is None or (new and new[0] < max(done, default="")):
        history = replace_version(scd2_versions(rows, keys, labels).select(*cols), path)
    else:
        for run in new:
            step = merge_scd2(history, rows.where(F.col("run_time") == run), keys, labels)
            history = replace_version(step.select(*cols), path)
    if new:
        spark.createDataFrame([(run,) for run in new], "run_time string").coalesce(1).write.mode(
            "append").parquet(f"{path}/runs")
    return history


def scd2_position_labels(spark, landing_dir, table_path: str | None = None):
    """Type-2 history of member labels per (section, dimension, position), merged at ``table_path``."""
    return update_label_history(landing_table(spark, landing_dir, "positions"), POSITION_KEY,
                                POSITION_LABELS, table_path or new_workspace(spark, "position-labels"))


def scd2_variable_names(spark, landing_dir, table_path: str | None = None):
    """Type-2 history of variable and section names per (variable, section, period), merged at
    ``table_path``."""
    return update_label_history(landing_table(spark, landing_dir, "section_periods"), VARIABLE_KEY,
                                VARIABLE_LABELS, table_path or new_workspace(spark, "variable-names"))


def merge_scd2(history: DataFrame | None, run_rows: DataFrame, keys, labels) -> DataFrame:
    """Apply one run's dictionary rows to a type-2 history.

    Versions of keys whose labels changed are closed at the run and a new current
    version is inserted; new keys get a first version; keys absent from the run stay
    open.  Re-applying a run already in the history changes nothing.  The run must not
    be older than the newest run already applied.
    """
    keys, labels = list(keys), list(labels)
    best = F.max(F.struct(*labels)).alias("_l")
    incoming = (run_rows.groupBy(*keys, "run_time").agg(best)
                .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in labels],
                        F.col("run_time").alias("valid_from")))
    if history is None:
        return incoming.withColumn("valid_to", F.lit(None).cast("string")).withColumn(
            "is_current", F.lit(True))
    cols = keys + labels + ["valid_from", "valid_to", "is_current"]
    current = history.where("is_current").select(*keys, *labels, "valid_from")
    joined = incoming.alias("n").join(
        current.alias("c"), [F.col(f"n.{k}") == F.col(f"c.{k}") for k in keys], "left")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"n.{c}").eqNullSafe(F.col(f"c.{c}")) for c in labels])
    applied = F.col("n.valid_from") <= F.col("c.valid_from")
    changed = joined.where(F.col("c.valid_from").isNull() | (~same & ~applied))
    new_versions = changed.select(*[F.col(f"n.{c}").alias(c) for c in keys + labels],
                                  F.col("n.valid_from"),
                                  F.lit(None).cast("string").alias("valid_to"),
                                  F.lit(True).alias("is_current"))
    closing = changed.where(F.col("c.valid_from").isNotNull()).select(
        *[F.col(f"n.{k}").alias(k) for k in keys], F.col("n.valid_from").alias("_closed_at"))
    kept = history.join(closing, keys, "left")
    closed = kept.select(
        *keys, *labels, "valid_from",
        F.when(F.col("is_current") & F.col("_closed_at").isNotNull(), F.col("_closed_at"))
        .otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_closed_at").isNull()).alias("is_current"))
    return closed.select(*cols).unionByName(new_versions.select(*cols))


# ---------------------------------------------------------------- loads into stored tables

def _batch(observations: DataFrame, where, snapshot_date: str) -> DataFrame:
    return snapshot_stamp(data_rows(observations.where(where)), snapshot_date)


def append_observations(spark: SparkSession, landing_dir: str, cutoff: str = "2025-01-09",
                        first_snapshot: str = "2025-01-09", second_snapshot: str = "2025-07-21",
                        base_uri: str | None = None) -> DataFrame:
    """Load runs up to ``cutoff`` with an overwrite, then append the later runs.

    The append does not deduplicate against rows already stored and matches columns
    by name, so a data row present in both batches is stored twice.
    """
    obs = _obs(spark, landing_dir)
    base_uri = (base_uri or new_workspace(spark, "append")).rstrip("/")
    ns = unique_namespace("harmonized")
    ensure_namespace(spark, ns, f"{base_uri}/{ns}")
    name, path = f"{ns}.observations", f"{base_uri}/{ns}/observations"
    overwrite_table(_batch(obs, F.col("run_time") <= cutoff, first_snapshot), name, path)
    later = _batch(obs, F.col("run_time") > cutoff, second_snapshot)
    # Reversed column order on purpose: the append must match columns by name.
    append_table(later.select(*reversed(later.columns)), name)
    return spark.table(name)


def partitioned_snapshot(spark: SparkSession, landing_dir: str, base_uri: str | None = None,
                         cutoff: str = "2025-01-09") -> DataFrame:
    """Write two snapshots (and the second again) into a run_date/snapshot_date folder.

    Each write replaces only the partitions it writes, so the first snapshot survives
    and repeating the second one replaces it rather than doubling it.
    """
    obs = _obs(spark, landing_dir)
    path = f"{(base_uri or new_workspace(spark, 'snapshots')).rstrip('/')}/observations"
    first, full = data_rows(obs.where(F.col("run_time") <= cutoff)), data_rows(obs)
    partitioned_snapshot_write(first, path, "2025-01-10", "2025-01-09")
    partitioned_snapshot_write(full, path, "2025-07-22", "2025-07-21")
    partitioned_snapshot_write(full, path, "2025-07-22", "2025-07-21")
    return spark.read.option("basePath", path).parquet(path).select(
        *OBSERVATION_COLUMNS, F.col("run_date").cast("string").alias("run_date"),
        F.col("snapshot_date").cast("string").alias("snapshot_date"))


def first_seen(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Distinct data rows of both inputs, each with its least snapshot_date."""
    rows = batch if stored is None else stored.unionByName(batch)
    return by_key(rows, ADDRESS).groupBy(*OBSERVATION_COLUMNS).agg(F.min("snapshot_date").alias("snapshot_date"))


def load_run(spark: SparkSession, landed: DataFrame, run_time: str, table_path: str,
             state_path: str) -> int:
    """Add one run's new distinct data rows to an incrementally harmonized table.

    New rows are stamped with the run; rows the table already holds stay as they are (NULLs
    equal).  Only the table's buckets that hold the run's slices are compared and rewritten.
    The run is recorded in ``state_path`` last, and loading it again gives the same table, so
    a stop inside a load neither loses nor doubles rows and a finished run is never read again.
    Returns the number of rows added (0 for a run already loaded).
    """
    if run_time in loaded_runs(spark, state_path):
        return 0
    batch = landed.where(F.col("run_time") == run_time).select(
        *OBSERVATION_COLUMNS, F.col("run_time").alias("snapshot_date"))
    added = 0
    if merge_buckets(batch, table_path, SLICE_COLUMNS, first_seen):
        added = written_rows(spark, table_path).where(F.col("snapshot_date") == run_time).count()
    spark.createDataFrame([(run_time, added)], "run_time string, rows bigint") \
        .write.mode("append").parquet(state_path)
    return added


def loaded_runs(spark: SparkSession, state_path: str) -> set:
    """Runs already recorded as loaded."""
    try:
        return {r[0] for r in spark.read.parquet(state_path).select("run_time").distinct().collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def incremental_harmonize(spark: SparkSession, landing_dir: str,
                          base_uri: str | None = None) -> DataFrame:
    """Load every landed run not yet loaded, oldest first, then read the table back."""
    obs = _obs(spark, landing_dir)
    base = (base_uri or new_workspace(spark, "incremental")).rstrip("/")
    table_path, state_path = f"{base}/observations", f"{base}/_loaded_runs"
    runs = [r[0] for r in obs.select("run_time").distinct().orderBy("run_time").collect()]
    for run in runs:
        load_run(spark, obs, run, table_path, state_path)
    table = read_buckets(spark, table_path)
    if table is None:
        table = obs.select(*OBSERVATION_COLUMNS, F.col("run_time").alias("snapshot_date")).limit(0)
    return table.select(*OBSERVATION_COLUMNS, "snapshot_date")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADDR = ", ".join(ADDRESS_COLUMNS)
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in LATEST_ROW_ORDER)

LATEST_OBSERVATION_VALUES_SQL = f"""
SELECT {_ADDR}, missing_reason_id, confidentiality_id, flag_id, value, value_text,
       value_precision, run_time, landed_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY {_ADDR} ORDER BY {_ORDER}) AS rn,
             count(DISTINCT run_time) OVER (PARTITION BY {_ADDR}) AS versions
      FROM observations) t
WHERE rn = 1
"""

OBSERVATIONS_AS_OF_RUN_SQL = f"""
SELECT {_ADDR}, value, value_text, flag_id, run_time
FROM (SELECT *, row_number() OVER (PARTITION BY {_ADDR} ORDER BY {_ORDER}) AS rn
      FROM observations WHERE run_time <= '2025-04-14') t
WHERE rn = 1
"""

OBSERVATION_REVISIONS_SQL = f"""
WITH v AS (SELECT {_ADDR}, run_time, max(value) AS value FROM observations
           GROUP BY {_ADDR}, run_time),
p AS (SELECT *, lag(run_time) OVER w AS previous_run, lag(value) OVER w AS previous_value
      FROM v WINDOW w AS (PARTITION BY {_ADDR} ORDER BY run_time))
SELECT {_ADDR}, previous_run, run_time, previous_value, value FROM p
WHERE previous_run IS NOT NULL AND previous_value IS DISTINCT FROM value
"""


def _scd2_sql(table, keys, labels):
    k, lab = ", ".join(keys), ", ".join(labels)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in labels)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in labels)
    return f"""
WITH r AS (SELECT {k}, run_time, {lab} FROM (
             SELECT *, row_number() OVER (PARTITION BY {k}, run_time ORDER BY {order}) AS rn
             FROM {table}) t WHERE rn = 1),
s AS (SELECT *, CASE WHEN lag(run_time) OVER w IS NULL THEN false ELSE {same} END AS same
      FROM r WINDOW w AS (PARTITION BY {k} ORDER BY run_time)),
v AS (SELECT {k}, {lab}, run_time AS valid_from,
             lead(run_time) OVER (PARTITION BY {k} ORDER BY run_time) AS valid_to
      FROM s WHERE NOT same)
SELECT {k}, {lab}, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""


SCD2_POSITION_LABELS_SQL = _scd2_sql("positions", POSITION_KEY, POSITION_LABELS)
SCD2_VARIABLE_NAMES_SQL = _scd2_sql("section_periods", VARIABLE_KEY, VARIABLE_LABELS)

_DATA = ", ".join(OBSERVATION_COLUMNS)

INCREMENTAL_HARMONIZE_SQL = f"""
SELECT {_DATA}, min(run_time) AS snapshot_date FROM observations GROUP BY ALL
"""

APPEND_OBSERVATIONS_SQL = f"""
SELECT DISTINCT {_DATA}, '2025-01-09' AS snapshot_date FROM observations WHERE run_time <= '2025-01-09'
UNION ALL
SELECT DISTINCT {_DATA}, '2025-07-21' AS snapshot_date FROM observations WHERE run_time > '2025-01-09'
"""

PARTITIONED_SNAPSHOT_SQL = f"""
SELECT DISTINCT {_DATA}, '2025-01-10' AS run_date, '2025-01-09' AS snapshot_date
FROM observations WHERE run_time <= '2025-01-09'
UNION ALL
SELECT DISTINCT {_DATA}, '2025-07-22' AS run_date, '2025-07-21' AS snapshot_date FROM observations
"""


# ---------------------------------------------------------------- dictionary drift

def drift_between_runs(df: DataFrame, columns, runs) -> DataFrame:
    """Per run: distinct data rows, rows new since the previous run and rows gone.

    Each distinct row carries the set of runs that landed it (a handful); every run
    then checks membership of itself and its predecessor - one grouped pass, no join.
    """
    runs = sorted(runs)
    per_row = df.groupBy(*columns).agg(F.collect_set("run_time").alias("_in"))
    pairs = F.array(*[F.struct(F.lit(r).alias("run"),
                               F.lit(runs[i - 1] if i else None).cast("string").alias("prev"))
                      for i, r in enumerate(runs)])
    steps = per_row.select("_in", F.explode(pairs).alias("_s"))
    here = F.array_contains("_in", F.col("_s.run"))
    before = F.coalesce(F.array_contains("_in", F.col("_s.prev")), F.lit(False))
    return steps.groupBy(F.col("_s.run").alias("run_time"), F.col("_s.prev").alias("previous_run")).agg(
        F.count(F.when(here, 1)).alias("rows"),
        F.count(F.when(here & ~before, 1)).alias("added"),
        F.count(F.when(~here & before, 1)).alias("removed"))


def dictionary_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows added and removed in every dictionary from one landed run to the next."""
    from statstar.schema import DICTIONARY_COLUMNS
    parts = []
    for name, columns in DICTIONARY_COLUMNS.items():
        df = landing_table(spark, landing_dir, name)
        runs = [r[0] for r in df.select("run_time").distinct().collect()]
        parts.append(drift_between_runs(df, columns, runs).select(
            F.lit(name).alias("dataset"), "run_time", "previous_run", "rows", "added", "removed"))
    return reduce(DataFrame.unionAll, parts)


def _drift_sql(name, columns):
    cols = ", ".join(columns)
    return f"""
SELECT '{name}' AS dataset, r.run_time, r.previous_run,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name} WHERE run_time = r.run_time)) AS rows,
       (SELECT count(*) FROM (SELECT {cols} FROM {name} WHERE run_time = r.run_time
                              EXCEPT SELECT {cols} FROM {name} WHERE run_time IS NOT DISTINCT FROM r.previous_run)) AS added,
       (SELECT count(*) FROM (SELECT {cols} FROM {name} WHERE run_time IS NOT DISTINCT FROM r.previous_run
                              EXCEPT SELECT {cols} FROM {name} WHERE run_time = r.run_time)) AS removed
FROM (SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS previous_run
      FROM (SELECT DISTINCT run_time FROM {name})) r
"""


def _all_drift_sql():
    from statstar.schema import DICTIONARY_COLUMNS
    return " UNION ALL ".join(_drift_sql(n, c) for n, c in DICTIONARY_COLUMNS.items())


DICTIONARY_DRIFT_SQL = _all_drift_sql()
