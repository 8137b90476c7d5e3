"""The star schema kept up to date run by run: only what a run adds is written.

Beside the nine tables stand what has been seen of the observations, the dictionary rows and the
members used in each slot.  A run's rows are first reduced to those not seen before, comparing only
the buckets that they fall into.  A table that gains nothing isn't touched.  A run counts once its
rows stand in ``log``, which is written last; repeating a load that was stopped adds nothing twice,
because every row carries the run that added it and each table remembers its last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.plans.harmonize import run_concurrently
from statstar.plans.star import (fact_rows, period_dimension, section_dimension, variable_dimension, year_dimension)
from statstar.schema import OBSERVATION_COLUMNS, SLICE_COLUMNS, SLOTS, slot_columns
from statstar.session import cut_lineage, new_workspace
from statstar.sinks.buckets import merge_buckets, missing_rows, read_buckets
from statstar.sinks.versions import read_if_present
from statstar.sources.landing import landing_table

DATASETS = ("observations", "positions", "section_periods", "periods", "year_dictionary")
DICTIONARY_TABLES = {"dim_variable": ("section_periods", variable_dimension), "dim_section": ("section_periods", section_dimension),
                     "dim_period": ("periods", period_dimension), "dim_year": ("year_dictionary", year_dimension)}
TABLES = ["fact_observations", *[f"dim_slot_{n}" for n in SLOTS], *DICTIONARY_TABLES]
LABELS = ["dimension_id", "position_id", "dimension_name", "position_name"]
LOG_SCHEMA = "run_time string, table_name string, rows bigint, added bigint"


def _append(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    return batch if stored is None else stored.unionByName(batch)


def add_missing(rows: DataFrame, path: str, run: str, by) -> DataFrame:
    """Extend a table of distinct rows by those it lacks and return them; without any, nothing is written."""
    new = cut_lineage(missing_rows(rows, path, by), "new-rows")
    if not new.isEmpty():
        merge_buckets(new.withColumn("added_run", F.lit(run)), path, by, _append, step=run)
    return new


def load_star_run(landed: dict[str, DataFrame], path: str, run: str) -> list[tuple]:
    """Load one run's landed rows (by dataset) and return (run, table, rows, added) of the nine tables."""
    spark = landed["observations"].sparkSession
    seen = f"{path}/seen_observations"
    new = cut_lineage(missing_rows(landed["observations"].select(*OBSERVATION_COLUMNS), seen, SLICE_COLUMNS), "new-observations")
    if not new.isEmpty():
        stamped = fact_rows(new).withColumn("added_run", F.lit(run))
        merge_buckets(stamped, f"{path}/fact_observations", ["variable_id", "section_id", "period_id", "year_id"], _append, step=run)
        slots = F.explode(F.array(*[F.struct(F.lit(n).alias("slot"), F.col(slot_columns(n)[0]).alias("dimension_id"),
                                             F.col(slot_columns(n)[1]).alias("position_id")) for n in SLOTS])).alias("m")
        members = new.select(slots).select("m.*").where("dimension_id is not null and position_id is not null")
        add_missing(members, f"{path}/seen_members", run, ["dimension_id"])
        # Last, so that a load stopped before finds the same new rows again.
        merge_buckets(new, seen, SLICE_COLUMNS, _append, step=run)
    add_missing(landed["positions"].select(*LABELS), f"{path}/seen_positions", run, ["dimension_id"])
    positions, used = (read_buckets(spark, f"{path}/{t}") for t in ("seen_positions", "seen_members"))

    def dimension(table):
        if table in DICTIONARY_TABLES:
            dataset, build = DICTIONARY_TABLES[table]
            rows = build(landed[dataset])
        elif positions is None or used is None:
            return
        else:
            of_slot = used.where(F.col("slot") == int(table[-1])).select("dimension_id", "position_id")
            rows = positions.select(*LABELS).join(of_slot, ["dimension_id", "position_id"], "left_semi")
        add_missing(rows, f"{path}/{table}", run, rows.columns[:1])

    run_concurrently(dimension, TABLES[1:])

    def size(table):
        rows = read_buckets(spark, f"{path}/{table}")
        if rows is None:
            return 0, 0
        return tuple(rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("added_run") == run, 1))).first())
    return run_concurrently(lambda table: (run, table, *size(table)), TABLES)


def refresh_star_incrementally(spark: SparkSession, landing_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every run not loaded yet, oldest first; return the log with each table's size and growth."""
    path = table_path or new_workspace(spark, "incremental-star")
    landed = {name: landing_table(spark, landing_dir, name) for name in DATASETS}
    log = read_if_present(spark, f"{path}/log")
    done = set() if log is None else {r.run_time for r in log.select("run_time").distinct().collect()}
    runs = {r.run_time for df in landed.values() for r in df.select("run_time").distinct().collect()}
    for run in sorted(runs - done):
        rows = load_star_run({name: df.where(F.col("run_time") == run) for name, df in landed.items()}, path, run)
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
    log = read_if_present(spark, f"{path}/log")
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log.select("run_time", "table_name", "rows", "added")
