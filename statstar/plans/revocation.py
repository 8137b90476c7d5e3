"""Current figures that can forget an ingestion run, as if it had never been loaded.

``figures`` keeps every run's figure of every cell; ``current`` (one figure a cell) is derived
from it bucket by bucket, and ``slot_uses`` (cells per slot member) from ``current``.  Taking a run back
rewrites only the buckets in which it landed something.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS, SLICE_COLUMNS, SLOTS, slot_columns
from statstar.session import cut_lineage, new_workspace
from statstar.sinks.buckets import BUCKET, derive_buckets, merge_buckets, read_buckets, touched_rows
from statstar.sinks.versions import read_if_present
from statstar.sources.landing import landing_table

ADDRESS = list(ADDRESS_COLUMNS)


def _newest(rows: DataFrame) -> DataFrame:
    return by_key(rows, ADDRESS).groupBy(*ADDRESS, BUCKET).agg(F.max(F.struct("run_time", "value")).alias("f")).select(*ADDRESS, BUCKET, "f.*")


def _slot_uses(rows: DataFrame) -> DataFrame:
    members = F.explode(F.array(*[F.struct(
        F.lit(n).alias("slot"), F.col(slot_columns(n)[0]).alias("dimension_id"), F.col(slot_columns(n)[1]).alias("position_id"))
        for n in SLOTS])).alias("m")
    return rows.select(BUCKET, members).select(BUCKET, "m.*").where(
        "dimension_id is not null and position_id is not null").groupBy(BUCKET, "slot", "dimension_id", "position_id").agg(
        F.count(F.lit(1)).alias("cells"))


def _update_derived(spark: SparkSession, path: str) -> None:
    for source, name, derive in (("figures", "current", _newest), ("current", "slot_uses", _slot_uses)):
        derive_buckets(spark, f"{path}/{source}", f"{path}/{name}", SLICE_COLUMNS, derive)


def revoked_runs(spark: SparkSession, path: str) -> set[str]:
    rows = read_if_present(spark, f"{path}/revoked")
    return set() if rows is None else {r.run_time for r in rows.select("run_time").distinct().collect()}


def load_figures(observations: DataFrame, path: str) -> None:
    """Merge landed observations, in any order and number of times; revoked runs stay out."""
    def merge(stored, batch):
        rows = batch if stored is None else stored.unionByName(batch)
        return by_key(rows, ADDRESS).groupBy(*ADDRESS, "run_time").agg(F.max("value").alias("value"))

    spark = observations.sparkSession
    rows = observations.where(~F.col("run_time").isin(*revoked_runs(spark, path))).select(*ADDRESS, "run_time", "value")
    merge_buckets(rows, f"{path}/figures", SLICE_COLUMNS, merge)
    _update_derived(spark, path)


def current_figures(spark: SparkSession, path: str) -> DataFrame:
    """One row per cell: the greatest value of its newest run, and that run."""
    return read_buckets(spark, f"{path}/current")


def slot_members(spark: SparkSession, path: str) -> DataFrame:
    """Members used in each slot of the current cells, with the number of cells."""
    return read_buckets(spark, f"{path}/slot_uses").groupBy("slot", "dimension_id", "position_id").agg(F.sum("cells").alias("cells"))


def revoke_run(spark: SparkSession, path: str, run_time: str) -> DataFrame:
    """Take a run back; one row per cell that it landed, with its figure before and after.

    The run is remembered, so later loads leave it out.  Taking it back again changes nothing.
    """
    landed = read_buckets(spark, f"{path}/figures").where(F.col("run_time") == run_time)
    figure = F.struct("run_time", "value")
    other = F.col("run_time") != run_time
    cells = by_key(touched_rows(landed, f"{path}/figures", SLICE_COLUMNS), ADDRESS).groupBy(*ADDRESS).agg(
        F.max(figure).alias("before"), F.max(F.when(other, figure)).alias("after"), F.min(other).alias("untouched"))
    report = cut_lineage(cells.where("not untouched").select(
        *ADDRESS, F.col("before.value").alias("value_before"), F.col("before.run_time").alias("run_before"),
        F.col("after.value").alias("value_after"), F.col("after.run_time").alias("run_after")), "revoked-cells")
    spark.createDataFrame([(run_time,)], "run_time string").coalesce(1).write.mode("append").parquet(f"{path}/revoked")
    merge_buckets(landed, f"{path}/figures", SLICE_COLUMNS, lambda stored, batch: stored.where(other))
    _update_derived(spark, path)
    return report


def revoke_ingestion_run(spark: SparkSession, landing_dir: str, run_time: str = "2025-04-14",
                         table_path: str | None = None) -> DataFrame:
    """Load all landed runs, then take one back and report what that changed."""
    path = table_path or new_workspace(spark, "figures")
    load_figures(landing_table(spark, landing_dir, "observations"), path)
    return revoke_run(spark, path, run_time)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADDR = ", ".join(ADDRESS)

REVOKE_INGESTION_RUN_SQL = f"""
WITH v AS (SELECT {_ADDR}, run_time, max(value) AS value FROM observations GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY {_ADDR} ORDER BY run_time DESC) AS n,
             max((run_time = '2025-04-14')::INT) OVER (PARTITION BY {_ADDR}) AS landed FROM v),
a AS (SELECT *, row_number() OVER (PARTITION BY {_ADDR} ORDER BY run_time DESC) AS n FROM v WHERE run_time <> '2025-04-14')
SELECT {", ".join(f"b.{c}" for c in ADDRESS)}, b.value AS value_before, b.run_time AS run_before,
       a.value AS value_after, a.run_time AS run_after
FROM b LEFT JOIN a ON a.n = 1 AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ADDRESS)}
WHERE b.n = 1 AND b.landed = 1
"""
