"""Writing tables.

Tables are external: data lives at ``{base_uri}/{namespace}/{table}`` and the catalog
points at it.  A full load replaces data and schema; an append matches columns by
name.  Parquet is the default format; pass ``fmt`` for another one on the classpath.
A Parquet overwrite is not transactional: readers during the write may see a partial
table, which a transactional table format avoids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyInputError(ValueError):
    """Raised when a job would write an empty table without being allowed to."""


def refuse_empty(df: DataFrame, allow_empty: bool = False, what: str = "input") -> DataFrame:
    """Fail on an empty DataFrame unless ``allow_empty``; reads at most one row."""
    if not allow_empty and df.isEmpty():
        raise EmptyInputError(f"{what} is empty; pass allow_empty=True to write it anyway")
    return df


def snapshot_stamp(df: DataFrame, snapshot_date: str, column: str = "snapshot_date") -> DataFrame:
    """Add a constant snapshot date; an existing column is kept as it is."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(snapshot_date).cast("string"))


def run_date_stamp(df: DataFrame, run_date: str, column: str = "run_date") -> DataFrame:
    """Set the run date, replacing any existing value."""
    return df.withColumn(column, F.lit(run_date).cast("string"))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the catalog namespace if it is missing, optionally at a location."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def compact(df: DataFrame, partitions: int | None = None, rebalance: bool = False) -> DataFrame:
    """Size the output files before writing.

    By default the data is written as its last stage left it: after an aggregate
    that is already evenly hashed and coalesced by adaptive execution, and a plain
    projection keeps its scan splits, so no extra shuffle is paid.  ``rebalance``
    asks adaptive execution for evenly sized files (one more shuffle, worth it after
    filters that leave many tiny partitions); a count gives exactly that many files.
    Never a single task unless asked, since that would put the whole table through
    one core.
    """
    if partitions:
        return df.repartition(partitions)
    if rebalance:
        return df.hint("rebalance")
    return df


def write_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite",
                fmt: str = "parquet", partition_by=None, partitions: int | None = None) -> None:
    """Write ``df`` as catalog table ``name`` (external when ``path`` is given)."""
    writer = compact(df, partitions).write.format(fmt).mode(mode)
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_table(df: DataFrame, name: str, path: str | None = None, **kw) -> None:
    """Full load: replace the table's data and schema."""
    write_table(df, name, path, mode="overwrite", **kw)


def append_table(df: DataFrame, name: str, path: str | None = None, **kw) -> None:
    """Add rows to a table without deduplicating; columns are matched by name."""
    write_table(df, name, path, mode="append", **kw)


def store_table(spark: SparkSession, df: DataFrame, namespace: str, table: str, base_uri: str,
                mode: str = "overwrite", allow_empty: bool = False, fmt: str = "parquet",
                partitions: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Create the namespace if missing, write ``df`` to ``{base_uri}/{namespace}/{table}``
    and return the table as read back from the catalog.

    Emptiness is checked on ``source`` when given - the input the table is derived
    from, when any input row guarantees an output row - so the check reads one row of
    a scan instead of computing the result twice.
    """
    refuse_empty(source if source is not None else df, allow_empty, f"{namespace}.{table}")
    base = base_uri.rstrip("/")
    ensure_namespace(spark, namespace, f"{base}/{namespace}")
    name = f"{namespace}.{table}"
    write_table(df, name, f"{base}/{namespace}/{table}", mode=mode, fmt=fmt,
                partitions=partitions)
    return spark.table(name)


def partitioned_snapshot_write(df: DataFrame, path: str, run_date: str, snapshot_date: str,
                               dynamic: bool = True) -> None:
    """Write a snapshot into a Parquet folder partitioned by run_date, snapshot_date.

    With ``dynamic`` (the default) only the partitions present in ``df`` are
    replaced, so earlier snapshots survive; ``dynamic=False`` is Spark's static
    overwrite, which clears the whole folder first.
    """
    stamped = snapshot_stamp(run_date_stamp(df, run_date), snapshot_date)
    (stamped.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy("run_date", "snapshot_date")
     .parquet(path))
