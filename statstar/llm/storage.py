"""Intermediate tables of multi-pass operators, kept on storage every executor can reach."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.session import new_workspace


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it as read back.

    Later passes read the committed files, so they see the same rows however often
    an executor is lost, and the work before them is never repeated.
    """
    return _written(df, f"{new_workspace(df.sparkSession, label)}/{label}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Stored tables that are deleted at the end of a ``with`` block.

    Nothing that leaves the block may still read them.  Only the folders made here are deleted.
    """

    def __init__(self):
        self._made = []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        folder = new_workspace(df.sparkSession, label)
        self._made.append((df.sparkSession, folder))
        return _written(df, f"{folder}/{label}")

    def __enter__(self):
        return self

    def __exit__(self, *_):
        for spark, folder in self._made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a table of short rows for broadcast if it has at most ``rows`` rows.

    A larger one is returned unmarked and joined by a shuffle, whose skewed keys
    adaptive execution splits.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let at most ``rows`` rows at a time travel between Spark and Python in this session.

    Rows of the operators here hold whole documents, and Spark's default of 10,000 would fill
    buffers of hundreds of megabytes on both sides.  A lower setting is left as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def release_memory() -> None:
    """Hand this worker's freed memory back to the system, for the tasks that follow."""
    import ctypes
    import pyarrow as pa
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)
