"""Where jobs put intermediate and output data.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs never fall back to a machine-local temporary folder.
"""

import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def _checkpoint_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output named by the session.

    ``spark.checkpoint.dir`` when set, else the catalog's warehouse location
    (``spark.sql.warehouse.dir``), which a cluster configures on shared storage.
    """
    root = _checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def cut_lineage(df, label: str = "lineage"):
    """Materialise ``df`` and return a DataFrame that no longer recomputes its plan.

    Writes the rows as Parquet to a fresh folder under the shared root and reads them back.
    ``checkpoint()`` would store them uncompressed, many times the size of the input.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/statstar/{label}-{uuid.uuid4().hex[:12]}"


def unique_namespace(prefix: str) -> str:
    """A catalog namespace name unique to one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ship_by_value(*modules) -> None:
    """Pickle these modules' functions by value when Spark sends them to Python workers.

    Task code then runs on executors that do not have the package installed (or
    where the driver imported it from a folder the workers cannot see).
    """
    from pyspark import cloudpickle
    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
