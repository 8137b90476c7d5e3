"""Change history across ingestion runs: value revisions and type-2 label versions.

Runs are few (one per ingestion), so windows partitioned by cell or member hold a
handful of rows each; the window's shuffle is on the cell key, which is evenly spread.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS


def run_values(observations: DataFrame, keys=ADDRESS_COLUMNS, value: str = "value") -> DataFrame:
    """Per key and run_time, the run's value: the greatest text among its rows (NULL lowest)."""
    return by_key(observations.select(*keys, "run_time", value), keys).groupBy(*keys, "run_time").agg(F.max(value).alias(value))


def value_changes(values: DataFrame, keys=ADDRESS_COLUMNS, value: str = "value") -> DataFrame:
    """One row per consecutive pair of runs of a key whose values differ.

    Exact text: '12.0' differs from '12'; NULL differs from text and equals NULL.
    """
    w = Window.partitionBy(*keys).orderBy("run_time")
    prev = values.select(
        *keys, "run_time", value,
        F.lag("run_time").over(w).alias("previous_run"),
        F.lag(value).over(w).alias(f"previous_{value}"),
    )
    changed = prev.where(F.col("previous_run").isNotNull()
                         & ~F.col(value).eqNullSafe(F.col(f"previous_{value}")))
    return changed.select(*keys, "previous_run", "run_time", f"previous_{value}", value)


def run_labels(df: DataFrame, keys, labels) -> DataFrame:
    """Per key and run_time, the run's labels: the greatest label tuple (binary, NULL lowest)."""
    best = F.max(F.struct(*labels)).alias("_labels")
    return (df.groupBy(*keys, "run_time").agg(best)
            .select(*keys, "run_time", *[F.col(f"_labels.{c}").alias(c) for c in labels]))


def scd2_versions(df: DataFrame, keys, labels) -> DataFrame:
    """Type-2 history: one row per version of a key's labels.

    A version starts at the key's first run and at every run whose labels differ from
    the previous run's (exact text, NULL equal to NULL).  ``valid_to`` is the next
    version's ``valid_from``; the last version is current.  A key missing from a run
    keeps its version open.
    """
    per_run = run_labels(df, keys, labels)
    w = Window.partitionBy(*keys).orderBy("run_time")
    same = F.lit(True)
    for c in labels:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (per_run.select(*keys, *labels, "run_time",
                             F.when(F.lag("run_time").over(w).isNull(), F.lit(False))
                             .otherwise(same).alias("_same"))
              .where(~F.col("_same")))
    w2 = Window.partitionBy(*keys).orderBy("run_time")
    versions = starts.select(*keys, *labels, F.col("run_time").alias("valid_from"),
                             F.lead("run_time").over(w2).alias("valid_to"))
    return versions.withColumn("is_current", F.col("valid_to").isNull())
