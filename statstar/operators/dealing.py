"""Dealing rows to tasks by key before they are grouped."""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000
#: Up to so many partitions (``spark.shuffle.sort.bypassMergeThreshold``) a reading task writes its
#: rows straight to files; for more it first collects all that it read in memory.
DIRECT_PARTITIONS = 200
MOST_ROWS_PER_TASK = 1_000_000


def partitions_for(rows: int) -> int:
    """Partitions of ROWS_PER_TASK rows; of up to MOST_ROWS_PER_TASK where that avoids collecting rows."""
    return max(min(rows // ROWS_PER_TASK + 1, DIRECT_PARTITIONS), rows // MOST_ROWS_PER_TASK + 1)


def by_key(rows: DataFrame, keys) -> DataFrame:
    """``rows`` with all rows of a key in one task, and a bounded number of rows in each task for any table size.

    Grouping by ``keys``, or by more columns, then needs no further shuffle.  Observations hardly
    repeat within one input file, so grouping each file first would fill its task's memory and save
    little.  Pass a table as read, and filter the result: Parquet knows its number of rows, and
    Spark moves the filter in front of the shuffle.
    """
    return rows.repartition(partitions_for(rows.count()), *keys)
