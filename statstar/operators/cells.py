"""Current state of observation cells.

A cell is one address (13 columns).  The landing keeps every run, so a cell may have
several rows: repeats, re-landings and revised values.  Both operators here are one
grouped aggregate on the address - ``max`` over a struct whose leading fields are the
ordering - after one shuffle.  Each address is small (a handful of runs), and so is a
series (a cell a year); both spread evenly over tasks even when one variable holds a
large share of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.functions.numbers import is_four_digit_year, four_digit_year, plain_number
from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS, SERIES_COLUMNS

# Tie-break order for "the latest row of a cell": newest run, then latest landing,
# then file name, then the measure columns; text compares in binary order, NULL lowest.
LATEST_ROW_ORDER = (
    "run_time", "landed_at", "source_file",
    "value", "value_text", "flag_id", "missing_reason_id", "confidentiality_id",
    "value_precision",
)


def latest_rows(df: DataFrame, keys=ADDRESS_COLUMNS, order=LATEST_ROW_ORDER,
                payload=()) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest), with ``payload``.

    Returns the key columns, the ``order`` columns and the ``payload`` columns of
    the chosen row.
    """
    fields = list(dict.fromkeys(list(order) + [p for p in payload if p not in order]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    grouped = by_key(df, keys).groupBy(*keys).agg(best)
    return grouped.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def current_cells(observations: DataFrame, with_run: bool = False) -> DataFrame:
    """Current cells with their number and year.

    For each address whose year_id is four ASCII digits: the rows of its greatest
    run_time, and among them the greatest value read as a plain decimal (NULL when
    none has one).  Output: the 13 address columns, ``value`` (double) and ``year``
    (int), plus ``run_time`` when ``with_run``.  The cells of a series lie in one task, so
    grouping them by series shuffles nothing again.
    """
    rows = (by_key(observations.select(*ADDRESS_COLUMNS, "run_time", "value"), SERIES_COLUMNS)
            .where(is_four_digit_year("year_id"))
            .select(*ADDRESS_COLUMNS, "run_time", plain_number("value").alias("_number")))
    best = F.max(F.struct("run_time", "_number")).alias("_best")
    cells = rows.groupBy(*ADDRESS_COLUMNS).agg(best)
    out = [*ADDRESS_COLUMNS, F.col("_best._number").alias("value"),
           four_digit_year("year_id").alias("year")]
    if with_run:
        out.append(F.col("_best.run_time").alias("run_time"))
    return cells.select(*out)
