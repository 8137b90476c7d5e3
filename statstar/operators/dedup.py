"""Whole-row deduplication.

``distinct`` compares exact text with NULL equal to NULL.  It plans as a partial
aggregate on every map task followed by one shuffle on all compared columns, so
repeated rows collapse before they cross the network.  Observations hardly repeat within
a task's input; ``data_rows`` deals them by cell first, which keeps tasks small.
"""

from pyspark.sql import DataFrame

from statstar.operators.dealing import by_key
from statstar.schema import ADDRESS_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_LANDING_COLUMNS


def distinct_rows(df: DataFrame, drop=()) -> DataFrame:
    """Distinct rows after dropping bookkeeping columns such as ``run_time``."""
    return df.drop(*drop).distinct()


def distinct_projection(df: DataFrame, *columns) -> DataFrame:
    """Select (and possibly cast) columns, then remove duplicates of the result.

    Casting first means '07' and '7' merge in an int column; it does not make any
    key unique.
    """
    return df.select(*columns).distinct()


def data_rows(observations: DataFrame) -> DataFrame:
    """The distinct 19 data columns of landed observations (harmonized content)."""
    return by_key(observations, ADDRESS_COLUMNS).select(*OBSERVATION_COLUMNS).distinct()


__all__ = ["distinct_rows", "distinct_projection", "data_rows", "OBSERVATION_LANDING_COLUMNS"]
