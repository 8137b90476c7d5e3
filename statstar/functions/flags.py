"""Lenient reading of yes/no text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as true and as false, compared trimmed and case-folded.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def lenient_boolean(c) -> Column:
    """True/false from common spellings; anything else (NULL included) is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    word = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
            .when(word.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
