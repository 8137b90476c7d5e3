"""Composite keys of the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts, separator: str | None = None) -> Column:
    """Join id texts into one key, NULL when any part is NULL.

    With no separator (the default) '1'+'23' and '12'+'3' give the same key; pass a
    separator to keep such parts apart, and use the same one for fact and dimensions.
    """
    cols = [_col(p) for p in parts]
    if separator:
        joined = []
        for i, c in enumerate(cols):
            if i:
                joined.append(F.lit(separator))
            joined.append(c)
        cols = joined
    return F.concat(*cols)


def slot_key(n: int, separator: str | None = None) -> Column:
    """Key of observation slot ``n``: its dimension id followed by its position id."""
    return composite_key(f"dimension_id_{n}", f"position_id_{n}", separator=separator)


def null_safe_hash(*cols) -> Column:
    """64-bit hash of several columns that tells NULL apart from every text.

    Spark's hash skips NULL arguments, so ('a', NULL) and (NULL, 'a') would collide;
    a null marker after each column keeps them apart.
    """
    args = []
    for c in cols:
        c = _col(c)
        args.extend([c, c.isNull()])
    return F.xxhash64(*args)
