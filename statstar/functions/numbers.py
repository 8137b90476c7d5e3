"""Lenient reading of numbers landed as text.

The API sends every measure and id as text.  The fact table reads them the way a
non-ANSI integer cast does: surrounding white space is ignored, a plain decimal
(optional sign, digits, optional point and digits, at least one digit) is truncated
toward zero, and anything else - or a number outside the target type - becomes NULL.
Everything here is a built-in expression, so it works the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_plain_decimal(c) -> Column:
    """True when the text, without surrounding white space, is a plain decimal."""
    return strip_spaces(c).rlike(PLAIN_DECIMAL_PATTERN)


def lenient_integer(c, type_name: str) -> Column:
    """Read text as an integer type: plain decimals truncated toward zero, else NULL."""
    text = strip_spaces(c)
    whole = F.substring_index(text, ".", 1)
    # '.5' and '-.5' leave no digits before the point: their whole part is zero.
    whole = F.when(whole.rlike(r"^[+-]?$"), F.concat(whole, F.lit("0"))).otherwise(whole)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), whole.try_cast(type_name))


def lenient_long(c) -> Column:
    """64-bit lenient integer reading (the fact's measure)."""
    return lenient_integer(c, "bigint")


def lenient_int(c) -> Column:
    """32-bit lenient integer reading (ids and years)."""
    return lenient_integer(c, "int")


def plain_number(c) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    text = strip_spaces(c)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def is_four_digit_year(col) -> Column:
    """Whether the text is exactly four ASCII digits, without a line break after them."""
    return (F.col(col) if isinstance(col, str) else col).rlike(r"\A[0-9]{4}\z")


def four_digit_year(c) -> Column:
    """Year as int when the text is exactly four ASCII digits, else NULL."""
    col = _col(c)
    return F.when(is_four_digit_year(col), col.cast("int"))


def digits_year(c) -> Column:
    """Year as int after removing spaces, when only digits remain, else NULL."""
    text = F.regexp_replace(_col(c), " ", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
