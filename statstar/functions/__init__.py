"""Column expressions built only from Spark's built-in functions (JVM side, codegen friendly)."""

from statstar.functions.numbers import (
    PLAIN_DECIMAL_PATTERN, strip_spaces, is_plain_decimal, lenient_integer, lenient_long,
    lenient_int, plain_number, four_digit_year, digits_year,
)
from statstar.functions.keys import composite_key, slot_key, null_safe_hash
from statstar.functions.flags import lenient_boolean

__all__ = [
    "PLAIN_DECIMAL_PATTERN", "strip_spaces", "is_plain_decimal", "lenient_integer",
    "lenient_long", "lenient_int", "plain_number", "four_digit_year", "digits_year",
    "composite_key", "slot_key", "null_safe_hash",
    
    "lenient_boolean",
]
