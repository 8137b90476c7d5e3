"""Typed projections: select, order, cast and rename in one step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, ShortType, StructType

from statstar.functions.flags import lenient_boolean
from statstar.functions.numbers import lenient_integer

_INTEGER_TYPES = {IntegerType(): "int", LongType(): "bigint", ShortType(): "smallint"}


def typed_column(source, type_name: str | None = None, alias: str | None = None):
    """One typed column: integers and booleans read leniently, other types by try_cast.

    A value that does not fit its type becomes NULL instead of failing the job.
    """
    col = F.col(source) if isinstance(source, str) else source
    name = alias or (source if isinstance(source, str) else None)
    if type_name in (None, "string"):
        out = col.cast("string")
    elif type_name in ("int", "bigint", "smallint"):
        out = lenient_integer(col, type_name)
    elif type_name == "boolean":
        out = lenient_boolean(col)
    else:
        out = col.try_cast(type_name)
    return out.alias(name) if name else out


def typed_projection(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` - (source, type, alias) triples, or plain names - in order."""
    out = []
    for c in columns:
        if isinstance(c, str):
            out.append(F.col(c))
        else:
            source, type_name, *rest = c
            out.append(typed_column(source, type_name, rest[0] if rest else None))
    return df.select(*out)


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` a declared schema by name; malformed values become NULL."""
    cols = []
    for field in schema.fields:
        if field.dataType in _INTEGER_TYPES:
            cols.append(typed_column(field.name, _INTEGER_TYPES[field.dataType]))
        elif isinstance(field.dataType, BooleanType):
            cols.append(typed_column(field.name, "boolean"))
        else:
            cols.append(typed_column(field.name, field.dataType.simpleString()))
    return df.select(*cols)
