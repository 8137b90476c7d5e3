"""Dictionary members used in observation slots."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.schema import SLOTS, slot_columns


def used_members(positions: DataFrame, observations: DataFrame, slot: int) -> DataFrame:
    """Positions rows whose (dimension_id, position_id) occur in observation slot ``slot``.

    A left semi join against the slot's distinct non-NULL pairs: the observation side
    is reduced to two columns and deduplicated (a partial aggregate) before any
    shuffle, so the fan-out of a plain join never appears and a semi join that must
    broadcast its right side only ever sees the distinct pairs.  NULL never matches;
    the section is ignored.
    """
    dim, pos = slot_columns(slot)
    pairs = (observations.select(F.col(dim).alias("_d"), F.col(pos).alias("_p"))
             .where(F.col("_d").isNotNull() & F.col("_p").isNotNull())
             .distinct())
    cond = (F.col("dimension_id") == F.col("_d")) & (F.col("position_id") == F.col("_p"))
    return positions.join(pairs, cond, "left_semi")


def member_pairs(observations: DataFrame, slots=SLOTS, with_slot: bool = False) -> DataFrame:
    """(dimension_id, position_id) pairs used in the given slots, both parts non-NULL."""
    parts = []
    for n in slots:
        dim, pos = slot_columns(n)
        cols = [F.col(dim).alias("dimension_id"), F.col(pos).alias("position_id")]
        if with_slot:
            cols = [F.lit(n).alias("slot")] + cols
        parts.append(observations.select(*cols, "variable_id")
                     .where(F.col("dimension_id").isNotNull() & F.col("position_id").isNotNull()))
    return reduce(DataFrame.unionAll, parts)
