"""Numbers for dimension members and variables that never change or collide.

Joined text keys can coincide ('1' + '23' and '12' + '3').  The registry gives every new
combination a number of its own when a run first brings it, without sorting or renumbering, and
facts and dimensions carry these numbers beside their joined keys.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.plans.star import fact_rows, variable_dimension
from statstar.schema import OBSERVATION_COLUMNS, SLOTS, slot_columns
from statstar.session import cut_lineage, new_workspace
from statstar.sinks.buckets import merge_buckets, read_buckets
from statstar.sinks.versions import replace_version
from statstar.sources.landing import landing_table

KEY = ["kind", "id_1", "id_2", "id_3"]
VARIABLE = ["variable_id", "section_id", "period_id"]


def combinations(observations: DataFrame, positions: DataFrame, section_periods: DataFrame) -> DataFrame:
    """(kind, id_1, id_2, id_3, first_run) of all members and variables, as exact text."""
    def rows(df, kind, *ids):
        ids = [F.col(c) if c else F.lit(None).cast("string") for c in ids]
        return df.select(F.lit(kind).alias("kind"), *[c.alias(f"id_{i}") for i, c in enumerate(ids, 1)], "run_time")

    slots = [observations.select(F.col(d).alias("dimension_id"), F.col(p).alias("position_id"), "run_time")
             for d, p in map(slot_columns, SLOTS)]
    members = reduce(DataFrame.unionByName, slots, positions.select("dimension_id", "position_id", "run_time"))
    found = rows(members.where("dimension_id is not null and position_id is not null"), "member", "dimension_id", "position_id", None)
    for df in (observations, section_periods):
        found = found.unionByName(rows(df, "variable", "variable_id", "section_id", "period_id"))
    return found.groupBy(*KEY).agg(F.min("run_time").alias("first_run"))


def register(found: DataFrame, path: str) -> None:
    """Number the combinations that the registry at ``path`` lacks; the others keep their number.

    A number is taken once its merge is stored.  New ones start above the greatest so far and
    leave gaps between the tasks that give them out.
    """
    registry = read_buckets(found.sparkSession, path)
    last = registry.agg(F.max("number")).first()[0] or 0 if registry is not None else 0

    def merge(stored, batch):
        rows = batch.select(*KEY, "first_run", F.lit(None).cast("bigint").alias("number"))
        if stored is not None:
            rows = rows.unionByName(stored)
        rows = rows.groupBy(*KEY).agg(F.min("first_run").alias("first_run"), F.max("number").alias("number"))
        return rows.withColumn("number", F.coalesce("number", F.monotonically_increasing_id() + F.lit(last + 1)))

    merge_buckets(found, path, KEY, merge, buckets=8)


def with_number(rows: DataFrame, registry: DataFrame, kind: str, ids, name: str) -> DataFrame:
    """``rows`` with the number of the combination in the columns ``ids`` as column ``name``; NULL where one is NULL."""
    keys = registry.where(F.col("kind") == kind).select(
        *[F.col(f"id_{i}").alias(f"_id_{i}") for i in range(1, len(ids) + 1)], F.col("number").alias(name))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_id_{i}") for i, c in enumerate(ids, 1)])
    return rows.join(keys, same, "left").drop(*[c for c in keys.columns if c != name])


def numbered_fact(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """The fact rows with ``variable_number`` and, for each slot in use, ``slot_number_1`` to ``slot_number_4``."""
    rows = with_number(observations, registry, "variable", VARIABLE, "variable_number")
    for n in SLOTS:
        rows = with_number(rows, registry, "member", slot_columns(n), f"slot_number_{n}")
    return fact_rows(rows, keep=("variable_number", *[f"slot_number_{n}" for n in SLOTS]))


def stable_dimension_keys(spark: SparkSession, landing_dir: str, table_path: str | None = None) -> DataFrame:
    """Register every landed run, oldest first, store fact and dimensions with the numbers, and return the registry."""
    path = table_path or new_workspace(spark, "stable-keys")
    tables = [landing_table(spark, landing_dir, t) for t in ("observations", "positions", "section_periods")]
    found = cut_lineage(combinations(*tables), "combinations")
    for run in sorted(r[0] for r in found.select("first_run").distinct().collect()):
        register(found.where(F.col("first_run") == run), f"{path}/registry")
    registry = read_buckets(spark, f"{path}/registry")
    if registry is None:
        return found.withColumn("number", F.lit(None).cast("bigint"))
    observations, positions, section_periods = tables
    replace_version(numbered_fact(observations.select(*OBSERVATION_COLUMNS).distinct(), registry), f"{path}/fact_observations")
    labels = positions.select("dimension_id", "position_id", "dimension_name", "position_name").distinct()
    replace_version(with_number(labels, registry, "member", ["dimension_id", "position_id"], "number"), f"{path}/dim_members")
    replace_version(with_number(variable_dimension(section_periods), registry, "variable", VARIABLE, "number"), f"{path}/dim_variable")
    return registry


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: What the registry holds, apart from the numbers.
REGISTERED_COMBINATIONS_SQL = f"""
WITH m AS (SELECT dimension_id AS a, position_id AS b, run_time FROM positions
           {" ".join(f"UNION ALL SELECT dimension_id_{n}, position_id_{n}, run_time FROM observations" for n in SLOTS)}),
v AS (SELECT variable_id AS a, section_id AS b, period_id AS c, run_time FROM section_periods
      UNION ALL SELECT variable_id, section_id, period_id, run_time FROM observations)
SELECT 'member' AS kind, a AS id_1, b AS id_2, NULL::VARCHAR AS id_3, min(run_time) AS first_run
FROM m WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b
UNION ALL SELECT 'variable', a, b, c, min(run_time) FROM v GROUP BY a, b, c
"""
