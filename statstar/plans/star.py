"""Curate: harmonized tables -> a star schema of one fact and eight dimensions.

No table depends on another, and the fact is one projection of its input: no
shuffle.  Dimensions are distinct typed projections of their dictionaries; the four
slot dimensions keep only members that occur in their observation slot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.functions.keys import composite_key
from statstar.functions.numbers import lenient_int, lenient_long
from statstar.operators.dedup import data_rows
from statstar.operators.members import used_members
from statstar.plans.harmonize import HARMONIZED_TABLES, harmonize_dataset, run_concurrently
from statstar.schema import DEFAULT_SNAPSHOT_DATE, DICTIONARY_COLUMNS, OBSERVATION_COLUMNS, SLOTS
from statstar.session import new_workspace, unique_namespace
from statstar.sinks.tables import refuse_empty, ensure_namespace, snapshot_stamp, store_table
from statstar.sources.landing import landing_table


def fact_rows(observations: DataFrame, separator: str | None = None,
              decimal_measure: bool = False, keep=()) -> DataFrame:
    """The fact: one typed row per input row, no filter and no deduplication.

    ``variable_key`` joins variable, section and period; ``slot_key_n`` joins the
    slot's dimension and position; presentation and year become int and the measure
    bigint by the lenient reading (or decimal(38, 6) with ``decimal_measure``).
    Columns named in ``keep`` are carried along.
    """
    value = (F.when(F.col("value").isNotNull(),
                    F.regexp_replace("value", r"^\s+|\s+$", "").try_cast("decimal(38,6)"))
             if decimal_measure else lenient_long("value"))
    return observations.select(
        "variable_id",
        composite_key("variable_id", "section_id", "period_id", separator=separator).alias("variable_key"),
        "section_id",
        *[composite_key(f"dimension_id_{n}", f"position_id_{n}", separator=separator)
          .alias(f"slot_key_{n}") for n in SLOTS],
        "period_id",
        lenient_int("presentation_id").alias("presentation_id"),
        lenient_int("year_id").alias("year_id"),
        "missing_reason_id", "confidentiality_id", "flag_id",
        value.alias("value"),
        "value_text", "value_precision", *keep,
    )


def slot_dimension(positions: DataFrame, observations: DataFrame, slot: int,
                   separator: str | None = None) -> DataFrame:
    """Labelled members occurring in observation slot ``slot``, with their slot key.

    A member spelled two ways gives two rows with one key; members missing from the
    dictionary give none.
    """
    used = used_members(positions, observations, slot)
    return (used.select("dimension_id", "position_id", "dimension_name", "position_name")
            .distinct()
            .withColumn(f"slot_key_{slot}",
                        composite_key("dimension_id", "position_id", separator=separator)))


def variable_dimension(section_periods: DataFrame, separator: str | None = None) -> DataFrame:
    """Distinct (variable, section, period) with names and the three-part key."""
    return section_periods.select(
        composite_key("variable_id", "section_id", "period_id", separator=separator).alias("variable_key"),
        "variable_id", "variable_name", "section_id", "section_name", "period_id",
    ).distinct()


def section_dimension(section_periods: DataFrame) -> DataFrame:
    """Distinct sections, id as int."""
    return section_periods.select(lenient_int("section_id").alias("section_id"),
                                  "section_name").distinct()


def period_dimension(periods: DataFrame) -> DataFrame:
    """Distinct periods with frequency and type, ids as int."""
    return periods.select(
        lenient_int("period_id").alias("period_id"), "symbol", "description",
        lenient_int("frequency_id").alias("frequency_id"), "frequency_name",
        lenient_int("type_id").alias("type_id"), "type_name",
    ).distinct()


def year_dimension(years: DataFrame) -> DataFrame:
    """Distinct years as int."""
    return years.select(lenient_int("year_id").alias("year_id")).distinct()


def fact_observations(spark: SparkSession, landing_dir: str,
                      snapshot_date: str = DEFAULT_SNAPSHOT_DATE, **kw) -> DataFrame:
    """Fact table from the distinct observation rows, written and read back."""
    df = snapshot_stamp(fact_rows(data_rows(landing_table(spark, landing_dir, "observations"))), snapshot_date)
    return _store(spark, df, "fact_observations", **kw)


def _slot_job(slot):
    def job(spark: SparkSession, landing_dir: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
            **kw) -> DataFrame:
        obs = landing_table(spark, landing_dir, "observations")
        pos = landing_table(spark, landing_dir, "positions")
        df = snapshot_stamp(slot_dimension(pos, obs, slot), snapshot_date)
        return _store(spark, df, f"dim_slot_{slot}", **kw)
    job.__name__ = f"dim_slot_{slot}"
    job.__doc__ = f"Slot-{slot} dimension: labelled members occurring in observation slot {slot}."
    return job


dim_slot_1 = _slot_job(1)
dim_slot_2 = _slot_job(2)
dim_slot_3 = _slot_job(3)
dim_slot_4 = _slot_job(4)


def dim_variable(spark, landing_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, **kw):
    """Variable dimension at the grain of (variable, section, period)."""
    df = variable_dimension(landing_table(spark, landing_dir, "section_periods"))
    return _store(spark, snapshot_stamp(df, snapshot_date), "dim_variable", **kw)


def dim_section(spark, landing_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, **kw):
    """Section dimension."""
    df = section_dimension(landing_table(spark, landing_dir, "section_periods"))
    return _store(spark, snapshot_stamp(df, snapshot_date), "dim_section", **kw)


def dim_period(spark, landing_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, **kw):
    """Period dimension."""
    df = period_dimension(landing_table(spark, landing_dir, "periods"))
    return _store(spark, snapshot_stamp(df, snapshot_date), "dim_period", **kw)


def dim_year(spark, landing_dir, snapshot_date=DEFAULT_SNAPSHOT_DATE, **kw):
    """Year dimension."""
    df = year_dimension(landing_table(spark, landing_dir, "year_dictionary"))
    return _store(spark, snapshot_stamp(df, snapshot_date), "dim_year", **kw)


def _store(spark, df, table, base_uri=None, namespace=None, allow_empty=True):
    base_uri = base_uri or new_workspace(spark, "curated")
    namespace = namespace or unique_namespace("curated")
    return store_table(spark, df, namespace, table, base_uri, allow_empty=allow_empty)


def star_tables(observations: DataFrame, positions: DataFrame, section_periods: DataFrame,
                periods: DataFrame, years: DataFrame, separator: str | None = None) -> dict:
    """The nine curated DataFrames, keyed by table name (not yet stamped or written)."""
    tables = {"fact_observations": fact_rows(observations, separator)}
    for n in SLOTS:
        tables[f"dim_slot_{n}"] = slot_dimension(positions, observations, n, separator)
    tables["dim_variable"] = variable_dimension(section_periods, separator)
    tables["dim_section"] = section_dimension(section_periods)
    tables["dim_period"] = period_dimension(periods)
    tables["dim_year"] = year_dimension(years)
    return tables


def curate_star(spark: SparkSession, harmonized_namespace: str, base_uri: str,
                namespace: str = "curated", snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                separator: str | None = None, allow_empty: bool = False) -> DataFrame:
    """Build and write the star schema from harmonized catalog tables.

    An input without any row is refused unless ``allow_empty``, so an empty dictionary never
    replaces a good dimension.  Reads ``{harmonized_namespace}.harmonized_*``; returns
    (table_name, rows) read back.
    """
    def h(dataset):
        table, columns = HARMONIZED_TABLES[dataset]
        return spark.table(f"{harmonized_namespace}.{table}").select(*columns)

    for dataset in ("observations", "positions", "section_periods", "periods", "year_dictionary"):
        refuse_empty(h(dataset), allow_empty, f"{harmonized_namespace}.{HARMONIZED_TABLES[dataset][0]}")
    tables = star_tables(h("observations"), h("positions"), h("section_periods"),
                         h("periods"), h("year_dictionary"), separator)
    ensure_namespace(spark, namespace, f"{base_uri.rstrip('/')}/{namespace}")

    def one(name):
        stored = store_table(spark, snapshot_stamp(tables[name], snapshot_date), namespace, name,
                             base_uri, allow_empty=True)
        return name, stored.count()

    counts = run_concurrently(one, list(tables))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def curate_star_schema(spark: SparkSession, landing_dir: str,
                       snapshot_date: str = DEFAULT_SNAPSHOT_DATE, base_uri: str | None = None) -> DataFrame:
    """Harmonize the five datasets the star needs, then curate from those tables."""
    base_uri = base_uri or new_workspace(spark, "warehouse")
    hns = unique_namespace("harmonized")
    ensure_namespace(spark, hns, f"{base_uri.rstrip('/')}/{hns}")
    datasets = ["observations", "positions", "section_periods", "periods", "year_dictionary"]
    run_concurrently(lambda d: harmonize_dataset(spark, landing_dir, d, snapshot_date, base_uri, hns),
                     datasets)
    return curate_star(spark, hns, base_uri, unique_namespace("curated"), snapshot_date)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _lenient_sql(c: str, type_name: str) -> str:
    whole = f"split_part(trim({c}), '.', 1)"
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(CASE WHEN regexp_full_match({whole}, '[+-]?') THEN {whole} || '0' "
            f"ELSE {whole} END AS {type_name}) END")


_SNAP = f"'{DEFAULT_SNAPSHOT_DATE}' AS snapshot_date"

FACT_OBSERVATIONS_SQL = f"""
SELECT variable_id, variable_id || section_id || period_id AS variable_key, section_id,
       {", ".join(f"dimension_id_{n} || position_id_{n} AS slot_key_{n}" for n in SLOTS)},
       period_id, {_lenient_sql("presentation_id", "INTEGER")} AS presentation_id,
       {_lenient_sql("year_id", "INTEGER")} AS year_id, missing_reason_id, confidentiality_id,
       flag_id, {_lenient_sql("value", "BIGINT")} AS value, value_text, value_precision, {_SNAP}
FROM (SELECT DISTINCT {", ".join(OBSERVATION_COLUMNS)} FROM observations) o
"""


def _slot_sql(n: int) -> str:
    return f"""
SELECT DISTINCT dimension_id, position_id, dimension_name, position_name,
       dimension_id || position_id AS slot_key_{n}, {_SNAP}
FROM positions p
WHERE EXISTS (SELECT 1 FROM observations o WHERE o.dimension_id_{n} = p.dimension_id
              AND o.position_id_{n} = p.position_id)
"""


DIM_SLOT_1_SQL = _slot_sql(1)
DIM_SLOT_2_SQL = _slot_sql(2)
DIM_SLOT_3_SQL = _slot_sql(3)
DIM_SLOT_4_SQL = _slot_sql(4)

DIM_VARIABLE_SQL = f"""
SELECT DISTINCT variable_id || section_id || period_id AS variable_key, variable_id, variable_name,
       section_id, section_name, period_id, {_SNAP}
FROM section_periods
"""

DIM_SECTION_SQL = f"""
SELECT DISTINCT {_lenient_sql("section_id", "INTEGER")} AS section_id, section_name, {_SNAP}
FROM section_periods
"""

DIM_PERIOD_SQL = f"""
SELECT DISTINCT {_lenient_sql("period_id", "INTEGER")} AS period_id, symbol, description,
       {_lenient_sql("frequency_id", "INTEGER")} AS frequency_id, frequency_name,
       {_lenient_sql("type_id", "INTEGER")} AS type_id, type_name, {_SNAP}
FROM periods
"""

DIM_YEAR_SQL = f"""
SELECT DISTINCT {_lenient_sql("year_id", "INTEGER")} AS year_id, {_SNAP} FROM year_dictionary
"""

CURATE_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})"
    for name, sql in [("fact_observations", FACT_OBSERVATIONS_SQL),
                      *[(f"dim_slot_{n}", _slot_sql(n)) for n in SLOTS],
                      ("dim_variable", DIM_VARIABLE_SQL), ("dim_section", DIM_SECTION_SQL),
                      ("dim_period", DIM_PERIOD_SQL), ("dim_year", DIM_YEAR_SQL)])


def key_uniqueness(positions: DataFrame, observations: DataFrame, separator: str | None = None) -> DataFrame:
    """Slot-dimension keys that stand for more than one labelled row.

    Per slot and key: the dimension rows sharing it, the distinct (dimension,
    position) pairs among them (more than one: parts joined without a separator
    collide) and the distinct labels (more than one: a member relabelled or named
    differently by section).
    """
    parts = []
    for n in SLOTS:
        dim = slot_dimension(positions, observations, n, separator).withColumnRenamed(
            f"slot_key_{n}", "slot_key")
        parts.append(dim.withColumn("slot", F.lit(n)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    g = rows.groupBy("slot", "slot_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dimension_id", "position_id").alias("pairs"),
        F.count_distinct(F.struct("dimension_name", "position_name")).alias("labels"))
    return g.where(F.col("rows") > 1).select(F.col("slot").cast("int").alias("slot"), "slot_key",
                                             "rows", "pairs", "labels")


def dimension_key_uniqueness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys of the four slot dimensions that repeat, and why."""
    return key_uniqueness(landing_table(spark, landing_dir, "positions"),
                          landing_table(spark, landing_dir, "observations"))


DIMENSION_KEY_UNIQUENESS_SQL = " UNION ALL ".join(f"""
SELECT {n} AS slot, slot_key_{n} AS slot_key, count(*) AS rows,
       count(DISTINCT (dimension_id, position_id)) AS pairs,
       count(DISTINCT (dimension_name, position_name)) AS labels
FROM ({_slot_sql(n)}) d GROUP BY slot_key_{n} HAVING count(*) > 1""" for n in SLOTS)
