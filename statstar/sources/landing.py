"""The landing zone as Parquet tables: one ``{name}.parquet`` per landed dataset."""

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "observations", "landed_pages", "request_specs", "positions", "section_periods",
    "periods", "year_dictionary", "areas", "flags", "presentations",
    "dictionary_replies", "run_budgets", "fetch_attempts",
)


def landing_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
