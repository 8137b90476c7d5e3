"""The scheduled end-to-end refresh: ingest, harmonize the landing zone, curate.

Each step reads what the previous one stored - landed files, then harmonized
tables - so a retried or restarted step never repeats API requests, and the steps
can also run as separate scheduled jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.ingest.jobs import (SUBCATEGORY_TABLES, ingest, ingest_dictionaries,
                                  observation_specs)
from statstar.plans.harmonize import HARMONIZED_TABLES, harmonized
from statstar.plans.star import curate_star
from statstar.schema import DEFAULT_SNAPSHOT_DATE, DICTIONARY_COLUMNS, OBSERVATION_COLUMNS
from statstar.sinks.tables import store_table
from statstar.sources.csvpages import read_csv_pages


def harmonize_landing(spark: SparkSession, landing_root: str, dataset_tables: dict,
                      observation_folders, base_uri: str, namespace: str,
                      snapshot_date: str = DEFAULT_SNAPSHOT_DATE, allow_empty: bool = False) -> list:
    """Harmonize landed CSV files (all runs) into the harmonized tables.

    ``dataset_tables`` maps a landed dataset folder to its table (e.g. 'area' ->
    'areas'); ``observation_folders`` names the folders of observation datasets, read
    with one glob.  Files are read with their own headers.  A dataset without any record
    is refused unless ``allow_empty``, so a wrong folder never empties a good table.
    Returns [(table_name, rows)].
    """
    root = landing_root.rstrip("/")
    folders = "{" + ",".join(sorted(observation_folders)) + "}"
    jobs = [("observations", f"{root}/{folders}/run_time=*/*.csv", OBSERVATION_COLUMNS)]
    jobs += [(table, f"{root}/{folder}/run_time=*/*.csv", DICTIONARY_COLUMNS[table])
             for folder, table in dataset_tables.items()]
    counts = []
    for table, pattern, columns in jobs:
        rows = read_csv_pages(spark, pattern, list(columns))
        name = HARMONIZED_TABLES[table][0]
        stored = store_table(spark, harmonized(rows, columns, snapshot_date), namespace, name,
                             base_uri, allow_empty=allow_empty, source=rows)
        counts.append((name, stored.count()))
    return counts


def refresh_warehouse(spark: SparkSession, specs: DataFrame, observation_requests: DataFrame,
                      dictionary_requests: DataFrame, transport_factory, landing_root: str,
                      warehouse_uri: str, run_time: str, harmonized_namespace: str,
                      curated_namespace: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                      **fetch_options) -> DataFrame:
    """Ingest dictionaries then observations, harmonize everything landed, curate.

    Returns (step, table_name, rows): pages landed per dataset, rows per harmonized
    table and rows per curated table.
    """
    root = landing_root.rstrip("/")
    log_root = f"{warehouse_uri.rstrip('/')}/fetch_log"
    dict_log = ingest_dictionaries(dictionary_requests, transport_factory, root, run_time,
                                   f"{log_root}/dictionaries", **fetch_options)
    obs_log = ingest(observation_requests, transport_factory, root, run_time,
                     f"{log_root}/observations", **fetch_options)
    landed = (dict_log.unionByName(obs_log).where("landed").groupBy("dataset")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("ingest").alias("step"), F.col("dataset").alias("table_name"), "rows"))
    folders = {r["dataset"]: SUBCATEGORY_TABLES[r["subcategory"]] for r in
               specs.where(F.col("subcategory").isin(*SUBCATEGORY_TABLES))
               .select("dataset", "subcategory").collect()}
    obs_folders = [r["dataset"] for r in observation_specs(specs).select("dataset").collect()]
    h = harmonize_landing(spark, root, folders, obs_folders, warehouse_uri, harmonized_namespace,
                          snapshot_date)
    c = curate_star(spark, harmonized_namespace, warehouse_uri, curated_namespace, snapshot_date)
    hdf = spark.createDataFrame([("harmonize", n, r) for n, r in h], "step string, table_name string, rows bigint")
    cdf = c.select(F.lit("curate").alias("step"), "table_name", "rows")
    return landed.unionByName(hdf).unionByName(cdf)
