"""Rewriting the many small landed CSV files as few large Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.functions.csvtext import body_lines, csv_values
from statstar.session import new_workspace
from statstar.sinks.files import land_bodies
from statstar.sources.landing import landing_table

#: Bytes of CSV text that go into one compacted file.
FILE_BYTES = 256 * 1024 * 1024
COMPACTED_SCHEMA = ("source_file string, record_no int, header array<string>, fields map<string, string>, "
                    "dataset string, run_time string")


def read_landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """(body, dataset, run_time, source_file, bytes) of every ``dataset=*/run_time=*/*.csv`` file."""
    files = spark.read.schema("value string, dataset string, run_time string").text(landing_root, wholetext=True)
    return files.select(F.col("value").alias("body"), "dataset", "run_time", F.col("_metadata.file_name").alias("source_file"),
                        F.col("_metadata.file_size").alias("bytes"))


def named_records(files: DataFrame) -> DataFrame:
    """Each file's records as maps from header name to text, after a record 0 that holds the header.

    Whatever columns a file has, and in whatever order, none is lost; of a name that a header
    repeats, the first column counts.
    """
    lines = files.withColumn("lines", body_lines("body")).withColumn(
        "names", F.transform(csv_values(F.col("lines")[0]), lambda name: F.coalesce(name, F.lit(""))))
    records = lines.select("dataset", "run_time", "source_file", "file_no", "names", F.posexplode("lines").alias("record_no", "line"))
    values = records.withColumn("values", F.when(F.col("record_no") > 0, csv_values("line"))).withColumn("header", F.array_distinct("names"))
    by_name = F.map_from_arrays("header", F.transform("header", lambda name: F.try_element_at(
        "values", F.array_position("names", name).cast("int"))))
    return values.select("source_file", "record_no", F.when(F.col("record_no") == 0, F.col("header")).alias("header"),
                         F.when(F.col("record_no") > 0, by_name).alias("fields"), "dataset", "run_time", "file_no")


def compact_files(spark: SparkSession, landing_root: str, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite all landed files below ``path``, about ``file_bytes`` of text a file; return the records.

    A dataset's run is split over as many files as its size asks for, never more than
    landed.  Compacting again replaces the same folders.
    """
    files = read_landed_files(spark, landing_root)
    sizes = files.groupBy("dataset", "run_time").agg(F.ceil(F.sum("bytes") / file_bytes).alias("n_files"))
    dealt = files.join(sizes, ["dataset", "run_time"]).withColumn(
        "file_no", F.pmod(F.xxhash64("source_file"), F.greatest("n_files", F.lit(1))))
    rows = named_records(dealt).repartition("dataset", "run_time", "file_no").drop("file_no")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "run_time").parquet(path)
    return spark.read.schema(COMPACTED_SCHEMA).parquet(path)


def compaction_report(compacted: DataFrame) -> DataFrame:
    """Per dataset and run: files taken in, records, column names, filled fields and files written."""
    filled = F.size(F.filter(F.map_values("fields"), lambda value: value.isNotNull()))
    counts = compacted.groupBy("dataset", "run_time").agg(
        F.count(F.when(F.col("record_no") == 0, 1)).alias("pages"), F.count(F.when(F.col("record_no") > 0, 1)).alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("header")))).alias("columns"),
        F.coalesce(F.sum(F.when(F.col("record_no") > 0, filled)), F.lit(0)).cast("bigint").alias("filled"),
        F.count_distinct("_metadata.file_path").alias("files"))
    return counts


def compact_landed_pages(spark: SparkSession, landing_dir: str, base_uri: str | None = None) -> DataFrame:
    """Land every successful reply as a CSV file, compact the files and report what was read back."""
    base = base_uri or new_workspace(spark, "landed-pages")
    pages = landing_table(spark, landing_dir, "landed_pages").where("status = 200").select(
        F.format_string("dataset=%s/run_time=%s/%d.csv", "dataset", "run_time", "reply_id").alias("path"), "body")
    land_bodies(pages, f"{base}/landing").agg(F.sum("bytes")).collect()
    return compaction_report(compact_files(spark, f"{base}/landing", f"{base}/compacted"))
