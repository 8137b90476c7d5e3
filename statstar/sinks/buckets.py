"""Stored Parquet tables whose merges rewrite only the part that a batch touches.

Rows lie in buckets by a hash of a few columns.  Choose columns that an update has in common,
such as the slice of data that is downloaded together, so that a small update touches few
buckets.  A merge writes the touched buckets to a folder of its own and then a manifest that
names the current folder of every bucket.  The newest manifest is the table: a job that stops
halfway leaves the previous state in force, and reading costs the same after any number of
merges.  One writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statstar.ingest.fetch import _open_root, _write_whole, qualified_root
from statstar.operators.dealing import by_key

BUCKET = "merge_bucket"
MANIFESTS = "_manifests"


@dataclass
class Manifest:
    """State of a table: the current folder of each bucket, and what the last merge replaced."""
    number: int
    buckets: int
    schema: dict
    folders: dict[str, str]
    touched: list[str]
    step: str | None


def current_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest manifest, or None before the first merge."""
    from pyarrow.fs import FileSelector
    filesystem, root = _open_root(qualified_root(spark, path))
    files = [f.path for f in filesystem.get_file_info(FileSelector(f"{root}/{MANIFESTS}", allow_not_found=True))
             if f.base_name.endswith(".json") and not f.base_name.startswith("_")]
    if not files:
        return None
    with filesystem.open_input_stream(max(files)) as f:
        return Manifest(**json.loads(f.read()))


def _read(spark: SparkSession, path: str, manifest: Manifest, folders: list[str]) -> DataFrame:
    schema = StructType.fromJson(manifest.schema)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{folder}" for folder in folders])


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as the last finished merge left it, or None before the first one."""
    manifest = current_manifest(spark, path)
    return None if manifest is None else _read(spark, path, manifest, sorted(manifest.folders.values()))


def written_rows(spark: SparkSession, path: str, step: str | None = None) -> DataFrame:
    """All rows of the buckets that the last merge rewrote; none if that was another ``step`` than the one given."""
    manifest = current_manifest(spark, path)
    touched = manifest.touched if step is None or manifest.step == step else []
    return _read(spark, path, manifest, [manifest.folders[b] for b in touched if b in manifest.folders])


def _place(by, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")


def _touched(batch: DataFrame, by, buckets: int) -> list[str]:
    return sorted(str(r[0]) for r in batch.select(_place(by, buckets)).distinct().collect())  # a row for each bucket at most


def touched_rows(batch: DataFrame, path: str, by) -> DataFrame | None:
    """The stored rows that lie in the batch's buckets; None before the first merge."""
    manifest = current_manifest(batch.sparkSession, path)
    if manifest is None:
        return None
    return _read(batch.sparkSession, path, manifest, [
        manifest.folders[b] for b in _touched(batch, by, manifest.buckets) if b in manifest.folders])


def missing_rows(batch: DataFrame, path: str, by) -> DataFrame:
    """Distinct rows of ``batch`` that the table lacks in the batch's columns (NULLs equal)."""
    stored = touched_rows(batch, path, by)
    rows = batch.withColumn("_held", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.select(*batch.columns, F.lit(True).alias("_held")))
    return by_key(rows, batch.columns).groupBy(*batch.columns).agg(F.max("_held").alias("_held")).where("not _held").drop("_held")


def _replace(spark: SparkSession, path: str, now: Manifest | None, touched: list[str], rows: DataFrame, buckets: int,
             step: str | None) -> None:
    """Store ``rows``, which have their bucket, as all that the buckets ``touched`` hold."""
    number = now.number + 1 if now else 1
    folder = f"data-{number:09d}-{uuid.uuid4().hex[:8]}"
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path.rstrip('/')}/{folder}")

    from pyarrow.fs import FileSelector
    filesystem, root = _open_root(qualified_root(spark, path))
    written = {f.base_name.split("=")[1]: f"{folder}/{f.base_name}"
               for f in filesystem.get_file_info(FileSelector(f"{root}/{folder}")) if f.base_name.startswith(f"{BUCKET}=")}
    kept = {b: f for b, f in now.folders.items() if b not in touched} if now else {}
    manifest = Manifest(number, buckets, json.loads(rows.drop(BUCKET).schema.json()), kept | written, touched, step)
    _write_whole(filesystem, f"{root}/{MANIFESTS}/{number:012d}.json", json.dumps(asdict(manifest)).encode("utf-8"))


def merge_buckets(batch: DataFrame, path: str, by, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                  buckets: int = 32, step: str | None = None) -> int:
    """Merge ``batch`` into the table at ``path`` and return how many buckets were rewritten.

    ``merge(stored, batch)`` gets the stored rows of the touched buckets (None if there are none)
    and returns what replaces them; it must keep every row's columns ``by``, whose hash names the
    bucket.  Batch and result both have these columns.  ``buckets`` counts for a new table; a
    bucket should stay small enough to be rewritten often.  A merge with the ``step`` of the last
    finished one is skipped, so a load that is repeated after a stop isn't applied twice.
    """
    spark = batch.sparkSession
    now = current_manifest(spark, path)
    if now is not None and step is not None and now.step == step:
        return 0
    buckets = now.buckets if now else buckets
    touched = _touched(batch, by, buckets)
    if now and not touched:
        return 0
    held = [now.folders[b] for b in touched if b in now.folders] if now else []
    merged = merge(_read(spark, path, now, held) if held else None, batch)
    _replace(spark, path, now, touched, merged.withColumn(BUCKET, _place(by, buckets)), buckets, step)
    return len(touched)


def derive_buckets(spark: SparkSession, source: str, path: str, by, derive: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the table at ``path``, derived from the one at ``source``, up to date with it.

    ``derive`` gets rows of ``source`` with their ``merge_bucket`` and must keep that column, so
    that each bucket is derived from the same bucket alone.  Only what the last merge of the
    source replaced is derived again; after a missed merge, everything is.
    """
    of, now = current_manifest(spark, source), current_manifest(spark, path)
    if now and now.step == str(of.number):
        return
    follows = now is not None and now.step == str(of.number - 1)
    touched = of.touched if follows else sorted(set(of.folders) | set(now.folders if now else ()))
    rows = _read(spark, source, of, [of.folders[b] for b in touched if b in of.folders])
    _replace(spark, path, now, touched, derive(rows.withColumn(BUCKET, _place(by, of.buckets))), of.buckets, str(of.number))


def superseded_folders(spark: SparkSession, path: str, before) -> list[str]:
    """Bucket folders that the table no longer uses and that were written before the time ``before``.

    Readers that started earlier may still need younger ones.  Nothing is deleted here: hand
    the list to whatever cleans up the storage.
    """
    from pyarrow.fs import FileSelector
    manifest = current_manifest(spark, path)
    filesystem, root = _open_root(qualified_root(spark, path))
    found = filesystem.get_file_info(FileSelector(root, recursive=True, allow_not_found=True))
    used = set(manifest.folders.values()) if manifest else set()
    return sorted(f.path for f in found if f.base_name.startswith(f"{BUCKET}=") and f.mtime < before
                  and f.path.removeprefix(f"{root}/") not in used)


def replacing(keys) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A merge in which the batch's rows take the place of all stored rows with their keys (NULLs equal)."""
    def merge(stored, batch):
        if stored is None:
            return batch
        new = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        return stored.join(new, same, "left_anti").unionByName(batch)
    return merge
