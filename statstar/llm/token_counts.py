"""Token counts of documents, kept in a cache that is keyed by content and tokenizer.

The cache is a Parquet table ``(digest, n_tokens)`` in one folder per tokenizer version.
A run joins its documents' digests to it, encodes only contents the cache lacks - each
once, however many documents share it - and appends their counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches, tokenizer_path
from statstar.llm.vocabulary import Vocabulary
from statstar.session import new_workspace

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _content(text, vocabulary: Vocabulary):
    """Normalised content: texts that differ only in what the tokenizer ignores are equal."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, "[ \t\r\n]+", " ") if vocabulary.drops_space else text


def _read_cache(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Return (id, n_bytes, n_tokens) for every row of ``docs``.

    Counts are those of the whole text without begin, end or padding tokens.  A null text
    counts as empty: 0 bytes, 0 tokens.  Repeated rows stay repeated, other columns are
    ignored, and an empty table gives an empty result.  ``cache_path`` is a folder on
    shared storage; one run at a time may append to it.
    """
    spark = docs.sparkSession
    small_batches(spark)
    path = f"{cache_path.rstrip('/')}/tokenizer={vocabulary.digest[:16]}"
    content = _content(F.col(text_col), vocabulary)
    digest = F.unhex(F.sha2(content.cast("binary"), 256))

    # first() combines on the map side, so a text with many copies crosses the network once per task.
    wanted = docs.select(digest.alias("digest"), content.alias("content")).groupBy("digest").agg(
        F.first("content").alias("content"))
    known = _read_cache(spark, path)
    missing = wanted if known is None else wanted.join(known, "digest", "left_anti")

    def encode(batches):
        import pyarrow as pa
        with vocabulary.encoder() as encoder:
            for batch in batches:
                counts = [len(ids) // 4 for ids in encoder.encode(batch.column("content").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                                 ["digest", "n_tokens"])

    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(path)
    keyed = docs.select(F.col(id_col), digest.alias("digest"),
                        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint").alias("n_bytes"))
    return (keyed.join(spark.read.schema(CACHE_SCHEMA).parquet(path), "digest", "left")
            .select(id_col, "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, cache_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Pass ``cache_path`` to keep the counts for later runs; without it the cache lives in
    a fresh folder of this run.
    """
    vocabulary = Vocabulary(tokenizer_path("word_bpe_49k.json"))
    counts = count_tokens(read_documents(spark, data_dir), vocabulary,
                          cache_path or new_workspace(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
