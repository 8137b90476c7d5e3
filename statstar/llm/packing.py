"""Packing documents into fixed-length training sequences by concatenating and cutting.

The corpus is treated as one long stream of token ids.  A first pass encodes each
partition and notes how many ids it holds; prefix sums over those totals place every
partition in the stream, and a second pass cuts the stream at multiples of the sequence
length.  All sequences but the last are full, so padding is below one sequence in total.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches, stored, tokenizer_path
from statstar.llm.vocabulary import Vocabulary

#: Ids per stored row; longer documents span several rows, so a row stays small.
RUN_IDS = 16_384

ENCODED_SCHEMA = ("doc_id {id_type}, part int, part_start bigint, doc_start bigint, doc_tokens bigint, "
                  "n bigint, ids binary")


def _encoded(docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Runs of at most RUN_IDS ids with their place in the partition and in the document."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        part, at = TaskContext.get().partitionId(), 0
        with vocabulary.encoder() as encoder:
            for batch in batches:
                rows, size = [], 0
                for i, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, RUN_IDS):
                        run = ids[4 * start:4 * (start + RUN_IDS)]
                        rows.append((i, part, at, start, total, len(run) // 4, run))
                        at += len(run) // 4
                        size += len(run)
                    if size > 8_000_000:
                        yield _batch(pa, batch, rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(pa, batch, rows)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, ENCODED_SCHEMA.format(id_type=id_type))


def _batch(pa, batch, rows):
    index, part, at, start, total, n, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(index)), pa.array(part, pa.int32()), pa.array(at, pa.int64()),
         pa.array(start, pa.int64()), pa.array(total, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "part", "part_start", "doc_start", "doc_tokens", "n", "ids"])


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the corpus into sequences of ``length`` ids; one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (place in the sequence).  Every
    document ends with ``end_id``; a null or empty text is that id alone.  Repeated ids
    and rows are packed like any other, other columns are ignored, and an empty table
    gives an empty result.
    """
    small_batches(docs.sparkSession)
    runs = stored(_encoded(docs, vocabulary, end_id, id_col, text_col), "token-runs")
    # One row per input partition, whatever the number of documents.
    totals = runs.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    placed = runs.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("part_start"))
    cut = placed.withColumn("sequence_id", F.explode(F.expr(
        f"sequence(at div {length}, (at + n - 1) div {length})")))
    first = F.greatest(F.col("sequence_id") * length, F.col("at"))
    last = F.least((F.col("sequence_id") + 1) * length, F.col("at") + F.col("n"))
    cut = cut.withColumn("first", first).withColumn("length", last - first)
    return cut.select(
        "doc_id", (F.col("doc_start") + F.col("first") - F.col("at")).alias("start"), "length",
        F.expr("substring(ids, cast((first - at) * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens", "sequence_id", (F.col("first") - F.col("sequence_id") * length).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_documents(spark, data_dir), Vocabulary(tokenizer_path("word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
