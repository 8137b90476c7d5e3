"""SimHash fingerprints of documents and search within a Hamming radius.

A term is a word with the word before it.  Each occurrence votes with the bits of its hash,
so frequent terms weigh more, and a fingerprint bit is the majority's.  Texts that share most
of their terms differ in few bits.  Everything runs as built-in column functions.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, stored

#: Two counters of 32 bits share one long.
_PAIR = (1 << 32) + 1


def _terms(text):
    """Hashes of each word with its predecessor; an empty text has one term."""
    words = F.split(F.translate(F.lower(text), "\t\n\r", "   "), " ")
    return F.zip_with(words, F.concat(F.array(F.lit("")), F.slice(words, 1, F.size(words) - 1)),
                      lambda word, before: F.xxhash64(before, word))


def _votes(i: int, bits: int):
    """Sums that count, for each bit, the terms of text ``i`` whose hash has it set."""
    term = F.col(f"term.t{i}")
    return [F.sum(F.when(term.isNotNull(), F.shiftrightunsigned(F.xxhash64(term, F.lit(word)), bit).bitwiseAND(
        F.lit(_PAIR)))).alias(f"v{i}_{word}_{bit}") for word in range(bits // 64) for bit in range(32)]


def _majority(n, bits: int, name: str):
    """The fingerprint as an array of longs: a bit is set where more than half of ``n`` terms set it."""
    def word(w):
        value = F.lit(0).cast("bigint")
        for i in range(32):
            votes = F.col(f"{name}{w}_{i}")
            low, high = votes.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(votes, 32)
            value = value.bitwiseOR(F.when(low * 2 > n, F.lit(1 << i)).otherwise(F.lit(0)))
            value = value.bitwiseOR(F.when(high * 2 > n, F.lit((1 << (i + 32)) - (1 << 64 if i == 31 else 0))).otherwise(F.lit(0)))
        return value
    return F.array(*[word(w) for w in range(bits // 64)])


def fingerprint_texts(rows: DataFrame, text_cols: list[str], bits: int = 64) -> DataFrame:
    """Replace every text column by its fingerprint, an array of bits / 64 longs.

    A null text counts as empty, and equal texts have equal fingerprints.  Rows keep their
    number and their other columns.
    """
    others = [c for c in rows.columns if c not in text_cols]
    # All terms of a row are counted in the task that reads it; only counts are shuffled.
    keyed = rows.select(F.monotonically_increasing_id().alias("row_id"), F.struct(F.lit(0), *others).alias("others"),
                        F.arrays_zip(*[_terms(F.coalesce(F.col(c), F.lit(""))).alias(f"t{i}")
                                       for i, c in enumerate(text_cols)]).alias("terms"))
    exploded = keyed.select("row_id", "others", F.explode("terms").alias("term"))
    sums = [x for i in range(len(text_cols)) for x in
            [F.count(F.col(f"term.t{i}")).alias(f"n{i}"), *_votes(i, bits)]]
    counted = exploded.groupBy("row_id", "others").agg(*sums)
    return counted.select(*[F.col("others").getField(c).alias(c) for c in others],
                          *[_majority(F.col(f"n{i}"), bits, f"v{i}_").alias(c) for i, c in enumerate(text_cols)])


def distance(a, b):
    """Bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def as_hex(fingerprint):
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs (a, b, distance) of distinct fingerprints that differ in 1 to ``radius`` bits.

    Fingerprints are cut into radius + 2 blocks.  Two within the radius agree in at least two
    blocks, so they meet in one of the tables keyed by a pair of blocks.  Equal fingerprints
    are one; null ones are ignored.
    """
    distinct = fingerprints.select(F.col(column).alias("f")).where(F.col("f").isNotNull()).distinct()
    text = distinct.withColumn("hex", as_hex(F.col("f")))
    n, blocks = F.length("hex"), radius + 2
    edge = [F.floor(n * i / blocks).cast("int") for i in range(blocks + 1)]
    block = [F.col("hex").substr(edge[i] + 1, edge[i + 1] - edge[i]) for i in range(blocks)]
    tables = text.select("f", F.explode(F.array(*[F.concat_ws(":", F.lit(f"{i}-{j}"), block[i], block[j])
                                                  for i, j in combinations(range(blocks), 2)])).alias("key"))
    pairs = tables.select("key", F.col("f").alias("a")).join(tables.select("key", F.col("f").alias("b")), "key")
    near = pairs.where(F.col("a") < F.col("b")).withColumn("distance", distance(F.col("a"), F.col("b")))
    return near.where(F.col("distance") <= radius).select("a", "b", "distance").distinct()


def _following(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, cut): the next larger id (after the last: the first) and a quarter of the length.

    Ids are sorted in ranges; a range's last id finds its successor in the next range.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 4)).alias("cut"))
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "document-order")
    # One row for each range.
    starts = ranged.groupBy("part").agg(F.min("doc_id").alias("start"))
    first = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = starts.select("part", F.coalesce(F.lead("start").over(Window.orderBy("part")),
                                              F.first("start").over(first)).alias("next_start"))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(F.broadcast(starts), "part").select(
        "doc_id", F.coalesce("within", "next_start").alias("next_id"), "cut")


def edited_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited): the last quarter replaced by the start of the next document.

    Rows without an id are left out of the order and keep their text.  Rows that share an id
    share the next one; where that id repeats, the smallest of its starts is used.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = docs.where(F.col("doc_id").isNotNull())
    following = _following(numbered)
    # Both joins below read this one shuffle of the texts; only the starts move again.
    numbered = numbered.repartition("doc_id")
    heads = numbered.join(following.select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "cut"), "doc_id")
    heads = heads.select(F.col("before").alias("doc_id"), "doc_id", F.expr("left(text, cast(cut as int))").alias("head"))
    heads = heads.toDF("doc_id", "next_id", "head").groupBy("doc_id").agg(F.min("next_id").alias("next_id"), F.min("head").alias("head"))
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - cut), F.coalesce(F.col("head").substr(F.lit(1), cut), F.lit("")))
    return numbered.join(heads, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited")).union(
        docs.where(F.col("doc_id").isNull()).select("doc_id", F.col("doc_id").alias("next_id"), "text", F.col("text").alias("edited")))


def document_fingerprints(spark: SparkSession, data_dir: str, bits: int = 128) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness (1: equal).

    near_edited compares the document with its edited text, near_next with the next document.
    """
    texts = edited_documents(read_documents(spark, data_dir)).select(
        "doc_id", "next_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("text").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"))
    found = stored(fingerprint_texts(texts, ["fingerprint", "edited_fingerprint"], bits), "fingerprints")
    following = found.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("next_fingerprint"))

    def likeness(a, b):
        return 1 - distance(a, b) / F.lit(float(bits))

    return found.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
