"""Mixing sources to target weights by Poisson replication.

A document of a source that should appear ``rate`` times on average is written k times,
k drawn from a Poisson distribution of that mean.  The draw inverts the distribution at a
number hashed from the seed and the document, so a rerun or a lost task repeats it exactly
and no state passes between documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents

#: Most sources whose rates are broadcast; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 50_000
#: Means above this are split into equal parts of at most this size, whose draws are added.
PART_MEAN = 16.0


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7,
                 source_col: str = "source") -> DataFrame:
    """(source, rate): how often each document of a source should appear on average.

    ``weights`` (source, weight) gives relative target shares of the mixed corpus in
    documents; a source it lacks, or with a null or negative weight, has weight 0.
    Without it a source with n documents gets weight n ** temperature, which damps large
    sources and lifts small ones.  The mixed corpus is as large as the input on average.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(temperature)))
    else:
        targets = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        weighted = counts.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "n", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.sum("n").alias("docs"), F.sum("weight").alias("weights"))
    return weighted.crossJoin(F.broadcast(total)).select(  # total is a single row
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("docs"), F.col("weights") * F.col("n")),
                             F.lit(0.0)).alias("rate"))


def _poisson_steps(rate):
    """Cumulative probabilities P(X <= 0), P(X <= 1), ... up to a negligible tail."""
    terms = F.expr("sequence(1, 64)")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("c"))
    return F.aggregate(terms, start, lambda acc, k: F.struct(
        (acc["p"] * rate / k).alias("p"),
        F.concat(acc["c"], F.array(F.element_at(acc["c"], -1) + acc["p"] * rate / k)).alias("c")), lambda acc: acc["c"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", copy_col: str = "copy") -> DataFrame:
    """Replicate every document by its source's rate and shuffle the result globally.

    Returns the columns of ``docs`` plus ``copy_col`` (from 1).  A null source is a source
    of its own; a source without a rate contributes nothing.  Rows with the same id draw
    the same count.  An empty table gives an empty result.
    """
    # A large mean is the sum of independent smaller ones, which keeps the table of steps short.
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    table = rates.select(F.col("source").alias("rate_source"), parts.alias("parts"), "rate").select(
        "rate_source", "parts", _poisson_steps(F.col("rate") / F.col("parts")).alias("steps"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)

    def draw(part):
        # 52 bits of the hash as a number in [0, 1)
        unit = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, F.col("id")), 12) / F.lit(float(2 ** 52))
        return F.size(F.filter(F.col("steps"), lambda step: step <= unit))

    # Whole rows travel as one struct, so no column of theirs can clash with the ones used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    drawn = rows.join(table, F.col("source").eqNullSafe(F.col("rate_source"))).withColumn(
        "count", F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda acc, part: acc + draw(part)))
    copies = drawn.where(F.col("count") > 0).select("row", "id", F.explode(F.expr("sequence(1, count)")).alias("copy"))
    shuffled = copies.withColumn("order", F.xxhash64(F.lit(seed + 1), "id", "copy")).repartition(
        "order").sortWithinPartitions("order")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != copy_col]
    return shuffled.select(*kept, F.col("copy").alias(copy_col))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents replicated to damped source shares, in random order, with their text."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, source_rates(docs))
