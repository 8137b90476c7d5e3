"""Poisson replication: counts, shares and edge cases."""

import math

from pyspark.sql import functions as F

from statstar.llm.mixing import mix_sources, source_rates


def test_rates_reach_the_target_shares(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 30 == 1, F.lit(None)).otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("unknown", 9.0), ("b", None)],
                                    "source string, weight double")
    rates = source_rates(docs, weights)
    mixed = mix_sources(docs, rates, seed=3)
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("a", 0.25), ("b", 0.5), (None, 0.25)):
        assert abs(got[source] - share * 30_000) < 5 * math.sqrt(30 * share * 30_000)
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(7), rates, seed=3).collect())


def test_counts_follow_the_distribution(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(5).alias("copy"),
                                      F.lit(1).alias("count"), F.lit(2).alias("row"))
    for rate in (0.5, 2.0, 40.0):
        rates = spark.createDataFrame([("s", rate)], "source string, rate double")
        counts = mix_sources(docs, rates).groupBy("doc_id").agg(F.max("copy").alias("k"), F.count("*").alias("n"))
        k = [r.k for r in counts.collect() if r.k == r.n] 
        assert len(k) == counts.count()
        k += [0] * (20_000 - len(k))
        mean = sum(k) / len(k)
        variance = sum((x - mean) ** 2 for x in k) / len(k)
        assert abs(mean - rate) < 5 * math.sqrt(rate / 20_000) and abs(variance / rate - 1) < 0.06


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, None), (None, ""), (2, "x" * 100_000)])
    mixed = mix_sources(docs, spark.createDataFrame([("s", 3.0)], "source string, rate double"))
    assert set(mixed.columns) == set(docs.columns) | {"copy"}
    assert mixed.where("doc_id = 1").count() % 2 == 0  # equal rows draw equal counts
    assert mix_sources(docs.limit(0), source_rates(docs.limit(0))).count() == 0
    assert source_rates(docs, spark.createDataFrame([("z", 1.0)], "source string, weight double")).first().rate == 0
