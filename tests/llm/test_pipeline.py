"""The whole pipeline over a small corpus and over odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= 0.95 * counts[0] and counts[1] >= counts[2] >= counts[3] > 0.7 * counts[0]
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0


def test_pipeline_runs_on_odd_rows(documents, spark, scratch_dir):
    line = "the quick brown fox jumps over the lazy dog again"
    rows = [(1, None), (2, ""), (3, line), (3, line), (4, line), (None, line + " today"), (5, f"{line}\nand then some other words follow here")]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "sequence_id", "ids"} <= set(pieces.columns) and pieces.count() >= 0
    documents(rows).limit(0).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
