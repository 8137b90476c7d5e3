"""Language identification: held-out accuracy and odd rows."""

from pyspark.sql import functions as F

from statstar.llm.language import document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf01)
    held = found.where("held_out").join(labels, "doc_id").where("lang is not null")
    right, n, taken = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
                               F.avg(F.col("lang_accepted").cast("int"))).first()
    assert n > 200 and right > 0.97 and taken > 0.97
    assert found.count() == labels.count()


def test_odd_rows(spark, documents):
    # Made-up sentences in two languages.
    train = documents([(i, f"the cat and the dog went there {i}") for i in range(20)]).union(
        documents([(i, f"der hund und die katze gingen dorthin {i}") for i in range(20, 40)], lang="de")).union(
        documents([(50, None), (51, "")])).union(documents([(52, "zzz")], lang=None))
    model = fit_languages(train, clusters=2)
    docs = documents([(1, None), (2, ""), (3, "123 !?"), (4, "the dog"), (5, "und der hund"), (6, "und der hund"),
                      (7, "the cat and " * 200_000), (8, "щщщ жжж ъъъ ыыы")]).withColumn("row", F.lit(1)).withColumn("lang_pred", F.lit(2))
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(1, 8)] == ["und", "und", "und", "en", "de", "de", "en"]
    assert not rows[1].lang_accepted and rows[7].lang_accepted and not rows[8].lang_accepted
    assert rows[5].lang_score == rows[6].lang_score and rows[4].row == 1
    assert all(0 <= r.lang_score <= 1 for r in rows.values())
    empty = fit_languages(train.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
