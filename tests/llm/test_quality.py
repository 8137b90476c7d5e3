"""Quality scores: held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from statstar.llm.quality import Logistic, confidence_levels, fit_quality, lessons, score_quality, surest, views


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    scores = score_quality(docs, fit_quality(docs, labels.where(~held)))
    assert scores.count() == docs.count() and scores.where("quality_score between 0 and 1").count() == docs.count()
    rows = scores.join(labels.where(held), "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 5 and len(good) > 50
    assert sum(r.keep for r in good) / len(good) > 0.95
    above = sum(g.quality_score > b.quality_score for g in good for b in bad) / len(good) / len(bad)
    assert above > 0.93


def test_odd_rows(documents, spark):
    docs = documents([(1, None), (2, ""), (3, "a"), (3, "a"), (None, "text"), (5, "#!? " * 300_000)]).union(
        documents([(9, "text without a source")], lang=None, source=None))
    labels = spark.createDataFrame([(2, 1), (3, 0), (3, 1), (5, 0), (5, 0), (9, 1), (77, 1), (1, None)], "doc_id bigint, quality int")
    scores = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scores) == 7 and all(0 <= r.quality_score <= 1 for r in scores)
    assert len({r.quality_score for r in scores if r.doc_id == 3}) == 1
    assert fit_quality(docs, labels.limit(0)) is None
    assert {r.quality_score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(docs.limit(0), None).count() == 0


def test_views_teach_each_other_on_all_documents(documents, spark):
    texts = [f"{'Fine words ' * (i % 7)}{i}" if i % 3 else f"#!{i}?? " * (i % 5) for i in range(4500)]
    docs = documents(enumerate(texts))
    text, meta = (np.array(x) for x in zip(*(views(t, "s", "en") for t in texts)))
    y = np.array([int(i % 3 > 0) for i in range(len(texts))])
    models = [Logistic(x.shape[1], scale).fit(x[:200], y[:200], steps=30) for x, scale in ((text, 4.0), (meta, 1.0))]
    levels = confidence_levels(docs, models)
    assert levels.sum(axis=1).tolist() == [4500, 4500]  # none is left out
    limits = [surest(row, 0.5, 0.6) for row in levels]
    for i, (gradient, bias, curve) in enumerate(lessons(docs, models, limits, models)):
        x, said = (text, meta)[i], models[1 - i].probability((text, meta)[1 - i])
        want, want_bias = 0, 0
        for label, sure in ((0, said < limits[1 - i][0]), (1, said >= limits[1 - i][1])):
            error = models[i].probability(x[sure]) - label
            want, want_bias = want + 0.5 * error @ x[sure] / max(sure.sum(), 1), want_bias + 0.5 * error.sum() / max(sure.sum(), 1)
        assert np.allclose(gradient, want, atol=1e-5) and abs(bias - want_bias) < 1e-6 and curve > 0
