"""Text probabilities: word frequencies against plain counting, the model on texts it hasn't seen."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statstar.llm import language_model as lm


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def corpus(n=1500):
    """Texts made up for the test, in two languages of invented words that depend on the word before."""
    draw = random.Random(2)
    rows = []
    for i in range(n):
        mark = draw.choice("ae")
        word, words = 0, []
        for _ in range(draw.randrange(0, 80)):
            word = (word * 7 + draw.randrange(6)) % 60 if draw.random() < 0.9 else 60 + draw.randrange(4000)
            words.append(f"{mark}{word}{mark}")
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("kept", [1 << 18, 100])
def test_frequencies_and_held_out_texts(spark, monkeypatch, kept):
    monkeypatch.setattr(lm, "KEPT_WORDS", kept)
    rows = corpus() + [(5000, None), (5001, ""), (5002, "É é A a"), (None, "a1a"), (7, "a1a a2a"), (7, "a1a a2a")]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id bigint, text string, score double")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    found = lm.score_texts(docs, fold != 0).collect()
    learnt = {i: i is not None and zlib.crc32(str(i).encode()) % 10 != 0 for i, _ in rows}
    seen = Counter(w for i, t in rows if learnt[i] for w in tokens(t))
    total = seen.total()
    scale = total + 0.1 * (len(seen) + 1)
    want = sorted((-1 if i is None else i, learnt[i], len(tokens(t)), sum(w in seen for w in tokens(t)),
                   round(sum(math.log10((seen[w] + 0.1) / scale) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.learnt, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {total}
    held = [r for r in found if not r.learnt]
    gain = (sum(r.score for r in held) - sum(r.base_score for r in held)) / sum(r.n_tokens for r in held)
    assert gain > 0.5  # two languages and at most six likely words after each: more is possible, chance gives 0
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert len({round(r.score, 9) for r in found if r.doc_id == 7 and r.n_tokens == 3}) == 1


def test_probabilities_of_all_next_words_add_up_to_one():
    rng = np.random.default_rng(1)
    priors = lm._priors(rng.random(lm.SLOTS))
    table = rng.normal(0, 0.5, (lm.OFFSETS[-1], lm.SIZE)).astype(np.float32)
    before = rng.integers(0, lm.SLOTS, lm.REACH)
    total = 0.0
    for start in range(0, lm.SLOTS, 64):
        streams = [np.append(before, word) for word in range(start, start + 64)]
        total += sum(float(np.exp(lm.word_scores(s, priors, table)[1][0])) for s in streams)
    assert total == pytest.approx(1, abs=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = lm.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == pytest.approx(0) and math.isfinite(r.score) for r in found)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
