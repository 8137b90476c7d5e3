"""Fingerprints against a Python version, and the search against all pairs."""

import hashlib
import random

from pyspark.sql import functions as F

from statstar.llm.fingerprints import (distance, document_fingerprints, edited_documents, fingerprint_texts,
                                       near_fingerprints)


def test_likeness_and_edited_texts(spark, documents, scratch_dir):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2000)]
    texts = {i * 3: " ".join(rng.choices(words, k=rng.randint(100, 300))) for i in range(40)}
    texts |= {5: None, 6: "", 7: "é", 8: "one two three", 200: texts[9], 201: "long word " * 30_000}
    documents(texts.items()).repartition(6).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_fingerprints(spark, scratch_dir).collect()}
    order = sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 100 and text != after and i < 200:
            assert rows[i].near_edited > rows[i].near_next
    assert rows[9].fingerprint == rows[200].fingerprint and rows[5].fingerprint == rows[6].fingerprint
    assert len(rows[9].fingerprint) == 32


def test_texts_are_shuffled_once(spark, documents):
    docs = documents([(3, "one two three four"), (1, "five six seven eight"), (2, None), (None, "nine ten")])
    edited = edited_documents(docs)
    assert {(r.doc_id, r.next_id, r.edited) for r in edited.collect()} == {
        (1, 2, "five six seven "), (2, 3, ""), (3, 1, "one two three five"[:14] + "five"), (None, None, "nine ten")}
    plan = edited._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan[:plan.index("Initial Plan")]


def test_majority_vote(spark):
    rows = spark.createDataFrame([(1, "a b c a b", 0), (1, "a b c a b", 0), (2, None, 0)], "id int, text string, term int")
    found = fingerprint_texts(rows, ["text"]).collect()
    assert len(found) == 3 and len({tuple(r.text) for r in found if r.id == 1}) == 1
    pairs = [("", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("a", "b")]
    hashes = [spark.range(1).select(F.xxhash64(F.xxhash64(F.lit(a), F.lit(b)), F.lit(0))).first()[0] for a, b in pairs]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert next(r.text[0] for r in found if r.id == 1) % 2 ** 64 == want


def test_search_finds_every_pair_in_the_radius(spark):
    rng = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in list(values):
        for n in range(1, 6):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    values += values[:30]
    table = spark.createDataFrame([([signed(v)],) for v in values] + [(None,)], "fingerprint array<bigint>")
    got = {(r.a[0], r.b[0], r.distance) for r in near_fingerprints(table, 3).collect()}
    kinds = sorted({signed(v) for v in values})
    want = {(a, b, d) for i, a in enumerate(kinds) for b in kinds[i + 1:] if (d := ((a ^ b) % 2 ** 64).bit_count()) <= 3}
    assert got == want and len(want) > 150
