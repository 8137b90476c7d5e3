"""Exact search against brute force."""

import numpy as np
import pytest

from statstar.llm import vector_search
from statstar.llm.vector_search import quantized, top_k


@pytest.mark.parametrize("big", [1, 10 ** 7])
def test_matches_brute_force(spark, monkeypatch, big):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (300, 24)).round(3)
    vectors[40:140] = vectors[40]  # a common vector: ties
    rows = [(i, [float(x) * big for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [None] * 24), (1040, [float("nan")] * 24), (1060, [float("inf")] * 24), (None, rows[0][1]), rows[3]]
    table = quantized(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), 64)
    got = {}
    for r in top_k(table, table.where("vec_id % 20 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = [[int(np.floor(64 * x)) for x in v] for _, v in rows]
    assert sorted(got) == list(range(0, 300, 20))
    for q in got:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(scores[:20], 1)]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (20, [3]), (7, [-1, 5])], "vec_id bigint, vector array<bigint>")
    got = sorted(map(tuple, top_k(few, few.where("vec_id % 20 = 0")).collect()))
    assert got == [(0, 1, 7, 9), (0, 2, 20, 3), (20, 1, 0, 3), (20, 2, 7, -3)]
    assert top_k(few.limit(0), few.limit(0)).count() == 0
