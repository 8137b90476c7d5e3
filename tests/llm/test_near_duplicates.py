"""Components and duplicate groups against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from statstar.llm import near_duplicates
from statstar.llm.components import connected_components
from statstar.llm.near_duplicates import duplicate_groups, without_near_duplicates
from statstar.llm.shingles import most_overlap, signature, word_shingles


def _groups(nodes, edges):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_components(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100, 400)] + [(1000, i) for i in range(1001, 1200)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(180)] + [(5, 5), (7, 6), (6, 7)]
    rng.shuffle(edges)
    table = spark.createDataFrame(edges + [(None, 1), (2, None)], "a bigint, b bigint").repartition(7)
    got = {r.node: r.component for r in connected_components(table).collect()}
    nodes = {x for e in edges for x in e}
    assert got == _groups(nodes, edges)
    assert connected_components(table.limit(0)).count() == 0


def _brute_force(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets[i] = {tuple(found[j:j + size]) for j in range(len(found) - size + 1)} if found else set()
    ids = list(sets)
    edges = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = _groups(ids, edges)
    return {i: (len(sets[i]), groups[i]) for i in ids}


@pytest.mark.parametrize("words,percent,tile", [(4, 85, 2048), (5, 80, 5)])
def test_groups_match_brute_force(documents, monkeypatch, words, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", tile)
    rng = random.Random(percent)
    vocabulary = ["w%d" % i for i in range(400)]
    common = rng.choices(vocabulary, k=12)  # a passage that all share
    texts = []
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([5, 40, 80, 150]))
        for _ in range(12):  # copies near the limit of similarity
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + common * rng.randint(0, 1)))
    texts += [None, "", " \t", "One", "one", "one two", "ONE\x0btwo", "one two", "É é", "é é", texts[3], "a b " * 50_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = documents(rows).repartition(5).withColumn("digest", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicate_groups(docs, words, percent).collect()}
    assert got == _brute_force(rows, words, percent)


def test_a_tile_proposes_fewer_pairs_than_members():
    rng = random.Random(3)
    rows = []
    for number in range(400):
        words = [f"w{i}" for i in range(300)]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(300)] = str(rng.random())
        shingles = word_shingles(" ".join(words), 4)
        rows.append((len(shingles), signature(shingles), number, number, 0))
    proposed = list(near_duplicates._tile_pairs(rows, False, 85, False))
    every = set(near_duplicates._tile_pairs(rows, False, 85, True))
    assert len(proposed) < 400 < len(every) and set(proposed) <= every
    assert len(set(_groups(range(400), proposed).values())) == len(set(_groups(range(400), every).values()))


def test_empty_and_repeated_rows(documents):
    docs = documents([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)])
    assert sorted(duplicate_groups(docs).collect(), key=str) == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 0, 2)], key=str)
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_go_without_others_of_their_id(documents):
    a, b, c, d = (" ".join(f"{x}{n}" for n in range(60)) for x in "abcd")
    rows = [(1, a), (None, a + " x"), (None, b), (7, a + " y"), (7, c), (None, d), (None, d), (None, d + " z")]
    left = [(r.doc_id, r.text) for r in without_near_duplicates(documents(rows)).collect()]
    assert len(left) == 4 and {(1, a), (None, b), (7, c)} < set(left)


def test_signatures_never_understate_the_overlap():
    rng = random.Random(1)
    for _ in range(200):
        words = [str(rng.randrange(300)) for _ in range(rng.randint(1, 300))]
        other = words[rng.randrange(len(words)):] + [str(rng.randrange(300)) for _ in range(rng.randint(0, 60))]
        a, b = (word_shingles(" ".join(w), 3) for w in (words, other))
        shared = len(set(a.tolist()) & set(b.tolist()))
        assert most_overlap(len(a), signature(a), len(b), signature(b)) >= shared


def test_columns_of_any_name_stay(documents):
    text = " ".join(f"word{i}" for i in range(40))
    docs = documents([(1, text), (2, text + " more"), (3, "other text"), (3, "other text")])
    named = docs.selectExpr("*", "'a' AS surplus", "'b' AS repeated", "'c' AS document", "'d' AS digest", "'e' AS component_id")
    found = without_near_duplicates(named)
    assert found.columns == named.columns
    assert sorted((r.doc_id, r.surplus, r.repeated) for r in found.collect()) == [(1, "a", "b"), (3, "a", "b")]


def test_comparing_tasks_hand_their_memory_back(monkeypatch):
    from statstar.llm import components, line_dedup, near_duplicates
    released = []
    for module in (components, line_dedup, near_duplicates):
        monkeypatch.setattr(module, "release_memory", lambda name=module.__name__: released.append(name))
    for task in (components._contract, line_dedup._compare_tiles(0.85), near_duplicates._compare_tiles(80, False)):
        assert sum(map(len, task(iter([])))) == 0
    assert len(set(released)) == 3
