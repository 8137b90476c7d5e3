"""Ranked retrieval against a plain evaluation of every document."""

import math
import random
import re
from collections import Counter

from statstar.llm import lexical_search
from statstar.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    holding = Counter(term for _, own in held for term in own)
    found = {}
    for item, text in items:
        scored = []
        for doc_id, own in held:
            score = 0
            for term in terms(text):
                tf = own[term]
                if tf:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += weight * (10 ** 9 * tf // (1000 * tf + 12 * (75 + 25 * own.total() * n_docs // total)))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found[item] = [(r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return found


def ranked(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    return {i: sorted(rows) for i, rows in found.items()}


def test_matches_plain_evaluation(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 40)
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", 3)
    monkeypatch.setattr(lexical_search, "SEGMENT", 50)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(120)] + ["É", "é", "Straße", "A1", "a1", "中文"]

    def text(n):
        return draw.choice([" ", ", ", "\n"]).join(draw.choice(words[:draw.choice([5, 30, 126])]) for _ in range(n))

    docs = [(i, text(draw.randrange(0, 60))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, docs[3][1]), (5, docs[5][1])]
    items = [(i, text(draw.choice([3, 12, 150]))) for i in range(12)] + [(50, "nothing"), (51, "w1 w1 W1")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, item bigint").repartition(3)
    asked = spark.createDataFrame(items + [(52, None), items[0]], "item_id bigint, text string")
    want = {i: rows for i, rows in every_score(docs, items, 20).items() if rows}
    assert ranked(rank_documents(table, asked)) == want
    monkeypatch.setattr(lexical_search, "PASS_CHARACTERS", 1200)
    assert ranked(rank_documents(table, asked)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.limit(0), items).count() == 0
    assert [r.item_id for r in rank_documents(docs, items).collect()] == ["x"]
