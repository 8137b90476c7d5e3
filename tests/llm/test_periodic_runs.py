"""Periodic runs against a search of every period at every place."""

import random

from statstar.llm.periodic_runs import collapse, document_runs, find_runs, run_report


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            if len(stretch) >= max(6, 4 * q) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_finds_every_run():
    draw = random.Random(5)
    for _ in range(1500):
        letters = draw.choice([1, 2, 3, 20])
        words = []
        while len(words) < draw.randrange(0, 150):
            part = [b"w%d" % draw.randrange(letters) for _ in range(draw.randrange(1, 30))]
            words += (part * draw.choice([1, 1, 3, 4, 5, 9]))[:draw.randrange(1, 200)]
        assert find_runs(words) == every_run(words), words


def test_long_run_and_cut_text():
    words = [b"a", b"b"] + [b"x%d" % i for i in range(700)] * 5 + [b"end"]
    runs = find_runs(words)
    assert runs == [(2, 3500, 700)]
    assert collapse(words, runs).split() == words[:702] + [b"end"]
    assert find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (None, "a a a a a a é", 0), (5, "a b", 0), (5, "a b", 0),
            (6, "x x x x x x x x a b a b a b a b a b", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")  # a column with the name of a result
    found = {(r.doc_id, r.collapsed): r for r in document_runs(docs).collect()}
    assert len(found) == 6
    assert found[None, "a é"].runs == [(0, 6, 1)]
    assert found[1, ""].n_words == found[2, ""].n_words == found[3, ""].n_words == 0
    assert [tuple(r) for r in found[6, "x a b"].runs] == [(0, 8, 1), (8, 10, 2)]
    report = {r.doc_id: r for r in run_report(document_runs(docs)).collect()}
    assert tuple(report[6])[1:6] == (2, 0, 8, 1, 8000)
    assert tuple(report[1])[1:6] == (0, None, None, None, None) and report[1].runs_sha256 == report[1].collapsed_sha256
    assert document_runs(docs.limit(0)).count() == 0
