"""Line deduplication against a brute-force version."""

import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from statstar.llm import line_dedup
from statstar.llm.line_dedup import line_signatures, normal_line, remove_repeated_lines


def _shingles(line):
    return {line[i:i + 5] for i in range(len(line) - 4)}


def _brute_force(texts, similarity, min_chars):
    places = [(i, n, line) for i, text in sorted(texts.items()) for n, line in enumerate((text or "").split("\n"))]
    long = [(i, n, normal_line(line)) for i, n, line in places if len(normal_line(line)) >= min_chars]
    group = list(range(len(long)))
    sets = [_shingles(line) for _, _, line in long]
    for b in range(len(long)):
        for a in range(b):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    first = {}
    gone = {(i, n) for (i, n, _), g in zip(long, group) if first.setdefault(g, (i, n)) != (i, n)}
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone)
            for i, t in texts.items()}


def test_matches_brute_force(documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    pool = [" ".join(word() for _ in range(rng.randint(12, 40))) for _ in range(25)]
    texts = {}
    for i in range(60):
        lines = [rng.choice(pool) if rng.random() < 0.4 else " ".join(word() for _ in range(15)) for _ in range(rng.randint(1, 8))]
        if rng.random() < 0.4:  # a nearly equal line: one letter changed, another case and blanks
            lines.append(rng.choice(pool)[:-1].upper().replace(" ", "  ") + "z")
        texts[i] = "\n".join(lines + ["", "short line"] * rng.randint(0, 1))
    texts |= {100: None, 101: "", 102: "\n\n", 103: pool[0] * 3000, 104: "\n".join([pool[1]] * 500)}
    docs = documents(texts.items()).repartition(4).withColumn("line", F.lit("clash")).withColumn("id", F.lit(0))
    rows = remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == _brute_force(texts, 0.85, 20)
    assert all(r.lines_removed == (texts[r.doc_id] or "").count("\n") - (r.text or "").count("\n")
               + (bool(texts[r.doc_id]) and r.text == "") for r in rows if r.doc_id < 100)
    assert rows[0].line == "clash" and len(rows) == len(texts)


def test_edited_copies_of_lines_on_a_template(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 16)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    template, lines = [word() for _ in range(40)], []
    for _ in range(100):
        words = list(template)
        for at in rng.sample(range(40), 2):
            words[at] = word()
        line = copy = " ".join(words)
        for at in (40, 120, 200):
            copy = copy[:at] + "#" + copy[at + 1:]
        lines += [line, copy]
    texts = dict(enumerate(lines))
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(texts.items()).repartition(3)).collect()}
    assert got == _brute_force(texts, 0.85, 20)


def test_empty_table_and_repeated_ids(documents):
    line = "one line of text that is long enough"
    assert remove_repeated_lines(documents([(1, line)]).limit(0)).count() == 0
    rows = remove_repeated_lines(documents([(1, line), (1, line), (None, line), (2, line)])).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == [("1", ""), ("1", ""), ("2", ""), ("None", line)]


def test_texts_that_share_an_id_lose_only_their_own_lines(documents):
    a, b, c, d, e, f = (" ".join(x * n for n in range(3, 12)) for x in "abcdef")
    rows = [(None, f"{a}\n{b}"), (None, f"{c}\n{a}"), (7, f"{a}\n{d}"), (7, f"{e}\n{f}")]
    got = remove_repeated_lines(documents(rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("7", d), ("7", f"{e}\n{f}"), ("None", f"{a}\n{b}"), ("None", c)]


def test_stores_little_of_lines_that_resemble_no_other(spark, documents):
    rng = random.Random(9)
    line = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    texts = {i: "\n".join(line() for _ in range(50)) for i in range(100)}
    texts[100] = texts[7]
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    rows = remove_repeated_lines(documents(texts.items())).collect()
    assert {r.doc_id: r.text for r in rows} == texts | {100: ""}
    assert size() - before < sum(map(len, texts.values())) / 2


def test_bands_find_similar_lines():
    rng = random.Random(0)
    found = 0
    for _ in range(500):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(60, 300)))
        at = rng.randrange(len(line) - 8)
        other = line[:at] + "#" + line[at + 1:]
        (a, b), (signature, changed) = line_signatures([line, other])
        found += bool(np.isin(a, b).any()) and (signature == changed).sum() >= 16
    assert found >= 490
