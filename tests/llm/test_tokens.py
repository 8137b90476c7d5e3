"""Token counts and packed sequences against the tokenizer library itself."""

import os

import numpy as np
from pyspark.sql import functions as F

from statstar.llm import packing
from statstar.llm.packing import pack_documents
from statstar.llm.token_counts import count_tokens
from statstar.llm.vocabulary import Encoder, Vocabulary

# Made-up texts for the test: odd blanks, marks, special strings, a long word and repeats.
TEXTS = [None, "", " ", "\n\t", "Hello  World's  end", "Hello World's end", "a b c\x1cd", "é ́x <|endoftext|>y",
         "<|endoftext|≯ <|ENDOFTEXT|>", "12345 !?!? ab12", "x" * 5000, "ΣΑΣ ΟΔΟΣ İstanbul ǅ", "日本語 テキスト 👩‍👩‍👧", "word " * 9000,
         "Hello World's end", "don't\r\nstop\r", "\x00 nul"]


def _library_ids(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library_and_fill_the_cache(spark, documents, vocabulary, scratch_dir):
    docs = documents(enumerate(TEXTS)).withColumn("digest", F.lit("clash")).withColumn("n_tokens", F.lit(1))
    want = sorted((i, len((t or "").encode()), len(_library_ids(t))) for i, t in enumerate(TEXTS))
    cache = f"{scratch_dir}/cache"
    for _ in range(2):  # the second run finds every count in the cache
        assert sorted(map(tuple, count_tokens(docs, vocabulary, cache).collect())) == want
        stored = spark.read.parquet(f"{cache}/tokenizer={vocabulary.digest[:16]}")
        # null, "" are one content; the two lines differing in blanks are another; so is all white space
        assert stored.count() == stored.select("digest").distinct().count() == len(TEXTS) - 4
    assert count_tokens(docs.limit(0), vocabulary, f"{scratch_dir}/none").count() == 0


def test_whole_text_tokenizers_are_encoded_as_a_whole(documents, vocabulary, scratch_dir):
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json"):
        other = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert not other.drops_space
        rows = count_tokens(documents([(1, "a  b"), (2, "a b"), (3, None)]), other, f"{scratch_dir}/cache").collect()
        counts = {r.doc_id: r.n_tokens for r in rows}
        assert counts[3] == 0 and counts[2] > 0 and counts[1] >= counts[2]


def test_words_of_letters_need_only_the_model(vocabulary, monkeypatch):
    # A made-up text: letters of several alphabets, marks before, inside and behind words, a special string.
    text = ("Größe, ÇA va?! don't l'eau It's o'REILLY's' x.y 12a a12 naïve... İstanbul ŉa ªº ßẞ Été <|endoftext|> stop<|endoftext|> "
            "'s 'S (ok) \"ok\" e\u0301t a\xa0b")
    encoder = Encoder(vocabulary)
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == _library_ids(text)
    plain = "Wörter, ohne ÄHNLICHES vorher!"
    want = _library_ids(plain)
    marks = next(encoder.encode([", !"]))
    monkeypatch.setattr(encoder.memo, "encode", None)
    assert marks and np.frombuffer(next(encoder.encode([plain])), "<u4").tolist() == want


def test_packing_round_trip(spark, documents, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "RUN_IDS", 1000)
    docs = documents(enumerate(TEXTS)).repartition(5).withColumn("part", F.lit("clash"))
    pieces = pack_documents(docs, vocabulary, length=64).collect()
    want = {i: _library_ids(t) + [1] for i, t in enumerate(TEXTS)}
    back, stream = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.doc_tokens == len(want[p.doc_id])
        assert p.start == len(back.setdefault(p.doc_id, []))
        back[p.doc_id] += ids
        stream.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == want
    fill = []
    for sequence in sorted(stream):
        at = 0
        for offset, length in sorted(stream[sequence]):
            assert offset == at
            at += length
        fill.append(at)
    assert set(fill[:-1]) == {64} and sum(fill) == sum(map(len, want.values()))
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
