"""Encoding texts with public tokenizer files inside Spark tasks.

A :class:`Vocabulary` carries the file's content, so executors need no copy of the
file.  Many tokenizers drop white space before they merge characters; a word then has
the same ids wherever it stands, and a task encodes a repeated word only once.
"""

import hashlib
import json
import os
import re
import string
from contextlib import contextmanager
from itertools import islice

import numpy as np

from statstar.llm.storage import release_memory

#: Encoders of this worker process by vocabulary digest, kept from task to task.
_ENCODERS: dict = {}
#: Words remembered at most, those kept from task to task, and the longest word worth remembering.
MEMO_WORDS = 600_000
KEPT_WORDS = 200_000
MEMO_WORD_CHARS = 64
#: Characters of text encoded together.
CHUNK_CHARS = 2_000_000

_TO_SPACE = {ord(c): " " for c in "\t\n\r"}


class Vocabulary:
    """A tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"not a tokenizers or sentencepiece file: {path}")
        self.digest = hashlib.sha256(self.content).hexdigest()
        self.drops_space = self.kind == ".json" and _drops_space(_load_json(self.content))

    @contextmanager
    def encoder(self):
        """This process's encoder for the vocabulary; after the block it remembers only its first words."""
        encoder = _ENCODERS.get(self.digest) or _ENCODERS.setdefault(self.digest, Encoder(self))
        try:
            yield encoder
        finally:
            encoder.forget_rare_words()
            release_memory()


def _load_json(content: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer
    rules = json.loads(content)
    rules["truncation"] = rules["padding"] = None
    return Tokenizer.from_str(json.dumps(rules))


def _drops_space(tokenizer) -> bool:
    """Whether no token can span or depend on blanks, so that words encode independently."""
    if tokenizer.pre_tokenizer is None:
        return False
    probe = "ab  c\n1 \t!? d\r\n"
    text = tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe
    pieces = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    added = tokenizer.get_added_tokens_decoder().values()
    alone = [i for word in probe.split() for i in tokenizer.encode(word, add_special_tokens=False).ids]
    return (pieces == ["ab", "c", "1", "!?", "d"]
            and alone == tokenizer.encode(probe, add_special_tokens=False).ids
            and not any(t.lstrip or t.rstrip or t.single_word or any(c.isspace() for c in t.content)
                        for t in added))


class _PlainWords:
    """Words of letters, perhaps with punctuation behind them, encoded by the tokenizer's model alone.

    Most words are of this kind, and the tokenizer's normalizer and splitting rules take several times
    as long as its model.  What these do to each letter is asked once, letter by letter.  ``match`` finds
    nothing where they treat no letter alone or where an added token might stand in such a word.
    """

    def __init__(self, tokenizer):
        def pieces(text):
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        self.model = tokenizer.model
        self.letters = {}
        for letter in filter(str.isalpha, map(chr, range(0x180))):
            found = pieces(f"x{letter}x")
            if len(found) == 1 and found[0][0] == found[0][-1] == "x" and len(found[0]) > 2:
                self.letters[ord(letter)] = found[0][1:-1]
        marks = [mark for mark in string.punctuation if pieces("x" + mark) == ["x", *pieces(mark)]]
        letters, marks = (f"[{re.escape(''.join(x))}]" if x else "(?!)" for x in (map(chr, self.letters), marks))
        self.match = re.compile(f"({letters}+)({marks}*)").fullmatch
        if any(re.fullmatch(f"{letters}*{marks}*", t.content) for t in tokenizer.get_added_tokens_decoder().values()):
            self.match = re.compile("(?!)").fullmatch

    def encode(self, letters: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters.translate(self.letters))])


class _Memo(dict):
    """Ids of words, encoded when first asked for; ``older`` holds words of earlier texts."""

    def __init__(self, plain: _PlainWords, encode, older: dict):
        super().__init__()
        self.plain, self.encode, self.older = plain, encode, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if found := self.plain.match(word):
                letters, marks = found.groups()
                ids = self[letters] + self[marks] if marks else self.plain.encode(letters)
            else:
                ids = self.encode([word])[0]
        if len(word) <= MEMO_WORD_CHARS:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.by_word = vocabulary.drops_space
        if vocabulary.kind == ".json":
            tokenizer = _load_json(vocabulary.content)
            self._encode = lambda texts: [
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        self.memo = _Memo(_PlainWords(tokenizer), self._plain, {}) if self.by_word else {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(ids, "<u4").tobytes() for ids in self._encode(texts)]

    def forget_rare_words(self) -> None:
        """Keep the words that came up first since the last call: frequent words come early."""
        if self.by_word:
            self.memo = _Memo(self.memo.plain, self._plain, dict(islice(self.memo.items(), KEPT_WORDS)))

    def encode(self, texts: list[str]):
        """Yield each text's ids as bytes, in order."""
        if self.by_word:
            yield from map(self._by_word, texts)
            return
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= CHUNK_CHARS or end == len(texts):
                yield from self._plain(texts[start:end])
                start, chars = end, 0

    def _by_word(self, text: str) -> bytes:
        if len(self.memo) > MEMO_WORDS:
            self.forget_rare_words()
        words = (text.translate(_TO_SPACE) if "\t" in text or "\r" in text else text.replace("\n", " ")).split(" ")
        return b"".join(map(self.memo.__getitem__, words))
