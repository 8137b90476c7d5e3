"""Log probabilities of texts under a hashed maximum-entropy word model.

Every word has a slot: frequent words one of their own, rarer ones share a slot by their ending.
Slots that keep similar company are put into classes, and a word's probability is that of its
class, times that of its slot within the class, times the word's share of the slot.  The first
two are softmax distributions over the features of the words before it: single words up to four
places back (skips) and pairs of neighbours, hashed to rows of a weight table.

With all weights zero the model equals the smoothed word frequencies.  From there the weights
take one gradient step over all training texts, scaled by how often each feature was seen: the
logarithm of observed over expected counts.  Further gradient steps fit how far each kind of
feature is trusted, on training texts that the counts left out.  Each step adds up on Spark
what the tasks find.  Counts of words too rare for a task's memory are looked up by a join.
"""

import zlib
from collections import Counter
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches, stored

SMOOTHING = 0.1
#: Slots: SIZE classes of SIZE slots, the first OWN of them (by frequency) for one word each.
SIZE = 64
SLOTS = SIZE * SIZE
OWN = 3072
#: Words whose counts every task holds, at most.
KEPT_WORDS = 1 << 18
#: Words before a text's first one count as this slot.
START = SLOTS
REACH = 4
#: Features of a class, and of a slot within its class: (kind, rows).  A kind is the distance of the word
#: that counts (in the second list, by its class alone), or what is hashed to rows.
CLASS_FEATURES = [(1, SLOTS + 1), (2, SLOTS + 1), (3, SLOTS + 1), (4, SLOTS + 1), ("pair", 8192)]
SLOT_FEATURES = [(1, (SIZE + 1) * SIZE), (2, (SIZE + 1) * SIZE), ("word", 256 * SIZE)]
FEATURES = CLASS_FEATURES + SLOT_FEATURES
OFFSETS = np.cumsum([0] + [rows for _, rows in FEATURES])
#: Words of text whose features are held at a time, and softmax rows in one step.
CHUNK = 1 << 16
STEP = 4096
#: One in so many training texts fits the trust in each kind of feature, in this many steps.
TRUST_SHARE = 16
TRUST_STEPS = 4
#: Imagined sightings of every feature that agree with the word frequencies.
CAUTION = 8.0


def words_of(text: bytes | None) -> list[bytes]:
    """Words of the whole text, A-Z in lower case, and an empty one for its end."""
    return [*(text or b"").lower().split(), b""]


def rare_slot(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % (SLOTS - OWN)


def _count_words(batches):
    import pyarrow as pa

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    found = Counter()
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            found.update(words_of(text.as_py()))
            if len(found) > 500_000:
                yield rows(found)
                found = Counter()
    yield rows(found)


class Words:
    """Counts of the frequent words, and the slot and share of every word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int, distinct: int):
        self.known = {word: i for i, word in enumerate(words)}
        self.log_all = np.log10(total + SMOOTHING * (distinct + 1))
        self.slots = np.array([i if i < OWN else rare_slot(w) for i, w in enumerate(words)], np.int64)
        self.logs = np.log10(counts + SMOOTHING)
        self.mass = np.bincount(self.slots[:OWN], (counts + SMOOTHING)[:OWN], minlength=SLOTS)
        self.own = set(words[:OWN])

    def rare_mass(self, batches):
        """Rows (word, n) to the summed smoothed counts of shared slots."""
        import pyarrow as pa
        mass = np.zeros(SLOTS)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                if word not in self.own:
                    mass[rare_slot(word)] += n + SMOOTHING
        slots = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(mass[slots])], ["slot", "mass"])

    def encode(self, batches):
        """Texts as slots, with what their words add to both scores apart from the counts of words not held here."""
        import pyarrow as pa
        logs = np.log10(np.maximum(self.mass, 1e-300))
        for batch in batches:
            slots, rare, ends, rest = [], [], [0], []
            for text in batch.column("text").cast(pa.binary()):
                words = words_of(text.as_py())
                place = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
                unknown = np.flatnonzero(place < 0)
                own = self.slots[place] if len(self.slots) else np.zeros(len(words), np.int64)
                missing = [words[i] for i in unknown.tolist()]
                own[unknown] = [rare_slot(w) for w in missing]
                known_logs = float(self.logs[place[place >= 0]].sum())
                slots.append(own.astype(np.uint16).tobytes())
                rare.extend(missing)
                ends.append(len(rare))
                rest.append((len(words), len(words) - len(missing), known_logs - len(words) * self.log_all,
                             known_logs - float(logs[own].sum())))
            n_tokens, n_known, base, share = zip(*rest) if rest else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row", "doc_id", "learnt")]
                + [pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(share, pa.float64()),
                   pa.array(slots, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary()))],
                ["row", "doc_id", "learnt", "n_tokens", "n_known", "base", "share", "slots", "rare"])


ENCODED = ("row bigint, doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base double, share double, "
           "slots binary, rare array<binary>")


def _streams(batch, order: np.ndarray | None = None):
    """(slots, place of the text in the batch) of all texts in pieces, each after its REACH preceding slots."""
    texts = [np.frombuffer(t.as_py(), np.uint16) for t in batch.column("slots")]
    gap = np.full(REACH, START, np.uint16)
    stream = np.concatenate([part for t in texts for part in (gap, t)] + [gap[:0]]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) + REACH for t in texts])
    if order is not None:
        stream = order[stream]
    for start in range(0, len(stream) - REACH, CHUNK):
        yield stream[start:start + CHUNK + REACH], owner[start:start + CHUNK + REACH]


def features(stream: np.ndarray):
    """(places, class, member, weight rows of the class, weight rows of the member) of the words in a stream."""
    at = np.flatnonzero(stream[REACH:] < SLOTS) + REACH
    word = stream[at]
    kind, member = word // SIZE, word % SIZE
    before = {k: stream[at - k] for k in range(1, REACH + 1)}
    pair = (before[1] * 1_000_003 + before[2]) * 0x9E3779B1 >> 13
    rows = [pair % size if k == "pair" else before[k] for k, size in CLASS_FEATURES]
    rows += [(before[1] * 0x9E3779B1 >> 15) % (size // SIZE) * SIZE + kind if k == "word" else before[k] // SIZE * SIZE + kind
             for k, size in SLOT_FEATURES]
    rows = np.stack(rows, axis=1) + OFFSETS[:-1]
    n = len(CLASS_FEATURES)
    return at, kind, member, rows[:, :n], rows[:, n:]


def _priors(mass: np.ndarray) -> np.ndarray:
    """Log probabilities without features: of the classes, then of the slots in each class."""
    mass = np.maximum(mass.reshape(SIZE, SIZE), 1e-30)
    classes = mass.sum(axis=1, keepdims=True)
    return np.vstack([np.log(classes / classes.sum()).T, np.log(mass / classes)]).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Turn logits into probabilities in place and return the logarithm of each row's sum."""
    top = logits.max(axis=1, keepdims=True)
    np.exp(np.subtract(logits, top, out=logits), out=logits)
    total = logits.sum(axis=1, keepdims=True)
    logits /= total
    return (np.log(total) + top)[:, 0]


def word_scores(stream: np.ndarray, priors: np.ndarray, table: np.ndarray):
    """(places, natural log probabilities) of the slots in a stream."""
    at, kind, member, of_class, of_slot = features(stream)
    scores = np.zeros(len(at), np.float64)
    for start in range(0, len(at), STEP):
        part = slice(start, start + STEP)
        for rows, node, target in ((of_class, np.zeros_like(kind[part]), kind), (of_slot, kind[part] + 1, member)):
            logits = priors[node]
            for feature in rows[part].T:
                logits += table[feature]
            chosen = logits[np.arange(len(logits)), target[part]]
            scores[part] += chosen - _softmax(logits)
    return at, scores


def _trust_step(stream: np.ndarray, priors: np.ndarray, table: np.ndarray, trust: np.ndarray, total: np.ndarray) -> None:
    """Add the gradient of the log probability by the trust in each kind of feature (column 0) and its curvature."""
    _, kind, member, of_class, of_slot = features(stream)
    n = len(CLASS_FEATURES)
    for start in range(0, len(kind), STEP):
        part = slice(start, start + STEP)
        for rows, node, target, own in ((of_class, np.zeros_like(kind[part]), kind, slice(0, n)),
                                        (of_slot, kind[part] + 1, member, slice(n, None))):
            weights = table[rows[part]]
            logits = np.einsum("bfs,f->bs", weights, trust[own].astype(np.float32)) + priors[node]
            _softmax(logits)
            gain = weights[np.arange(len(logits)), :, target[part]] - np.einsum("bfs,bs->bf", weights, logits)
            total[own, 0] += gain.sum(axis=0)
            total[own, 1:][:, own] += gain.T @ gain


def _add_up(rows: DataFrame, count, shape: tuple[int, int]) -> np.ndarray:
    """Sum over all texts of the matrix that ``count(stream, matrix)`` adds to; its size doesn't depend on the input."""
    block = 64

    def local(batches):
        import pyarrow as pa
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for stream, _ in _streams(batch):
                count(stream, total)
        parts = [(i, part.tobytes()) for i in range(0, shape[0], block) if (part := total[i:i + block]).any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())],
                                         ["first", "part"])

    def merge(table):
        import pyarrow as pa
        total = sum(np.frombuffer(p.as_py(), np.float32).astype(np.float64) for p in table.column("part"))
        return pa.table({"first": table.column("first")[:1], "part": pa.array([total.tobytes()], pa.binary())})

    schema = "first int, part binary"
    summed = np.zeros(shape)
    for row in rows.select("slots").mapInArrow(local, schema).groupBy("first").applyInArrow(merge, schema).collect():
        part = np.frombuffer(row.part, np.float64).reshape(-1, shape[1])
        summed[row["first"]:row["first"] + len(part)] = part
    return summed


def _count_company(stream: np.ndarray, total: np.ndarray) -> None:
    """How often each slot stands within REACH words of each of the most frequent ones."""
    for distance in range(1, REACH + 1):
        a, b = stream[:-distance], stream[distance:]
        for one, other in ((a, b), (b, a)):
            near = (other < SIZE) & (one < SLOTS)
            total += np.bincount(one[near] * SIZE + other[near], minlength=total.size).reshape(total.shape)


def similar_slots_together(company: np.ndarray, mass: np.ndarray, groups: int = 8, rounds: int = 15) -> np.ndarray:
    """New number of each slot, so that classes hold slots of like company and frequency; START keeps its own."""
    usual = np.maximum(company.sum(axis=0) / max(mass.sum(), 1), 1e-9)
    vectors = np.log1p(company / np.maximum(mass, 1)[:, None] / usual)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    frequent = vectors[:600][vectors[:600].any(axis=1)]
    centres = frequent[:1]
    while 0 < len(centres) < min(groups, len(frequent)):
        centres = np.vstack([centres, frequent[np.argmin((frequent @ centres.T).max(axis=1))]])
    nearest = np.zeros(SLOTS, np.int64)
    for _ in range(rounds if len(centres) else 0):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        weighted = np.array([np.sqrt(mass[nearest == i]) @ vectors[nearest == i] for i in range(len(centres))])
        centres = np.where(weighted.any(axis=1, keepdims=True), weighted, centres)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    number = np.full(SLOTS + 1, START)
    number[np.lexsort((-mass, nearest))] = np.arange(SLOTS)
    return number


def fit_weights(encoded: DataFrame, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(new slot numbers, priors, weight table) learnt from the encoded texts marked ``learnt``."""
    # Each task hands on a whole table, so a few long tasks for each core are better than many short ones.
    learnt = encoded.where("learnt").coalesce(max(2, 2 * encoded.sparkSession.sparkContext.defaultParallelism))
    number = similar_slots_together(_add_up(learnt, _count_company, (SLOTS, SIZE)), mass)
    priors = _priors(mass[np.argsort(number[:SLOTS])])
    apart = F.pmod(F.xxhash64("slots"), F.lit(TRUST_SHARE)) == 0

    def observe(stream, total):
        _, kind, member, of_class, of_slot = features(number[stream])
        cells = np.concatenate([(of_class * SIZE + kind[:, None]).ravel(), (of_slot * SIZE + member[:, None]).ravel()])
        total += np.bincount(cells, minlength=total.size).reshape(total.shape)

    observed = _add_up(learnt.where(~apart), observe, (int(OFFSETS[-1]), SIZE))
    node = np.zeros(len(observed), np.int64)
    slots_from = OFFSETS[len(CLASS_FEATURES)]
    node[slots_from:] = np.arange(len(observed) - slots_from) % SIZE + 1
    usual = np.exp(priors[node].astype(np.float64))
    expected = observed.sum(axis=1, keepdims=True) * usual
    table = np.log((observed + CAUTION * usual + 1e-30) / (expected + CAUTION * usual + 1e-30)).astype(np.float32)

    trust = np.concatenate([np.full(len(f), 1 / len(f)) for f in (CLASS_FEATURES, SLOT_FEATURES)])
    for _ in range(TRUST_STEPS):
        def step(stream, total, trust=trust):
            _trust_step(number[stream], priors, table, trust, total)
        found = _add_up(learnt.where(apart), step, (len(trust), len(trust) + 1))
        trust = trust + np.linalg.solve(found[:, 1:] + np.eye(len(trust)), found[:, 0])
    return number, priors, table * np.repeat(trust, [rows for _, rows in FEATURES]).astype(np.float32)[:, None]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    Returns (doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score) for every row; other
    columns are ignored.  Tokens are the words, separated by ASCII white space with A-Z in lower
    case, and the end of the text.  ``n_known`` counts tokens that occur in the training texts and
    ``train_tokens`` all tokens there.  ``base_score`` uses smoothed word frequencies alone; any
    unknown word has the probability of a single one seen 0 times.  ``score`` keeps the same
    outcomes.  A null text is an empty one and has only its end; repeated rows and rows without
    an id are texts of their own.  Where ``learn`` is null the text isn't learnt from.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learnt"))
    counts = stored(docs.where("learnt").select("text").mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).withColumn("level", F.floor(16 * F.log2("n")).cast("int")), "word-counts")
    levels = counts.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    total, distinct = sum(r.n for r in levels), sum(r.words for r in levels)
    held, least = 0, 1 << 20  # the lowest level of frequency whose words fit into a task
    for r in levels:
        held += r.words
        if held > KEPT_WORDS:
            break
        least = r.level
    frequent = counts.where(F.col("level") >= least).select("word", "n").toPandas()  # at most KEPT_WORDS rows
    frequent = frequent.assign(word=frequent["word"].map(bytes)).sort_values(["n", "word"], ascending=[False, True])
    words = Words(frequent["word"].tolist(), frequent["n"].to_numpy(np.int64), total, distinct)
    words.mass[OWN:] = SMOOTHING  # an unknown word with each group of endings
    for r in counts.mapInArrow(words.rare_mass, "slot bigint, mass double").groupBy("slot").agg(F.sum("mass").alias("mass")).collect():
        words.mass[r.slot] += r.mass

    encoded = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(words.encode, ENCODED), "encoded")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("level") < least).select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"), F.count("n").alias("rare_known"))

    number, priors, table = fit_weights(encoded, words.mass)

    def score(batches):
        import pyarrow as pa
        for batch in batches:
            found = np.zeros(len(batch))
            for stream, owner in _streams(batch, number):
                at, scores = word_scores(stream, priors, table)
                found += np.bincount(owner[at], scores, minlength=len(batch))
            share = batch.column("share").to_numpy() + found / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(share)], [*kept, "score"])

    kept = ["row", "doc_id", "learnt", "n_tokens", "n_known", "base"]
    scored = encoded.select(*kept, "share", "slots").mapInArrow(
        score, "row bigint, doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base double, score double")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "learnt", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + rare_logs).alias("base_score"),
        (F.col("score") + rare_logs).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(read_documents(spark, data_dir), ~held_out)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
