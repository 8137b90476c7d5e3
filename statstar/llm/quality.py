"""Document quality by co-training a text classifier and a page-metadata classifier.

The text view sees what is written: hashed character trigrams.  The metadata view sees how the
page looks: source, language, length, and the shares of capitals, digits and other marks.  Both
first learn from labelled documents.  Then, for a few rounds, each labels the documents of the
whole corpus that it is surest about for the other, which learns from gradients that Spark sums
over them.  Their calibrated probabilities are combined for all documents.
"""

import copy
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches

TEXT_DIMENSIONS = 2048
NAMES = 64
META_DIMENSIONS = 8 + NAMES
#: Steps of probability by which the surest documents are told apart.
LEVELS = 1000
#: Bytes looked at together, so that a very long text needs little memory.
SEGMENT = 1_000_000


def views(text: str | None, source: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(text features, metadata features) of a document; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    grams, kinds = np.zeros(TEXT_DIMENSIONS), np.zeros(256)
    for start in range(0, len(data), SEGMENT):
        codes = np.frombuffer(data, np.uint8, min(SEGMENT + 2, len(data) - start), start).astype(np.uint32)
        kinds += np.bincount(codes[:SEGMENT], minlength=256)
        hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) + codes[2:] * np.uint32(0xC2B2AE3D)
        grams += np.bincount((hashed ^ (hashed >> np.uint32(15))) % TEXT_DIMENSIONS, minlength=TEXT_DIMENSIONS)
    content = np.sqrt(grams)
    content /= max(np.linalg.norm(content), 1e-12)
    n = max(len(data), 1)
    upper, lower, digits = kinds[65:91].sum() / n, kinds[97:123].sum() / n, kinds[48:58].sum() / n
    blanks, lines, other = kinds[[9, 13, 32]].sum() / n, kinds[10] / n, kinds[128:].sum() / n
    meta = np.zeros(META_DIMENSIONS)
    meta[:8] = np.log1p(len(data)) / 10, 4 * upper, lower, 4 * digits, 4 * blanks, min(1, 50 * lines), other, 4 * max(
        0.0, 1 - upper - lower - digits - blanks - lines - other)
    for name in (f"source={source}", f"lang={lang}"):
        meta[8 + zlib.crc32(name.encode("utf-8", "surrogatepass")) % NAMES] += 0.5
    return content.astype(np.float32), meta.astype(np.float32)


class Logistic:
    """Logistic regression with balanced classes, fitted by gradient steps with momentum."""

    def __init__(self, size: int, scale: float):
        self.weights, self.bias, self.scale, self.slope, self.shift = np.zeros(size, np.float32), 0.0, scale, 1.0, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-4, pull=None) -> "Logistic":
        """Learn from labelled rows, and from other documents by ``pull``: their summed gradient here and its slope.

        With ``pull`` the weights move on from where that gradient was taken, else they start anew.
        """
        self.slope, self.shift = 1.0, 0.0
        if pull is None:
            self.weights, self.bias = np.zeros_like(self.weights), 0.0
        start, start_bias = self.weights, self.bias
        gradient, gradient_bias, curve = pull or (0.0, 0.0, 0.0)
        balance = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1)).astype(np.float32)
        speed, speed_bias = np.zeros_like(self.weights), 0.0
        for _ in range(steps):
            error = balance * (self.probability(x) - y).astype(np.float32)
            speed = 0.9 * speed - self.scale * (error @ x + decay * self.weights + gradient + curve * (self.weights - start))
            speed_bias = 0.9 * speed_bias - self.scale * (float(error.sum()) + gradient_bias + curve * (self.bias - start_bias))
            self.weights, self.bias = (self.weights + speed).astype(np.float32), self.bias + speed_bias
        return self

    def calibrate(self, x: np.ndarray, y: np.ndarray, steps: int = 500) -> None:
        """Fit slope and shift of the score to labels that were not learnt from."""
        score = x @ self.weights + self.bias
        size = max(float(np.abs(score).mean()), 1e-6)
        score, slope, shift = score / size, 1.0, 0.0
        for _ in range(steps):
            error = 1 / (1 + np.exp(-np.clip(slope * score + shift, -15, 15))) - y
            slope, shift = slope - float((error * score).mean()) - 1e-3 * slope, shift - float(error.mean())
        self.slope, self.shift = max(slope, 0.0) / size, shift

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (x @ self.weights + self.bias) + self.shift, -15, 15)))


def _summed(docs: DataFrame, count, size: int) -> np.ndarray:
    """Sum over all documents of the ``size`` numbers to which ``count(text, meta, total)`` adds those of some."""
    def local(batches):
        import pyarrow as pa
        total = np.zeros(size)
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("text", "source", "lang"))))
            if rows:
                count(*(np.array(x) for x in zip(*(views(*row) for row in rows))), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["i", "n"])

    rows = docs.select("text", "source", "lang").mapInArrow(local, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(size)
    for r in rows:  # one row for each number
        total[r.i] = r.n
    return total


def confidence_levels(docs: DataFrame, models) -> np.ndarray:
    """How many documents each model gives a probability in each of LEVELS equal steps."""
    def count(text, meta, total):
        for i, (model, x) in enumerate(zip(models, (text, meta))):
            level = np.minimum((model.probability(x) * LEVELS).astype(np.int64), LEVELS - 1)
            total += np.bincount(i * LEVELS + level, minlength=2 * LEVELS)
    return _summed(docs, count, 2 * LEVELS).reshape(2, LEVELS)


def surest(levels: np.ndarray, share: float, good: float) -> tuple[float, float]:
    """Probabilities up to which and from which a model is among its ``share`` of surest ones, in the known proportion."""
    n = share * levels.sum()
    low = 1 + int(np.searchsorted(np.cumsum(levels), n * (1 - good)))
    high = 1 + int(np.searchsorted(np.cumsum(levels[::-1]), n * good))
    return min(low / LEVELS, 0.2), max(1 - high / LEVELS, 0.8)


def lessons(docs: DataFrame, teachers, limits, models) -> list:
    """For each model, the balanced gradient over the documents that the other view's teacher is sure about."""
    sizes = [len(m.weights) + 3 for m in models]  # weights, bias, squared length, documents

    def count(text, meta, total):
        views_of, at = (text, meta), 0
        for i, model in enumerate(models):
            said, x = teachers[1 - i].probability(views_of[1 - i]), views_of[i]
            for label, sure in ((0, said < limits[1 - i][0]), (1, said >= limits[1 - i][1])):
                rows = x[sure]
                error = model.probability(rows) - label
                total[at:at + sizes[i]] += np.concatenate([error @ rows, [error.sum(), 1.0 * (rows * rows).sum() + len(rows), len(rows)]])
                at += sizes[i]

    total, at, found = _summed(docs, count, 2 * sum(sizes)), 0, []
    for size in sizes:
        classes = [total[at + k * size:at + (k + 1) * size] for k in (0, 1)]
        mean = sum(0.5 * c / max(c[-1], 1) for c in classes)
        # A logistic loss curves by a quarter of the squared length at most, so no step goes too far.
        found.append((mean[:-3].astype(np.float32), float(mean[-3]), 0.25 * float(mean[-2])))
        at += 2 * size
    return found


def fit_quality(docs: DataFrame, labels: DataFrame, fit_labelled: int = 4000, label_col: str = "quality",
                rounds: int = 2, steps: int = 2, share: float = 0.2):
    """Co-train on at most ``fit_labelled`` labelled documents, chosen by a hash of doc_id, and on all others.

    Documents whose labels contradict each other, or are null, count as unlabelled.  Every fifth
    labelled row is kept for calibration.  In each of the ``rounds`` either view passes on the
    ``share`` of all documents it is surest about, in the proportion of the known classes, and the
    other learns from them in ``steps`` gradient steps.  Returns the two classifiers, or None
    without both classes.
    """
    small_batches(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.min(label_col).alias("low"), F.max(label_col).alias("high")).where(
        "low = high").select("doc_id", F.col("low").cast("int").alias("label"))
    ids = docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_labelled)
    sample = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")  # a bounded sample

    def read(batches):
        import pandas as pd
        for batch in batches:
            found = [views(*row) for row in zip(batch["text"], batch["source"], batch["lang"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "text": [t.astype(np.float16).tobytes() for t, _ in found], "meta": [m.tobytes() for _, m in found]})

    rows = sample.mapInPandas(read, "doc_id bigint, label int, text binary, meta binary").toPandas().sort_values(
        ["doc_id", "text", "meta"], ignore_index=True)
    y = rows["label"].to_numpy(np.int64)
    if not ((y == 0).any() and (y == 1).any()):
        return None
    data = (np.frombuffer(b"".join(rows["text"]), np.float16).reshape(len(rows), -1).astype(np.float32),
            np.frombuffer(b"".join(rows["meta"]), np.float32).reshape(len(rows), -1))
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[~held])) < 2:
        held[:] = False
    models = [Logistic(x.shape[1], scale).fit(x[~held], y[~held]) for x, scale in zip(data, (4.0, 1.0))]
    for _ in range(rounds):
        teachers = copy.deepcopy(models)
        limits = [surest(levels, share, y[~held].mean()) for levels in confidence_levels(docs, teachers)]
        for _ in range(steps):
            for model, x, pull in zip(models, data, lessons(docs, teachers, limits, models)):
                model.fit(x[~held], y[~held], pull=pull)
    for model, x in zip(models, data):
        if held.any():
            model.calibrate(x[held], y[held])
    return models


def score_quality(docs: DataFrame, models) -> DataFrame:
    """(doc_id, text_score, meta_score, quality_score, keep) for every row; scores from 0 to 1.

    The combined score averages both views' log odds, the text view counting double.  A null
    text is scored as empty; equal rows score equally.  Without models every score is 0.5.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("text double, meta double")
    def score(text, source, lang):
        import pandas as pd
        if models is None:
            return pd.DataFrame({"text": np.full(len(text), 0.5), "meta": 0.5})
        out = []
        for start in range(0, len(text), 512):
            part = slice(start, start + 512)
            found = [views(*row) for row in zip(text[part], source[part], lang[part])]
            out.append([model.probability(np.array(x)) for model, x in zip(models, zip(*found))])
        return pd.DataFrame({name: np.concatenate([o[i] for o in out]) if out else [] for i, name in enumerate(("text", "meta"))})

    def odds(p):
        return F.log(p / (1 - p))

    scored = docs.select("doc_id", score("text", "source", "lang").alias("s")).select(
        "doc_id", F.col("s.text").alias("text_score"), F.col("s.meta").alias("meta_score"))
    joint = 1 / (1 + F.exp(-(2 * odds(F.col("text_score")) + odds(F.col("meta_score"))) / 3))
    return scored.withColumn("quality_score", joint).withColumn("keep", F.col("quality_score") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
