"""Language identification by the nearest centroid of character n-gram profiles.

A text becomes a vector of hashed two- and three-letter counts, damped, weighted by inverse
document frequency and scaled to length 1.  Each language is described by several centroids
(found by clustering its texts), so that registers and topics of one language need not share
a profile.  A text gets the language of the centroid with the largest cosine; one that is far
from every centroid, compared with training texts of similar length, is rejected.
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches

DIMENSIONS = 8192
#: Characters profiled at a time, so that a very long text needs little memory.
SEGMENT = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams over the whole text; None where it has no letter."""
    total = None
    for start in range(0, len(text or ""), SEGMENT):
        part = text[max(0, start - 2):start + SEGMENT].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, np.uint32(32))
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one blank after each word
        codes = codes[keep]
        codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        counts = np.bincount((two ^ (two >> 15)) % DIMENSIONS, minlength=DIMENSIONS)
        counts += np.bincount((three ^ (three >> 15)) % DIMENSIONS, minlength=DIMENSIONS)
        total = counts if total is None else total + counts
    return total


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.sqrt(counts, dtype=np.float32) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def _length_class(counts: np.ndarray) -> int:
    return min(15, int(np.log2(counts.sum() + 1)))


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs; summed on the map side, then by Spark."""
    def count(batches):
        found, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    found += counts > 0
                    n += 1
        import pyarrow as pa
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, DIMENSIONS), pa.int32()), pa.array(np.append(n, found), pa.int64())], ["gram", "n"])

    rows = texts.mapInArrow(count, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    found = {r.gram: r.n for r in rows}  # one row for each dimension
    return np.array([found.get(i, 0) for i in range(DIMENSIONS)], np.float64), found.get(-1, 0)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from mutually distant vectors."""
    centroids = [vectors.mean(axis=0)]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[np.argmin(np.max(vectors @ np.array(centroids).T, axis=1))])
    centroids = np.array(centroids)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == i].mean(axis=0) for i in range(len(centroids)) if (nearest == i).any()])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


class LanguageModel:
    """Languages with their centroids, and the least cosine accepted per class of length."""

    def __init__(self, idf, languages, centroids, least):
        self.idf, self.languages, self.centroids, self.least = idf, languages, centroids, least

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, accepted)."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ _vector(counts, self.idf)
        best = int(np.argmax(cosines))
        score = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], score, score >= self.least[_length_class(counts)]


def fit_languages(docs: DataFrame, clusters: int = 4, fit_docs: int = 1000, tolerance: float = 0.6,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from labelled documents.

    Document frequencies cover every labelled text; centroids are clustered from at most
    ``fit_docs`` texts of each language, chosen by a hash of the id.  A text is later
    rejected if its cosine is below ``tolerance`` times the lowest one that 99 in 100
    training texts of like length reach.  Rows without a label are ignored.
    """
    small_batches(docs.sparkSession)
    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found, n = _document_frequencies(labelled.select("text"))
    idf = (np.log((n + 1) / (found + 1)) + 1).astype(np.float32)

    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select("id", "lang").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= fit_docs).drop("place"))
    # At most fit_docs ids for each language.
    sample = labelled.join(F.broadcast(chosen), ["id", "lang"], "left_semi")

    def vectors(batches):
        import pandas as pd
        for batch in batches:
            counts = [ngram_counts(text) for text in batch["text"]]
            kept = [i for i, c in enumerate(counts) if c is not None]
            yield pd.DataFrame({"lang": batch["lang"].iloc[kept].values,
                                "length": [_length_class(counts[i]) for i in kept],
                                "vector": [_vector(counts[i], idf).tobytes() for i in kept]})

    def cluster(rows):
        import pandas as pd
        matrix = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), DIMENSIONS)
        centroids = _cluster(matrix, clusters).astype(np.float32)
        cosines = np.max(matrix @ centroids.T, axis=1)
        near = [float(np.quantile(cosines[own], 0.01)) if (own := rows["length"].values == i).sum() else None
                for i in range(16)]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroids": [centroids.tobytes()], "near": [near]})

    fitted = (sample.select("lang", "text").mapInPandas(vectors, "lang string, length int, vector binary")
              .groupBy("lang").applyInPandas(cluster, "lang string, centroids binary, near array<double>").collect())
    languages, centroids, near = [], [], []
    for row in sorted(fitted, key=lambda r: r.lang):  # a few centroids for each language
        own = np.frombuffer(row.centroids, np.float32).reshape(-1, DIMENSIONS)
        languages += [row.lang] * len(own)
        centroids.append(own)
        near.append(row.near)
    reached = [min([r[i] for r in near if r[i] is not None], default=None) for i in range(16)]
    unseen = min([x for x in reached if x is not None], default=0.0) / 2  # lengths without training texts
    least = [tolerance * (unseen if x is None else x) for x in reached]
    return LanguageModel(idf, languages, np.concatenate(centroids) if centroids else None, least)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       prefix: str = "lang_") -> DataFrame:
    """Add (prefix)pred, (prefix)score and (prefix)accepted to every row.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted.  Equal
    texts get equal answers; existing columns of these names are replaced.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("pred string, score double, accepted boolean")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([model.predict(t) for t in texts], columns=["pred", "score", "accepted"])

    names = [f"{prefix}{part}" for part in ("pred", "score", "accepted")]
    kept = [c for c in docs.columns if c not in names]
    found = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), predict(F.col(text_col)).alias("found"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept],
                        *[F.col("found").getField(part).alias(name) for part, name in
                          zip(("pred", "score", "accepted"), names)])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(fold != 1)))
    return found.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), "lang_accepted")
