"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

Every dimension is a query term whose posting list holds the vectors' values, and a term's
bound is the most it can add to a score in the shard.  A first guess of the k-th best score
splits the terms: those with small bounds, which together stay below that score, are
non-essential.  Essential postings are traversed for all candidates; the others are probed
only for candidates that could still enter the top k.  Shards are searched independently
and their results merged.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Candidates in a shard and queries in a block: the rows that meet in one task.
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
#: Terms probed between two cuts.
PROBE = 8
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantized(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) with components floor(scale * x).

    Left out are rows without an id and vectors that are null or hold a null or non-finite
    component.  Where an id repeats, the smallest of its vectors stands for it.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    return rows.select(F.col(id_col).alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
                       ).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as columns; missing components at the end count as 0."""
    matrix = np.zeros((width, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        matrix[:len(vector), i] = vector
    return matrix


def search_shard(ids: np.ndarray, postings: np.ndarray, query: np.ndarray, own_id: int, k: int):
    """(places, scores) of the ``k`` best columns of ``postings``; ``ids`` must ascend, ties go to the first."""
    low, high = postings.min(axis=1), postings.max(axis=1)
    terms = np.argsort(-np.abs(query) * (high - low), kind="stable")
    bounds = np.maximum(query * low, query * high)[terms]
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # the most that terms from i on can add

    def best(places, scores):
        return places[np.lexsort((places, -scores))[:k]]

    places = np.flatnonzero(ids != own_id)
    first = terms[:PROBE]
    guess = best(places, (query[first] @ postings[first])[places])
    floor = (query @ postings[:, guess]).min() if len(guess) == k else None
    essential = len(terms) if floor is None else max(PROBE, int(np.argmax(rest < floor)) if (rest < floor).any() else len(terms))
    scores = (query[terms[:essential]] @ postings[terms[:essential]])[places]
    for at in range(essential, len(terms), PROBE):
        competitive = scores + rest[at] >= floor
        places, scores = places[competitive], scores[competitive]
        now = terms[at:at + PROBE]
        scores = scores + query[now] @ postings[np.ix_(now, places)]
    top = np.lexsort((places, -scores))[:k]
    return places[top], scores[top]


def _search(k: int):
    def search(candidates, queries):
        import pandas as pd
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values("vec_id")
        ids = candidates["vec_id"].to_numpy()
        width = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
        postings, wanted = _matrix(candidates["vector"], width), _matrix(queries["vector"], width).T
        # Floating point is faster and exact while every sum stays below 2 ** 53.
        if width * float(np.abs(postings).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2.0 ** 52:
            postings, wanted = postings.astype(np.float64), wanted.astype(np.float64)
        found = []
        for own_id, query in zip(queries["vec_id"], wanted):
            places, scores = search_shard(ids, postings, query, own_id, k)
            found.append(pd.DataFrame({"query_id": own_id, "vec_id": ids[places], "score": scores.astype(np.int64)}))
        return pd.concat(found)
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of every query with the other vectors.

    Both inputs are (vec_id, vector) with unique ids and integer components.  Returns
    (query_id, rank, vec_id, score); equal scores rank by smaller vec_id, a query never finds
    its own id, and it gets fewer rows where there are fewer vectors.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows, own, n_own, other, n_other):
        """Rows of one shard (or block), repeated for every block (or shard) that they meet."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(_search(k), RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all the others."""
    vectors = quantized(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 64)
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)
