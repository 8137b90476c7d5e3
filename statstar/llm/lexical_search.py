"""Exact ranked retrieval of documents for a set of short texts, grouped by matched terms.

One pass over the documents keeps, for every document, how often it holds each term that some
item asks for, and yields the corpus statistics.  The search then runs where these rows lie:
a task holds a shard of documents as one bitmap a term.  Turning an item's bitmaps on their
side gives every document the mask of terms that it matches.  Documents with equal masks share
a highest possible score, so masks are scored from the most promising one down, until no
remaining mask can reach the item's worst kept document.  Only each task's best rows are merged.
"""

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.llm.storage import read_documents, small_batches, stored

#: ASCII letters and digits and all other characters make up terms; A-Z count as a-z.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes split into terms together, so that a very long text needs little memory.
SEGMENT = 4_000_000
#: Documents in a shard, items whose bitmaps are held together, and characters of items in a pass.
SHARD_DOCUMENTS = 16_384
GROUP_ITEMS = 256
PASS_CHARACTERS = 4_000_000


def term_lists(text: bytes | None):
    """The terms of the whole text with their repeats, as lists of bounded length."""
    data = (text or b"").translate(_LETTERS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SEGMENT)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(vocabulary: dict[bytes, int]):
    """Documents to (doc_id, length, terms, counts), with the terms of ``vocabulary`` only."""
    def count(batches):
        import pyarrow as pa
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                found, length = Counter(), 0
                for part in term_lists(text.as_py()):
                    length += len(part)
                    found.update(map(vocabulary.get, part))
                del found[None]
                lengths.append(length)
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "length", "terms", "counts"])
    return count


class Shard:
    """Postings of some documents: per document for exact scores, per term as bitmaps."""

    def __init__(self, ids, norms, ends, terms, counts, vocabulary_size: int):
        self.ids, self.ends, self.terms = ids, ends, terms
        self.starts = np.concatenate([[0], ends[:-1]])
        self.places = np.repeat(np.arange(len(ids)), ends - self.starts)
        self.impacts = (1_000_000_000 * counts) // (1000 * counts + 12 * norms[self.places])
        self.most = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self.most, terms, self.impacts)
        self.weights = np.zeros(vocabulary_size, np.int64)

    def bitmaps(self, wanted: np.ndarray) -> np.ndarray:
        """A row for each of the ascending terms ``wanted``, a bit for each document."""
        row = np.searchsorted(wanted, self.terms)
        row[row == len(wanted)] = 0
        held = wanted[row] == self.terms
        width = -(-len(self.ids) // 8)
        bits = np.zeros(len(wanted) * width, np.uint8)
        places = self.places[held]
        np.bitwise_or.at(bits, row[held] * width + places // 8, (128 >> (places % 8)).astype(np.uint8))
        return bits.reshape(len(wanted), width)

    def scores(self, places: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents that hold at least one term."""
        sizes = self.ends[places] - self.starts[places]
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        at = np.arange(sizes.sum()) + np.repeat(self.starts[places] - first, sizes)
        self.weights[terms] = weights
        found = np.add.reduceat(self.weights[self.terms[at]] * self.impacts[at], first)
        self.weights[terms] = 0
        return found

    def search(self, bitmaps: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, best):
        """Merge this shard's documents into ``best``, the (scores, ids) of an item's ``k`` best so far."""
        n = len(self.ids)
        present = np.unpackbits(bitmaps, axis=1, count=n)
        masks = np.zeros((-(-len(terms) // 64) * 8, n), np.uint8)
        masks[:-(-len(terms) // 8)] = np.packbits(present, axis=0)
        masks = np.ascontiguousarray(masks.T).view(np.uint64)
        order = np.lexsort(masks.T)
        masks = masks[order]
        begins = np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(axis=1)]))
        ends = np.append(begins[1:], n)
        reach = (weights * self.most[terms]) @ present[:, order[begins]].astype(np.int64)
        ranked = np.argsort(-reach, kind="stable")
        ranked = ranked[reach[ranked] > 0]
        scores, ids = best
        at, size = 0, 16
        while at < len(ranked):
            if len(scores) == k and reach[ranked[at]] < scores[-1]:
                break
            now = ranked[at:at + size]
            places = np.concatenate([order[a:b] for a, b in zip(begins[now], ends[now])])
            scores = np.concatenate([scores, self.scores(places, terms, weights)])
            ids = np.concatenate([ids, self.ids[places]])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
            at, size = at + size, size * 2
        return scores[scores > 0], ids[scores > 0]


def _search(items: list[tuple[np.ndarray, np.ndarray]], documents: int, total_length: int, vocabulary_size: int, k: int):
    """Rows of term counts to (item, doc_id, score), at most ``k`` for each item and task."""
    def search(batches):
        import pyarrow as pa
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)

        def finish(rows):
            table = pa.Table.from_batches(rows).combine_chunks()
            terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            norms = 75 + (25 * table.column("length").to_numpy() * documents) // total_length
            shard = Shard(table.column("doc_id").to_numpy(), norms, ends, terms.flatten().to_numpy(),
                          counts.flatten().to_numpy(), vocabulary_size)
            for start in range(0, len(items), GROUP_ITEMS):
                group = items[start:start + GROUP_ITEMS]
                wanted = np.unique(np.concatenate([terms for terms, _ in group]))
                bitmaps = shard.bitmaps(wanted)
                for i, (terms, weights) in enumerate(group, start):
                    best[i] = shard.search(bitmaps[np.searchsorted(wanted, terms)], terms, weights, k, best[i])

        rows = []
        for batch in batches:
            rows.append(batch)
            if sum(map(len, rows)) >= SHARD_DOCUMENTS:
                finish(rows)
                rows = []
        if rows:
            finish(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(s) for s, _ in best]), pa.int64()),
             pa.array(np.concatenate([i for _, i in best]), pa.int64()),
             pa.array(np.concatenate([s for s, _ in best]), pa.int64())], ["item", "doc_id", "score"])
    return search


def _search_items(docs: DataFrame, items: list[tuple[object, Counter]], item_type, k: int) -> DataFrame:
    """Rank documents for one pass of items, given with their terms."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    rows = stored(docs.mapInArrow(_count_terms(vocabulary), "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"),
                  "term-counts")
    documents, total_length = rows.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of this pass
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    asked = []
    for _, found in items:
        terms = np.array(sorted(vocabulary[t] for t in found), np.int64)
        repeats = {vocabulary[t]: n for t, n in found.items()}
        asked.append((terms, weights[terms] * np.array([repeats[t] for t in terms.tolist()], np.int64)))
    found = rows.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _search(asked, documents, total_length, len(vocabulary), k), "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], f"item bigint, item_id {item_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # one pass of items


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (item_id, rank, doc_id, score) for every item.

    ``docs`` needs doc_id and text, ``items`` needs item_id and text; other columns are ignored.
    A document scores for each of the item's terms, repeats included, by the term's rarity and
    its frequency in the document, damped by the document's length.  Scores are whole numbers;
    equal ones rank by smaller doc_id, and documents that score 0 are left out.

    A null text has no terms.  Documents without an id count in the statistics but have no
    name to be returned by; rows that share an id are documents of their own.  Rows with the
    same item_id, null included, form one item with the terms of its different texts.
    Items are read in passes of a bounded number of characters, normally one.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS))
    found = None
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        terms = [(r.item_id, Counter(t for part in term_lists(r.text.encode("utf-8", "surrogatepass")) for t in part)) for r in own]
        terms = [(item, found) for item, found in terms if found]
        if terms:
            part = _search_items(docs, terms, item_type, k)
            found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, which shows where its text has leaked into the corpus."""
    return rank_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
