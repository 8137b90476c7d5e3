"""Exact Jaccard join of documents on word shingles.

Documents with equal shingle sets form a class, which takes part once.  Two sets of at least
the wanted similarity share a shingle among the first few of either in any common order; rare
shingles come first, so passages that many documents share select no candidates.  Classes
meeting at a shingle form a tile.  In a tile only classes of fitting size are compared, first by
hashed bitmap signatures, whose differing bits bound the overlap from above, then by
intersecting the sorted shingle arrays.

A tile is searched in steps, each of which skips what is linked already.  Large tiles first
compare every member with one of them, which links groups of near copies at a cost in proportion
to their number.  Then each tile proposes just enough pairs to connect all members that may be
similar.  Where the exact check refuses one of these, all pairs left in that tile are checked, so
no link between components is missed.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.components import connected_components
from statstar.llm.shingles import most_overlap, set_digest, signature, similar, word_shingles
from statstar.llm.storage import WorkTables, broadcast_if_small, read_documents, release_memory, small_batches, stored

#: Shingles ordered last for being frequent.  It steers cost only: any choice gives the same links.
FREQUENT_SHINGLES = 200_000
#: Members of a tile that meet in one task; larger tiles are split into pairs of blocks.
TILE_ROWS = 2048


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """Shingles that stand in many documents, counted over all of them."""
    def count(batches):
        import pyarrow as pa
        for batch in batches:
            sets = {set_digest(s): s for t in batch.column("text") if len(s := word_shingles(t.as_py(), words))}
            if sets:
                shingles, n = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                many = n >= max(4, len(sets) // 1000)
                yield pa.RecordBatch.from_arrays([pa.array(shingles[many].view(np.int64)), pa.array(n[many], pa.int64())],
                                                 ["shingle", "n"])
        release_memory()

    counted = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.col("n").desc(), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n_shingles, digest, keys, bits); keys and bits only once for equal sets of a batch."""
    frequent = _frequent(docs.select("text"), words)

    def profile(batches):
        import pyarrow as pa
        for batch in batches:
            n, digests, keys, bits, seen = [], [], [], [], set()
            for text in batch.column("text"):
                shingles = word_shingles(text.as_py(), words)
                n.append(len(shingles))
                digests.append(digest := set_digest(shingles))
                if digest in seen or not len(shingles):
                    keys.append(None)
                    bits.append(None)
                    continue
                seen.add(digest)
                common = np.isin(shingles, frequent, assume_unique=True)
                first = len(shingles) - -(-percent * len(shingles) // 100) + 1
                keys.append(np.concatenate([shingles[~common], shingles[common]])[:first].view(np.int64))
                bits.append(signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["id", "n_shingles", "digest", "keys", "bits"])
        release_memory()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(profile, f"id {id_type}, n_shingles bigint, digest binary, keys array<bigint>, bits binary")


def _shared_keys(postings: DataFrame) -> DataFrame:
    """The rows (key, number) whose key stands in several rows, and at most two others for each partition.

    Rows are sorted in ranges of key and number, so a frequent key is spread over partitions.
    """
    def keep(batches):
        import pyarrow as pa

        def rows(keys, numbers):
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(numbers, pa.int64())], ["key", "number"])

        keys, numbers, kept = np.empty(0, np.int64), np.empty(0, np.int64), True  # the last row waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            numbers = np.concatenate([numbers, batch.column("number").to_numpy()])
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False) | np.insert(same, 0, kept)
            yield rows(keys[:-1][shared[:-1]], numbers[:-1][shared[:-1]])
            keys, numbers, kept = keys[-1:], numbers[-1:], shared[-1]
        yield rows(keys, numbers)

    return postings.repartitionByRange("key", "number").sortWithinPartitions("key", "number").mapInArrow(
        keep, "key bigint, number bigint")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of class numbers whose sets are similar enough."""
    def side(name):
        return classes.select(F.col("number").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n_shingles", "bits", "id", "digest")])

    @F.pandas_udf("boolean")
    def possible(n_a, bits_a, n_b, bits_b):
        import pandas as pd
        return pd.Series([similar(min(x, y), x, y, percent) and similar(most_overlap(x, p, y, q), x, y, percent)
                          for x, p, y, q in zip(n_a, bits_a, n_b, bits_b)], dtype=bool)

    def shingle(batches):
        import pyarrow as pa
        for batch in batches:
            sets = [word_shingles(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array([set_digest(s) for s in sets], pa.binary()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["digest", "shingles"])
        release_memory()

    @F.pandas_udf("boolean")
    def exact(left, right):
        import pandas as pd
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            out.append(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
        return pd.Series(out, dtype=bool)

    with WorkTables() as work:
        near = work.stored(pairs.join(side("a"), "a").join(side("b"), "b").where(
            possible("n_shingles_a", "bits_a", "n_shingles_b", "bits_b")).select("a", "b", "id_a", "id_b", "digest_a", "digest_b"), "candidates")
        wanted = work.stored(near.select(F.col("id_a").alias("wanted")).union(near.select("id_b")).distinct(), "wanted")
        sets = docs.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select(
            "text").mapInArrow(shingle, "digest binary, shingles binary")
        sets = work.stored(sets.groupBy("digest").agg(F.first("shingles").alias("shingles")), "shingle-sets")
        both = near.join(sets.toDF("digest_a", "shingles_a"), "digest_a").join(sets.toDF("digest_b", "shingles_b"), "digest_b")
        return stored(both.where(exact("shingles_a", "shingles_b")).select("a", "b"), "links")


def _tile_pairs(rows: list, across: bool, percent: int, every: bool):
    """Pairs in different components that sizes and signatures allow.

    ``rows`` hold (n_shingles, bits, number, component, block); ``across`` compares only members
    of different blocks.  Unless ``every`` pair is wanted, components count as joined once a pair
    of them is found, the likeliest pairs first.
    """
    rows.sort(key=lambda row: row[0])
    joined = {}

    def root(x):
        while x in joined:
            x = joined[x]
        return x

    for least in [percent] if every else [min(percent + 3, 100), percent]:
        for i, (n_a, bits_a, a, component_a, block_a) in enumerate(rows):
            component_a = root(component_a)
            for n_b, bits_b, b, component_b, block_b in rows[i + 1:]:
                if percent * n_b > 100 * n_a:  # the sizes alone are too different from here on
                    break
                if component_a != component_b and not (across and block_a == block_b) and component_a != (
                        other := root(component_b)) and similar(most_overlap(n_a, bits_a, n_b, bits_b), n_a, n_b, least):
                    yield min(a, b), max(a, b)
                    if not every:
                        joined[other] = component_a


def _compare_tiles(percent: int, every: bool):
    """Read rows sorted by tile and compare each tile's members; only one tile is held at a time."""
    def compare(batches):
        import pandas as pd
        tile, rows = None, []

        def found():
            return [(tile[0], a, b) for a, b in _tile_pairs(rows, tile[1] != tile[2], percent, every)] if rows else []

        for batch in batches:
            pairs = []
            for key, x, y, *row in batch[["key", "x", "y", "n_shingles", "bits", "number", "component", "block"]].itertuples(
                    index=False, name=None):
                if (key, x, y) != tile:
                    pairs += found()
                    tile, rows = (key, x, y), []
                rows.append(row)
            yield pd.DataFrame(pairs, columns=["key", "a", "b"])
        yield pd.DataFrame(found(), columns=["key", "a", "b"])
        rows.clear()
        release_memory()
    return compare


def _search_tiles(members: DataFrame, tiles: DataFrame, classes: DataFrame, components: DataFrame, percent: int,
                  every: bool) -> DataFrame:
    """(key, a, b): pairs of each tile that may be similar and are in different components.

    A tile that is too large for one task is split into blocks.  Members of its largest component
    needn't meet each other: each goes to one block, and the others to all of them.  Where these
    others are too many as well, every two blocks meet.
    """
    labelled = members.join(broadcast_if_small(tiles.select("key", "n")), "key").join(
        broadcast_if_small(components), F.col("number") == F.col("node"), "left").select(
        "key", "n", "number", F.coalesce("component", "number").alias("component"))
    sizes = labelled.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), (F.sum("count") - F.max("count")).alias("others"))
    blocks = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    every_block = F.sequence(F.lit(0), blocks - 1)
    meets = (F.when(F.col("others") > TILE_ROWS, F.transform(every_block, lambda i: F.struct(
                F.least("block", i).alias("x"), F.greatest("block", i).alias("y"))))
             .when(F.col("component") == F.col("largest"), F.array(F.struct(F.col("block").alias("x"), F.col("block").alias("y"))))
             .otherwise(F.transform(every_block, lambda i: F.struct(i.alias("x"), i.alias("y")))))
    dealt = labelled.join(sizes.where("others > 0"), "key").withColumn(
        "block", F.pmod(F.xxhash64("number"), blocks).cast("int")).withColumn("meets", F.explode(meets))
    rows = dealt.select("key", "number", "component", "block", "meets.x", "meets.y").join(
        classes.select("number", "n_shingles", "bits"), "number")
    return rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y").mapInPandas(
        _compare_tiles(percent, every), "key bigint, a bigint, b bigint")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Find all groups of documents linked by shingle sets of at least ``percent`` / 100 similarity.

    Returns four tables: (id, n_shingles, digest) for every row of ``docs``; the classes of equal
    sets (number, digest, id, copies), with the smallest id; the links (a, b) between class
    numbers, enough to connect each group; and (node, component) for the linked numbers.
    A null text or one without words has no shingle, no class and no link.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with WorkTables() as work:
        profiles = work.stored(_profiles(docs, words, percent), "profiles")
        classes = work.stored(profiles.where("n_shingles > 0").groupBy("digest").agg(
            F.first("n_shingles").alias("n_shingles"), F.first("keys", True).alias("keys"), F.first("bits", True).alias("bits"),
            F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("number", F.monotonically_increasing_id()), "classes")

        members = work.stored(_shared_keys(classes.select(F.explode("keys").alias("key"), "number")), "members")
        # Keys with the same members are one tile.
        mark = F.xxhash64("number")
        tiles = members.groupBy("key").agg(F.count("*").alias("n"), F.min("number").alias("first"), F.bit_xor(mark).alias("mark"),
                                           F.bit_xor(F.xxhash64(mark, "number")).alias("mark2")).where("n > 1")
        tiles = work.stored(tiles.groupBy("n", "first", "mark", "mark2").agg(F.min("key").alias("key")), "tiles")

        large = tiles.where(F.col("n") > TILE_ROWS).select("key", "first")
        stars = members.join(broadcast_if_small(large), "key").where("number != first").select(
            F.col("first").alias("a"), F.col("number").alias("b")).distinct()
        links = _linked(stars, classes, docs, words, percent)
        components = work.stored(connected_components(links), "components")

        proposed = work.stored(_search_tiles(members, tiles, classes, components, percent, False), "proposed")
        confirmed = _linked(proposed.select("a", "b").distinct(), classes, docs, words, percent)
        links = links.union(confirmed)
        refused = proposed.join(broadcast_if_small(confirmed), ["a", "b"], "left_anti").select("key").distinct()
        open_tiles = work.stored(tiles.join(refused, "key", "left_semi"), "open-tiles")
        components = work.stored(connected_components(links), "components")
        rest = _search_tiles(members, open_tiles, classes, components, percent, True).select("a", "b").distinct()
        links = links.union(_linked(rest, classes, docs, words, percent))
        return (stored(profiles.select("id", "n_shingles", "digest"), "profiles"),
                stored(classes.select("number", "digest", "id", "copies"), "classes"), links,
                stored(connected_components(links), "components"))


def duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row: the smallest id reachable by links.

    A document without links is its own group.  Repeated rows stay repeated; an empty table
    gives an empty result.
    """
    profiles, classes, _, components = similar_documents(docs, words, percent, id_col, text_col)
    named = classes.join(broadcast_if_small(components), F.col("number") == F.col("node"), "left")
    groups = named.where("component is not null").groupBy("component").agg(F.min("id").alias("group_id"))
    # Only documents with a link or a copy need a look-up.
    shared = stored(named.where("component is not null or copies > 1").join(broadcast_if_small(groups), "component", "left").select(
        "digest", F.coalesce("group_id", F.col("id")).alias("component_id")), "groups")
    return profiles.join(broadcast_if_small(shared), "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity of at least 0.85."""
    return duplicate_groups(read_documents(spark, data_dir), words=4, percent=85)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each duplicate group: the one with the smallest id.

    Rows that repeat an id and text count as one; different texts under one id, or without one,
    are different documents.  A row without an id stays only where none of its group has one.
    Documents without words all stay.
    """
    document = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    groups = stored(duplicate_groups(docs.select(document.alias("document"), F.col(text_col).alias("text")), words, percent,
                                     "document", "text"), "duplicate-groups")
    surplus = groups.where("component_id != document").select(F.col("document").alias("surplus")).distinct()
    surplus = broadcast_if_small(surplus)
    left = docs.join(surplus, document == surplus["surplus"], "left_anti")
    repeated = groups.where("n_shingles > 0").groupBy(F.col("document").alias("repeated")).count().where("count > 1").select("repeated")
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    again = document == repeated["repeated"]
    return left.join(repeated, again, "left_anti").unionByName(
        left.join(repeated, again, "left_semi").dropDuplicates([id_col, text_col]))
