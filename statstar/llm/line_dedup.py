"""Removing lines that occur elsewhere in the corpus, exactly or nearly.

Each line gets a MinHash signature of its character shingles.  Lines that agree in a band of the
signature meet, with a short sketch of the rest of it; most lines resemble none of those they meet
and need no further look.  Of the others, those whose whole signatures are alike are compared by
their exact Jaccard similarity.  Connected lines form a component, of which the first occurrence by
document id and line number stays.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.components import connected_components
from statstar.llm.storage import WorkTables, broadcast_if_small, read_documents, release_memory, small_batches, stored

SHINGLE = 5
BINS = 32
#: Signature values in a band: 8 bands find a pair of similarity 0.85 in 99.7 of 100 cases.
BAND = 4
#: Candidates go on if their signatures agree in so many bins fewer than expected at the limit.
SLACK_BINS = 12
#: Lines of a bucket that meet in one task; larger buckets are split into pairs of blocks.
TILE_LINES = 512
#: The values of a band are dealt to so many slices; the lines of a slice meet in one task.
SLICES = 256
_EMPTY = np.uint32(0xFFFFFFFF)


def normal_line(line: str) -> str:
    """Lines are compared without case and with single blanks."""
    return " ".join(line.lower().split())


def line_signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bands (lines x BINS / BAND) and signatures of one byte a bin (lines x BINS).

    All lines must have at least SHINGLE characters.

    One hash of each shingle picks a bin and competes for its minimum; an empty bin
    borrows from the next filled one, marked by the distance.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    n = len(codes) - SHINGLE + 1
    hashes = codes[:n].copy()
    for i in range(1, SHINGLE):
        hashes *= np.uint32(0x9E3779B1)
        hashes += codes[i:i + n]
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= np.uint32(factor)
    hashes ^= hashes >> np.uint32(16)
    slots = np.repeat(np.arange(0, len(lines) * BINS, BINS), lengths)[:n]
    slots += hashes & np.uint32(BINS - 1)
    hashes >>= np.uint32(5)
    across = np.cumsum(lengths)[:-1, None] - np.arange(1, SHINGLE)  # these shingles reach into the next line
    hashes[across] = _EMPTY
    least = np.full(len(lines) * BINS, _EMPTY, np.uint32)
    np.minimum.at(least, slots, hashes)
    least = least.reshape(-1, BINS)
    filled = np.where(least == _EMPTY, np.int8(2 * BINS), np.arange(BINS, dtype=np.int8))
    following = np.minimum.accumulate(np.hstack([filled, filled + np.int8(BINS)])[:, ::-1], axis=1)[:, :BINS - 1:-1]
    distance = (following - np.arange(BINS)).astype(np.uint32)
    least = np.take_along_axis(least, following.astype(np.intp) % BINS, axis=1) + distance * np.uint32(0x9E37)
    signatures = least.astype(np.uint8)
    return _bands(signatures), signatures


def _bands(signatures: np.ndarray) -> np.ndarray:
    """The values of each band as one number, after the number of the band."""
    return signatures.view(np.uint32) + (np.arange(BINS // BAND) << 32)


def _all_signatures(lines: dict[int, str], chars: int = 2_000_000):
    """Yield (key, signature) of every line, computed for about ``chars`` characters at a time."""
    chosen, size, left = {}, 0, len(lines)
    for key, line in lines.items():
        chosen[key] = line
        size, left = size + len(line), left - 1
        if size > chars or not left:
            yield from zip(chosen, map(bytes, line_signatures(list(chosen.values()))[1]))
            chosen, size = {}, 0


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, id, digest, line_no, signature) of every line long enough.

    Equal lines of a batch have the signature once.
    """
    def read(batches):
        import pyarrow as pa
        from xxhash import xxh64_intdigest
        for batch in batches:
            rows, places, numbers, new, seen = [], [], [], {}, set()
            for place, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if len(line) >= min_chars and len(line := normal_line(line)) >= min_chars:
                        key = xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
                        if key not in seen:
                            seen.add(key)
                            new[len(rows)] = line
                        rows.append(key)
                        places.append(place)
                        numbers.append(number)
            if not rows:
                continue
            signatures = [None] * len(rows)
            for at, signatures[at] in _all_signatures(new):
                pass
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(rows, np.uint64).view(np.int64)), batch.column("id").take(pa.array(places)),
                 batch.column("digest").take(pa.array(places)), pa.array(numbers, pa.int32()),
                 pa.array(signatures, pa.binary())], ["line", "id", "digest", "line_no", "signature"])
        release_memory()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(read, f"line bigint, id {id_type}, digest bigint, line_no int, signature binary")


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """The two lowest bits of every bin in one number: equal bins have equal bits."""
    pairs = (signatures & np.uint8(3)).reshape(-1, BINS // 4, 4) << np.arange(0, 8, 2, dtype=np.uint8)
    return np.bitwise_or.reduce(pairs, axis=2).view(np.uint64).ravel()


def _deal_bands(batches):
    """Rows (slice, bands, lines, sketches), each with many lines as packed numbers."""
    import pyarrow as pa

    def dealt(lines, signatures):
        lines, first = np.unique(np.concatenate(lines), return_index=True)
        signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, BINS)[first]
        sketches = _sketches(signatures)
        for number, values in enumerate(signatures.view(np.uint32).T):
            slices = (values * np.uint32(0x9E3779B1)) >> np.uint32(24)
            order = np.argsort(slices, kind="stable")
            ends = np.searchsorted(slices[order], np.arange(SLICES + 1))
            filled = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled + number * SLICES, pa.int32()),
                 *[pa.array([x[ends[i]:ends[i + 1]].tobytes() for i in filled], pa.binary())
                   for x in (values[order], lines[order], sketches[order])]], ["slice", "bands", "lines", "sketches"])

    lines, signatures, held = [], [], 0
    for batch in batches:
        lines.append(batch.column("line").to_numpy())
        signatures += batch.column("signature").to_pylist()
        held += batch.num_rows
        if held > 250_000:
            yield from dealt(lines, signatures)
            lines, signatures, held = [], [], 0
    if held:
        yield from dealt(lines, signatures)
    lines.clear()
    signatures.clear()
    release_memory()


def _resembling(bands: np.ndarray, lines: np.ndarray, marks: np.ndarray, alike):
    """The (bands, lines) of distinct lines of which ``alike`` accepts the marks of another one in their band.

    Bands of more than TILE_LINES lines keep them all.
    """
    order = np.lexsort((lines, bands))
    order = order[np.append(True, (np.diff(lines[order]) != 0) | (np.diff(bands[order]) != 0))]
    bands, lines, marks = bands[order], lines[order], marks[order]
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1], [True]])))
    near = np.repeat(sizes > TILE_LINES, sizes)
    at, step = np.flatnonzero(~near), 1
    while len(at := at[at + step < len(bands)]) and len(at := at[bands[at + step] == bands[at]]):
        found = at[alike(marks[at], marks[at + step])]
        near[found] = near[found + step] = True
        step += 1
    return bands[near], lines[near]


def _packed_numbers(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _meetings(seen: DataFrame, similarity: float) -> DataFrame:
    """(band, line) of the distinct lines that may have a similar one in that band, by their sketches.

    All lines travel once for each band, so they do it as packed numbers.
    """
    def alike(x, y):
        differ = x ^ y
        differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555))
        return BINS - differ.astype(np.int64) >= similarity * BINS - SLACK_BINS

    def choose(table):
        import pyarrow as pa
        bands, lines = _resembling(_packed_numbers(table["bands"], np.uint32), _packed_numbers(table["lines"], np.int64),
                                   _packed_numbers(table["sketches"], np.uint64), alike)
        return pa.table({"band": bands + (np.int64(table["slice"][0].as_py() // SLICES) << 32), "line": lines})

    dealt = seen.where("signature is not null").select("line", "signature").mapInArrow(
        _deal_bands, "slice int, bands binary, lines binary, sketches binary")
    return dealt.groupBy("slice").applyInArrow(choose, "band bigint, line bigint")


def _close_meetings(bands: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of ``bands`` (band, line) that may have a similar line by the whole signatures of ``lines``."""
    def alike(x, y):
        return (x == y).sum(axis=1) >= similarity * BINS - SLACK_BINS

    def choose(table):
        import pyarrow as pa
        bands, lines = _resembling(table["band"].to_numpy(), table["line"].to_numpy(),
                                   _packed_numbers(table["signature"], np.uint8).reshape(-1, BINS), alike)
        return pa.table({"band": bands, "line": lines})

    return bands.join(lines.select("line", "signature"), "line").groupBy(F.pmod(F.xxhash64("band"), F.lit(BINS // BAND * SLICES))).applyInArrow(
        choose, "band bigint, line bigint")


def _texts(docs: DataFrame, places: DataFrame, work: WorkTables) -> DataFrame:
    """(line, text): the normalised lines at the given places (line, place)."""
    wanted = places.groupBy(F.col("place.id").alias("wanted"), F.col("place.digest").alias("wanted_digest")).agg(
        F.collect_list(F.struct("line", "place.line_no")).alias("lines"))
    found = docs.join(broadcast_if_small(work.stored(wanted, "line-places")), F.col("id").eqNullSafe(F.col("wanted")) & (
        F.col("digest") == F.col("wanted_digest"))).select("text", "lines")

    def pick(batches):
        import pandas as pd
        for batch in batches:
            rows = []
            for text, lines in zip(batch["text"], batch["lines"]):
                split = (text or "").split("\n")
                rows += [(x["line"], normal_line(split[x["line_no"]])) for x in lines if x["line_no"] < len(split)]
            yield pd.DataFrame(rows, columns=["line", "text"])
        release_memory()

    return found.mapInPandas(pick, "line bigint, text string").groupBy("line").agg(F.min("text").alias("text"))


def _shingles(text: str) -> set[str]:
    return {text[i:i + SHINGLE] for i in range(len(text) - SHINGLE + 1)}


def _alike(x: set[str], y: set[str], similarity: float) -> bool:
    if min(len(x), len(y)) < similarity * max(len(x), len(y)):
        return False
    shared = len(x & y)
    return shared >= similarity * (len(x) + len(y) - shared)


def _similar_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines whose shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def alike(left, right):
        import pandas as pd
        out, last, shingles = [], None, None
        for x, y in zip(left, right):
            if y != last:  # the pairs of a line follow each other
                last, shingles = y, _shingles(y)
            out.append(_alike(_shingles(x), shingles, similarity))
        return pd.Series(out, dtype=bool)

    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").where(
        alike("text_a", "text_b")).select("a", "b")


def _tile_links(band: int, across: bool, rows: list, similarity: float, chars: int = 2_000_000):
    """Yield links (a, b) enough to connect the similar lines of a tile that are in different components.

    ``rows`` hold (line, component, block, signature, text); ``across`` compares only lines
    of different blocks.  Lines that agree in several bands are compared in the first of them.
    Shingles of about ``chars`` characters are held at a time.
    """
    components, blocks = (np.array([row[i] for row in rows], np.int64) for i in (1, 2))
    if (components == components[0]).all():
        return
    signatures = np.frombuffer(b"".join(row[3] for row in rows), np.uint8).reshape(-1, BINS)
    bands = _bands(signatures)
    sets, held = {}, 0
    for i in range(len(rows) - 1):
        others = np.flatnonzero((components[i + 1:] != components[i]) & (not across or blocks[i + 1:] != blocks[i])) + i + 1
        others = others[(signatures[others] == signatures[i]).sum(axis=1) >= similarity * BINS - SLACK_BINS]
        others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == band]
        own = _shingles(rows[i][4]) if len(others) else None
        for j in others.tolist():
            if components[i] == components[j]:
                continue
            if j not in sets:
                if held > chars:
                    sets, held = {}, 0
                sets[j] = _shingles(rows[j][4])
                held += len(rows[j][4])
            if _alike(own, sets[j], similarity):
                components[components == components[j]] = components[i]
                yield rows[i][0], rows[j][0]


def _compare_tiles(similarity: float):
    """Read rows sorted by tile and compare each tile's lines; only one tile is held at a time."""
    def compare(batches):
        import pandas as pd

        def found(tile, rows):
            if len(rows) > 1 and (links := list(_tile_links(tile[0], tile[1] != tile[2], rows, similarity))):
                yield pd.DataFrame(links, columns=["a", "b"])

        tile, rows = None, []
        for batch in batches:
            for band, x, y, *row in batch[["band", "x", "y", "line", "component", "block", "signature", "text"]].itertuples(
                    index=False, name=None):
                if (band, x, y) != tile:
                    yield from found(tile, rows)
                    tile, rows = (band, x, y), []
                rows.append(row)
        yield from found(tile, rows)
        rows.clear()
        release_memory()
    return compare


def similar_lines(lines: DataFrame, bands: DataFrame, texts: DataFrame, similarity: float, work: WorkTables) -> DataFrame:
    """Verified links (a, b) between the distinct lines (line, signature) with the given ``texts`` (line, text).

    Lines that meet in a band (band, line) form a bucket.  First each is compared with the bucket's
    first and last line, which links large groups at a cost in proportion to their number.  Then the
    lines of a bucket that are still in different components are compared with each other.
    """
    buckets = work.stored(bands.groupBy("band").agg(F.min("line").alias("first"), F.max("line").alias("last"),
                                                    F.count("*").alias("n")), "buckets")
    met = bands.join(broadcast_if_small(buckets), "band")
    pairs = met.select(F.col("line").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    @F.pandas_udf("boolean")
    def promising(left, right):
        import pandas as pd
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BINS) for x in (left, right))
        return pd.Series((left == right).sum(axis=1) >= similarity * BINS - SLACK_BINS)

    pairs = work.stored(pairs.join(lines.toDF("a", "signature_a"), "a").join(lines.toDF("b", "signature_b"), "b").where(
        promising("signature_a", "signature_b")).select("a", "b"), "line-pairs")
    links = work.stored(_similar_pairs(texts, pairs, similarity), "line-links")

    # In a bucket of up to three lines all have met.
    linked = work.stored(connected_components(links), "line-components")
    inner = bands.join(broadcast_if_small(buckets.where("n > 3")), "band").where("line != first and line != last")
    inner = work.stored(inner.join(broadcast_if_small(linked), F.col("line") == F.col("node"), "left").select(
        "band", "n", "line", F.coalesce("component", "line").alias("component")), "inner-lines")
    several = work.stored(inner.groupBy("band").agg((F.min("component") != F.max("component")).alias("several")).where(
        "several").select("band"), "open-buckets")
    blocks = F.ceil(F.col("n") / TILE_LINES).cast("int")
    dealt = (inner.join(broadcast_if_small(several), "band").withColumn("block", F.pmod(F.xxhash64("line"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("band", "line", "component", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    rows = dealt.join(lines, "line").join(texts, "line")
    rows = rows.repartition("band", "x", "y").sortWithinPartitions("band", "x", "y")
    return links.union(rows.mapInPandas(_compare_tiles(similarity), "a bigint, b bigint"))


def _surplus_lines(docs: DataFrame, similarity: float, min_chars: int) -> DataFrame:
    """(id, digest, line_no) of every line that repeats an earlier one; ``docs`` has id, text and digest."""
    with WorkTables() as work:
        seen = work.stored(_occurrences(docs, min_chars), "line-occurrences")
        bands = work.stored(_meetings(seen, similarity), "line-meetings")
        # A line that stands once and resembles no other stays, whatever the rest brings.
        lines = seen.groupBy("line").agg(F.min(F.struct("id", "line_no", "digest")).alias("place"), F.count("*").alias("n"),
                                         F.first("signature", True).alias("signature"))
        lines = work.stored(lines.join(bands.select("line", F.lit(True).alias("near")).distinct(), "line", "left").where(
            "near or n > 1"), "lines")
        bands = work.stored(_close_meetings(bands, lines, similarity), "line-bands")
        near = work.stored(lines.join(bands.select("line").distinct(), "line", "left_semi").select("line", "place", "signature"), "near-lines")
        texts = work.stored(_texts(docs, near.select("line", "place"), work), "line-texts")
        links = similar_lines(near.select("line", "signature"), bands, texts, similarity, work)
        groups = work.stored(connected_components(links), "line-groups")
        named = lines.join(broadcast_if_small(groups), F.col("line") == F.col("node"), "left")
        alone = named.where("node is null and n > 1").select("line", F.col("place").alias("kept"))
        grouped = work.stored(named.where("node is not null").select("line", "component", "place"), "grouped-lines")
        firsts = grouped.groupBy("component").agg(F.min("place").alias("kept"))
        repeated = work.stored(alone.union(grouped.join(firsts, "component").select("line", "kept")), "repeated-lines")
        return stored(seen.select("line", "id", "line_no", "digest").join(broadcast_if_small(repeated), "line").where(
            ~F.struct("id", "line_no", "digest").eqNullSafe(F.col("kept"))).select("id", "digest", "line_no").distinct(), "surplus-lines")


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.85, min_chars: int = 20, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Keep one line of every group of equal or similar lines; adds ``lines_removed``.

    Lines of fewer than ``min_chars`` normalised characters, blank ones included, always stay:
    short phrases repeat by nature.  The other columns and the number of rows do not change; a
    text may become empty, and a null one stays null.  Rows that share an id and a text count as
    one document, so both keep the line; different texts under one id, or without one, are
    different documents.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    surplus = _surplus_lines(texts, similarity, max(min_chars, SHINGLE))
    by_document = surplus.groupBy(F.col("id").alias("surplus_id"), F.col("digest").alias("surplus_digest")).agg(
        F.collect_list("line_no").alias("surplus"))
    if surplus.limit(2_000_001).count() <= 2_000_000:  # a few bytes each
        by_document = F.broadcast(by_document)

    @F.pandas_udf("string")
    def without(text, surplus):
        import pandas as pd
        out = []
        for whole, numbers in zip(text, surplus):
            if whole is None or numbers is None:
                out.append(whole)
                continue
            gone = set(numbers.tolist())
            out.append("\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone))
        return pd.Series(out, dtype=object)

    kept = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("digest"))
    rows = rows.join(by_document, F.col("id").eqNullSafe(F.col("surplus_id")) & (F.col("digest") == F.col("surplus_digest")), "left").select(
        "row", "text", "surplus", without(F.when(F.col("surplus").isNotNull(), F.col("text")), "surplus").alias("shorter"))
    text = F.when(F.col("surplus").isNull(), F.col("text")).otherwise(F.col("shorter"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept],
                       F.coalesce(F.size("surplus"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with one copy of each repeated line left in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir))
