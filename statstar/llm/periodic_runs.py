"""Find stretches of text that repeat themselves over and over, and cut them to one period.

A run with period q is a stretch whose words q apart are equal.  As a run must hold its period
several times, every sequence of k words in it comes again after exactly q words, as long as k
is at least q and fits into what overlaps after a shift by q.  Doubling k therefore covers all
periods, and at each k only the nearest repeat of every sequence has to be looked at.  Each
such pair is a seed on the diagonal of its lag and is extended word by word in both directions;
a table of how far each lag is covered skips seeds inside a run that is already known.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.llm.storage import small_batches

#: A run has at least so many words and holds its period at least so often (3 or more).
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Runs of one word must overlap by this many words after a shift by one, longer periods by more.
SEED = LEAST_WORDS - 1


def _renamed(keys: np.ndarray, at: np.ndarray):
    """Number equal keys alike and keep only those that occur more than once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[names] > 1
    return at[repeated], names[repeated]


def _joined(at: np.ndarray, names: np.ndarray, shift: int, n: int):
    """Sequences made of those at i and i + ``shift``, where both occur more than once."""
    label = np.full(n + shift, -1, np.int64)
    label[at] = names
    second = label[at + shift]
    both = second >= 0
    return _renamed(names[both] * np.int64(n + 1) + second[both], at[both])


def _seeds(at: np.ndarray, names: np.ndarray, least: int, most: int):
    """(lag, place) of nearest repeats ``least`` to ``most`` words apart, one for each unbroken row of them."""
    order = np.argsort(names, kind="stable")
    here, after = at[order[:-1]], at[order[1:]]
    lag = after - here
    near = (names[order[:-1]] == names[order[1:]]) & (lag >= least) & (lag <= most)
    here, lag = here[near], lag[near]
    order = np.lexsort((here, lag))
    here, lag = here[order], lag[order]
    new = np.ones(len(here), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (here[1:] != here[:-1] + 1)
    return zip(lag[new].tolist(), here[new].tolist())


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` (of equal length) agree."""
    at, size = 0, 64
    while at < len(a):
        differ = a[at:at + size] != b[at:at + size]
        if differ.any():
            return at + int(np.argmax(differ))
        at, size = at + size, size * 2
    return len(a)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a word sequence, by start, then period.

    The period is the smallest one, and no neighbouring word extends a run.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return []
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    at, names = _renamed(ids, np.arange(n))
    size = 1
    while size < SEED and len(at):
        step = min(size, SEED - size)
        at, names = _joined(at, names, step, n)
        size += step
    runs, covered, least = [], {}, 1
    while len(at):
        for lag, place in _seeds(at, names, least, size):
            if place < covered.get(lag, 0):
                continue
            end = place + _matching(ids[place:n - lag], ids[place + lag:])
            start = place - _matching(ids[:place][::-1], ids[lag:place + lag][::-1])
            covered[lag] = end
            if end - start + lag >= max(LEAST_WORDS, LEAST_TIMES * lag):
                runs.append((start, end - start + lag, lag))
        least = size + 1
        if LEAST_TIMES * least > n:
            break
        at, names = _joined(at, names, size, n)
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, without those that a run repeats after its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def document_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``; other columns are ignored.

    ``runs`` lists (start, length, period) in words, by start, then period.  ``collapsed`` is the
    text with each run cut to one period and its words joined by single blanks.  Words are
    separated by ASCII white space.  A null or blank text has no words, no runs and an empty
    collapsed text; repeated rows and null ids are treated like any other row.
    """
    small_batches(docs.sparkSession)

    def search(batches):
        import pyarrow as pa
        for batch in batches:
            sizes, ends, found, collapsed = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(words)
                sizes.append(len(words))
                found.extend(runs)
                ends.append(len(found))
                collapsed.append(collapse(words, runs))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    ).withColumnRenamed("id", id_col)


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line a document on the result of ``document_runs``: its strongest run and digests.

    The strongest run has the greatest length for its period; the first one wins a tie.
    """
    runs = F.col("runs")
    strongest = F.reduce(runs, F.element_at(runs, 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("strongest", F.when(F.size(runs) > 0, strongest)).select(
        id_col, F.size(runs).cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
