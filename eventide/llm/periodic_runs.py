"""Runs of words that repeat with a period, such as looping phrases, and texts without the repeats.

A run is a stretch of at least ``SHORTEST`` words that holds its smallest period
twice or more and that neither neighbouring word continues. All runs of a text
come from its maximal pairs: two places whose next ``l`` words are equal, while
the words before them and after those ``l`` differ. If the places lie ``p <= l``
words apart, the pair covers exactly one run of period ``p`` and ``p + l`` words,
so nothing has to be extended.

The intervals of the suffix array whose suffixes share a beginning form a tree.
It is built from its leaves upwards; each node lists its places in order with
the class (the word before) of each. Where two children meet, places of
different classes that become neighbours are maximal pairs. Neighbours suffice:
if a place of the same beginning lay between two places of a run with its
smallest period, the run would have a smaller one. The smaller list is put into
the larger, so a text of n words takes O(n log n) steps.

Each text is handled whole, by one task; a task holds one text of any length or
several short ones. Null, empty and blank texts have no words and no runs.
Repeated rows, null doc_ids and further columns of any name are kept as they
are, and an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from eventide.llm.words import slices, word_numbers

SHORTEST = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeated(ids: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Which texts hold some string of ``width`` words twice (now and then one more, by equal hashes)."""
    places = len(ids) - width + 1
    if places < 2:
        return np.empty(0, dtype=np.int64)
    key = text[:places].astype(np.uint64)
    for i in range(width):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ids[i : i + places].astype(np.uint64)
    key = key[text[:places] == text[width - 1 :]]
    owner = text[:places][text[:places] == text[width - 1 :]]
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    return np.unique(owner[1:][key[1:] == key[:-1]])


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words from there on, and how many words each shares with the one before."""
    n, width = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int32)]
    while width < n and ranks[-1].max() < n - 1:
        both = ranks[-1].astype(np.int64) * (n + 1)
        both[: n - width] += ranks[-1][width:] + 1
        ranks.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        a[same] += 1 << level
        b[same] += 1 << level
        shared[1:][same] += 1 << level
    return order, shared


def _joined(one: list[int], other: list[int], depth: int, before: list[int], found: dict, shortest: int) -> list[int]:
    """Both lists of places in order; maximal pairs between them that are runs go to ``found``."""
    few, many = (one, other) if len(one) < len(other) else (other, one)
    spots = [bisect_left(many, x) for x in few]
    for x, k in zip(few, spots, strict=True):
        for y in many[max(k - 1, 0) : k + 1]:
            period = abs(x - y)
            if period <= depth and period + depth >= shortest and before[x] != before[y]:
                run = (min(x, y), period + depth)
                found[run] = min(period, found.get(run, period))
    for x, k in zip(reversed(few), reversed(spots), strict=True):
        many.insert(k, x)
    return many


def runs(ids: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence of numbers, in order.

    Separate sequences can lie one after another if a number that occurs once stands between them.
    """
    if len(ids) < max(shortest, 2):
        return []
    order, shared = _suffixes(ids)
    least = (shortest + 1) // 2  # a pair of a run shares at least its period, and at least half its words
    shared[shared < least] = 0
    linked = np.flatnonzero((shared > 0) | np.append(shared[1:] > 0, False))
    before = [-1, *ids[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}
    open_nodes: list[tuple[int, list[int]]] = []  # depths rise; each list waits for its right neighbour
    places: list[int] = []
    for place, depth in zip(order[linked].tolist(), shared[linked].tolist(), strict=True):
        while open_nodes and open_nodes[-1][0] > depth:
            above, waiting = open_nodes.pop()
            places = _joined(waiting, places, above, before, found, shortest)
        if depth:
            open_nodes.append((depth, places))
        places = [place]
    while open_nodes:
        above, waiting = open_nodes.pop()
        places = _joined(waiting, places, above, before, found, shortest)
    return sorted((start, length, period) for (start, length), period in found.items())


def _runs_of_texts(ids: np.ndarray, ends: np.ndarray, shortest: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of all texts that have any, by the text's number."""
    starts = np.concatenate([[0], ends[:-1]])
    text = np.repeat(np.arange(len(ends)), ends - starts)
    several = _repeated(ids, text, (shortest + 1) // 2)
    if not len(several):
        return {}
    # texts that repeat anything, one after another, each with a number of its own at its end
    sizes = ends[several] - starts[several]
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(int((sizes + 1).sum()), dtype=np.int64)
    fence = int(ids.max()) + 1
    for i, t in enumerate(several):
        joined[begins[i] : begins[i] + sizes[i]] = ids[starts[t] : ends[t]]
        joined[begins[i] + sizes[i]] = fence + i
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in runs(joined, shortest):
        i = int(np.searchsorted(begins, start, "right")) - 1
        found.setdefault(int(several[i]), []).append((start - int(begins[i]), length, period))
    return found


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words less those that a run repeats after its first period, joined by spaces."""
    gone = np.zeros(len(words), dtype=bool)
    for start, length, period in found:
        gone[start + period : start + length] = True
    return b" ".join([w for w, drop in zip(words, gone.tolist(), strict=True) if not drop])


def with_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc`` (all columns but the text), ``runs`` in order and the ``collapsed`` text without the repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                ids, ends = word_numbers(part.column(1))
                found = _runs_of_texts(ids, ends, shortest)
                texts = [b" ".join((t or b"").split()) for t in part.column(1).cast(pa.binary()).to_pylist()]
                for i, own in found.items():
                    texts[i] = collapsed(texts[i].split(b" "), own)
                listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found.get(i, ())] for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(listed, type=pa.list_(RUN)), pa.array(texts, type=pa.binary()).cast(pa.string())],
                    names=["doc", "runs", "collapsed"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("doc"), docs["text"])
    one = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    schema = StructType().add("doc", rows.schema["doc"].dataType).add("runs", ArrayType(one)).add("collapsed", StringType())
    return rows.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first is reported. ``exponent_milli`` is how often
    it holds its period, in thousandths rounded down.
    """
    found = with_runs(docs)
    first = F.sort_array(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.get(first, F.lit(0)))
    length = -F.col("longest.shorter")
    return found.select(
        "doc.doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
