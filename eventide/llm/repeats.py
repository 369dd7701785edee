"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes that also starts anywhere else is removed, in
all its places. The strings starting at all places of all texts are sorted into
buckets of equal beginnings and refined until a bucket holds equal strings only,
as in building a suffix array:

1. Neighbouring strings with the same anchor (their least ``gram``-byte string)
   form one group, which falls under its anchor's bucket.
2. Groups alone in their bucket are unique, and buckets whose groups cover equal
   bytes hold repeats only. Both are finished.
3. The other buckets are refined by identifiers of what their members hold at
   later and earlier offsets: groups are split into blocks of 16 strings, and
   what stays open into single strings. Equal groups go on as one member with
   its number, so what is known of them is used again and never sorted twice.

Identifiers are 64-bit hashes. Only identifiers travel between tasks, apart
from the texts that share a bucket and some 500 bytes around each open group.

Texts are UTF-8 bytes; a null text is empty. Matches never cross documents, but
may lie in the same document and overlap. Null doc_ids, repeated rows (copies
of each other) and further columns of any name are allowed. An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytewindows import SEGMENT, Hashes, anchors, split
from eventide.llm.corpus import materialised, read_corpus

#: ``at`` is the start of the context that a group was cut from, ``lo`` its first string, ``n`` their number,
#: ``place`` the anchor's distance from ``lo``, ``copies`` how many equal groups it stands for.
GROUPS = "text_id bigint, at int, lo int, n int, place int, bucket bigint, covered bigint, copies bigint"
NAMES = [x.split()[0] for x in GROUPS.split(", ")]
BLOCK = 16
CONTEXT = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([(c, pa.int64()) for c in ("lo", "n", "copies")]))]


def _groups(text_id, at, lo, n, place, bucket, covered, copies) -> pa.RecordBatch:
    with np.errstate(over="ignore"):
        covered = covered + place * 0x1F3D5B79 + n * 0x2C1B3C6D  # equal bytes under other anchors are another group
    kinds = [np.int64, np.int32, np.int32, np.int32, np.int32, np.int64, np.int64, np.int64]
    columns = (text_id, at, lo, n, place, bucket, covered, copies)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k, copy=False)) for c, k in zip(columns, kinds, strict=True)], names=NAMES)


def _first_groups(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """All strings of the texts in groups by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, data = (c.slice(at, 1024) for c in batch.columns)
                ends = np.cumsum(pc.binary_length(data).to_numpy(), dtype=np.int64)
                joined = np.frombuffer(b"".join(data.cast(pa.binary()).to_pylist()), dtype=np.uint8)
                first, last, place, bucket, covered = anchors(joined, ends, length, gram)
                text = np.searchsorted(ends, first, "right")
                lo = first - np.concatenate([[0], ends])[text]
                yield _groups(ids.to_numpy()[text], lo, lo, last - first + 1, place, bucket, covered, np.ones(len(lo)))

    return texts.mapInArrow(run, GROUPS)


def _sorted_out(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups that are repeated as a whole, and one member of each class of the buckets that need refining."""
    # lists of keys are written first, so that Spark can split the joins of a hot bucket
    several = materialised(groups.groupBy("bucket").agg(F.sum("copies").alias("k")).where("k > 1").select("bucket"), "repeats-buckets")
    shared = materialised(groups.join(several, "bucket", "left_semi"), "repeats-shared")
    member = F.min(F.struct("text_id", "at", "lo", "n", "place")).alias("member")
    classes = materialised(shared.groupBy("bucket", "covered").agg(F.sum("copies").alias("copies"), member), "repeats-classes")
    equal = classes.where("copies > 1").select("bucket", "covered")  # one row each
    repeated = shared.join(equal, ["bucket", "covered"], "left_semi").select("text_id", "lo", "n")
    mixed = materialised(classes.groupBy("bucket").count().where("count > 1").select("bucket"), "repeats-mixed")
    return repeated, classes.join(mixed, "bucket", "left_semi").select("member.*", "copies")


def _contexts(texts: DataFrame, length: int) -> DataFrame:
    """The bytes that open groups cover, and as ``parts`` the groups that start there.

    Copies of a text follow each other, and the first one is enough. Their
    strings can have been grouped differently, so several groups may share a start.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for text_id, text, groups in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text_id == before or not groups:
                    continue
                before, data, by_start = text_id, text.encode(), {}
                for g in groups:
                    by_start.setdefault((g["lo"], g["place"]), []).append({"lo": g["lo"], "n": g["n"], "copies": g["copies"]})
                rows = [(text_id, lo, place, data[lo : lo + max(p["n"] for p in parts) - 1 + length], parts) for (lo, place), parts in by_start.items()]
                columns = [pa.array(c, type=k) for c, k in zip(zip(*rows, strict=True), CONTEXT, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["text_id", "at", "place", "data", "parts"])

    return texts.mapInArrow(run, "text_id bigint, at bigint, place bigint, data binary, parts array<struct<lo: bigint, n: bigint, copies: bigint>>")


def _refined(contexts: DataFrame, width: int, length: int) -> DataFrame:
    """The ``parts`` of contexts (first string, number, copies) in blocks of ``width`` strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, SEGMENT // (2 * length))
            for i in range(0, batch.num_rows, step):
                text_id, at, place, data, parts = (c.slice(i, step) for c in batch.columns)
                ends = np.cumsum([0, *pc.binary_length(data).to_numpy()], dtype=np.int64)
                hashes = Hashes(np.frombuffer(b"".join(data.to_pylist()), dtype=np.uint8))
                row = np.repeat(np.arange(len(data)), pc.list_value_length(parts).to_numpy())
                lo, n, copies = (c.to_numpy().astype(np.int64) for c in parts.flatten().flatten())
                text_id, at, place = text_id.to_numpy()[row], at.to_numpy()[row], place.to_numpy()[row]
                first = lo - at
                group, start, end, bucket, covered = split(hashes, ends[row], place, first, first + n - 1, width, length)
                yield _groups(text_id[group], at[group], at[group] + start, end - start + 1, place[group] - start, bucket, covered, copies[group])

    return contexts.select("text_id", "at", "place", "data", "parts").mapInArrow(run, GROUPS)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The texts' bytes outside of repeated strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                doc, text, marks = (c.slice(i, 256) for c in batch.columns)
                rows = []
                for data, found in zip(text.cast(pa.binary()).to_pylist(), marks.to_pylist(), strict=True):
                    kept, spans, at = [], 0, 0
                    for lo, n in sorted((m["lo"], m["n"]) for m in found or ()):
                        if lo > at or not spans:
                            kept.append(data[at:lo])
                            spans += 1
                        at = max(at, lo + n - 1 + length)
                    kept = b"".join([*kept, data[at:]])
                    rows.append((kept, len(data) - len(kept), spans))
                kept, removed, spans = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(kept, type=pa.binary()), pa.array(removed, type=pa.int64()), pa.array(spans, type=pa.int64())],
                    names=["doc", "kept", "n_removed", "n_spans"])

    doc = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text", "marks").mapInArrow(run, f"doc {doc}, kept binary, n_removed bigint, n_spans bigint")


def without_repeats(docs: DataFrame, result: Callable[[Column], Column], length: int = 400, gram: int = 128) -> DataFrame:
    """``doc`` (a struct of all columns but the text), ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` is ``result`` of the bytes that remain, such as a checksum or the
    text itself; ``n_spans`` counts the separate stretches that were removed.
    """
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    texts = docs.select(others.alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    repeated, open_groups = _sorted_out(materialised(_first_groups(texts.select("text_id", "text"), length, gram), "repeats-groups"))
    marks = [repeated.distinct()]
    listed = open_groups.groupBy("text_id").agg(F.collect_list(F.struct("lo", "n", "place", "copies")).alias("open"))
    # only texts with a shared bucket are needed again; of the others the result is final
    sharing = marks[0].select("text_id").distinct().join(listed, "text_id", "full")
    plain = result(F.col("text").cast("binary"))
    found = texts.join(sharing.withColumn("shares", F.lit(True)), "text_id", "left")
    found = materialised(found.select(
        "text_id", "doc", "open", F.when(F.col("shares"), F.col("text")).alias("text"),
        F.when(F.col("shares").isNull(), plain).alias("kept")), "repeats-texts")
    sharing = found.where("text is not null")

    contexts = materialised(_contexts(sharing.where("open is not null").select("text_id", "text", "open"), length), "repeats-contexts")
    repeated, open_blocks = _sorted_out(_refined(contexts, BLOCK, length))
    marks.append(repeated)
    parts = open_blocks.groupBy("text_id", "at").agg(F.collect_list(F.struct("lo", "n", "copies")).alias("parts"))
    single = _refined(contexts.drop("parts").join(parts, ["text_id", "at"]), 1, length)
    marks.append(_sorted_out(single)[0])

    every = marks[0].unionByName(marks[1]).unionByName(marks[2])
    by_text = every.groupBy("text_id").agg(F.collect_set(F.struct("lo", "n")).alias("marks"))
    cut = _cut(sharing.join(by_text, "text_id", "left"), length)
    unique = found.where("text is null").select("doc", "kept", F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"))
    return cut.withColumn("kept", result(F.col("kept"))).unionByName(unique)


def readable(kept: Column, cut: Column) -> Column:
    """Remaining bytes as text. A passage can end inside a character, whose other bytes are dropped."""
    text = kept.cast("string")
    return F.when(cut, F.regexp_replace(F.make_valid_utf8(text), "\ufffd", "")).otherwise(text)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of all documents without passages of 400 bytes or more that occur elsewhere, as ``text`` and checksum."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    found = without_repeats(docs, lambda kept: kept)
    return found.select("doc.doc_id", "doc.n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        readable(F.col("kept"), F.col("n_removed") > 0).alias("text"))
