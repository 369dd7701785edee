"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit in the hashes of
the text's shingles. Two texts are linked if their fingerprints differ in at
most ``max_bits`` bits.

The pairs come from an inverted index of fingerprint bytes. Four differing bits
touch at most four of the eight bytes, so a linked pair shares at least four
bytes in place. Entries of the index are four byte positions with their values:
a pair with that many shared bytes meets under at least one of the 70 entries
of each fingerprint, and all others are never compared. (An index of single
bytes would hold a 256th of the corpus under each entry.) Pairs that meet are
verified by counting bits, and each entry passes on only as many links as it
takes to connect its members.

Equal fingerprints are one node, so copies cost nothing. Null and blank texts
have fingerprint zero and are linked like others. Null doc_ids are allowed but
never name a component, unless it has no other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.corpus import materialised, read_corpus

SEED = 42
#: Members of an index entry that one task compares with each other; larger entries are spread over tasks.
COMPARED_TOGETHER = 4_096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased (A-Z) words of a text, as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :].tolist() or [len(line)]
    set_bits, each = np.zeros(64, dtype=np.int64), list(zip(starts.tolist(), last, strict=False))
    for at in range(0, len(each), 65_536):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in each[at : at + 65_536]], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(each), bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                found = [fingerprint(t, shingle) for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, type=pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def connecting_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` bits that connect all that such links connect, one less than members at most."""
    links, rest = [], values.view(np.uint64)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ (one := reached.pop())) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(int(one.view(np.int64)), x) for x in found.view(np.int64).tolist()]
                reached.extend(found)
    return links


def _link_batch(links: list[tuple[int, int]], blocks: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Links, then blocks of large entries (entry number, block, number of blocks, members)."""
    rows = [(a, b, None, None, None) for a, b in links] + [(None, entry, i, n, members) for entry, i, n, members in blocks]
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names=["a", "b", "block", "blocks", "members"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, together: int = COMPARED_TOGETHER) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (up to 4) bits of each other."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs of at most 4 differing bits")
    masks = [sum(0xFF << 8 * p for p in four) for four in combinations(range(8), 4)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("entry", "mask"))
    # the same bytes under other positions are another entry: its number is mixed in
    entries = entries.select(F.xxhash64("entry", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("entry"), "fingerprint")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the members of each entry; they arrive one after another."""
        entry, members = None, []

        def compared():
            values = np.unique(np.concatenate(members))
            blocks = -(-len(values) // together)
            if blocks == 1:
                return _link_batch(connecting_links(values, max_bits), [])
            return _link_batch([], [(entry, i, blocks, values[i::blocks].tobytes()) for i in range(blocks)])

        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            begins = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            sizes = np.diff(begins)
            pairs = begins[:-1][(sizes == 2) & (begins[:-1] > 0) & (begins[1:] < len(keys))]
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
            yield _link_batch(list(zip(values[near].view(np.int64).tolist(), values[near + 1].view(np.int64).tolist(), strict=True)), [])
            inner = (begins[:-1] > 0) & (begins[1:] < len(keys))
            for i in np.flatnonzero(~inner | (sizes > 2)):  # larger entries, and those that may go on in another batch
                a, b = begins[i], begins[i + 1]
                if keys[a] != entry and members:
                    yield compared()
                    members = []
                entry = keys[a]
                members.append(values[a:b])
        if members:
            yield compared()

    schema = "a bigint, b bigint, block int, blocks int, members binary"
    found = materialised(entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(within, schema), "simhash-links")
    large = found.where("members is not null").select(F.col("b").alias("entry"), "block", "members", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    large = large.where("block <> other").groupBy("entry", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.min("members").alias("a"), F.max("members").alias("b"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield _link_batch(connecting_links(np.frombuffer(a + b, dtype="<i8"), max_bits), [])

    far = large.select("a", "b").mapInArrow(across, schema)
    return found.where("members is null").select("a", "b").unionByName(far.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a number) and ``component_id``, the smallest doc_id that links lead to."""
    prints = materialised(fingerprinted(docs, shingle), "simhash-fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = components(fingerprint_links(prints, max_bits))
    nodes = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    nodes = materialised(nodes, "simhash-nodes")
    named = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(nodes.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each component: the one with the smallest doc_id, then the smallest hash of its text.

    Rows are told apart by a number of their own, so missing and repeated
    doc_ids are no reason to drop a text that occurs once.
    """
    prints = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "bigint")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("hash"), prints(F.coalesce("text", F.lit(""))).alias("fingerprint"))
    rows = materialised(rows.withColumn("row", F.monotonically_increasing_id()), "simhash-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "hash", "row")
    nodes = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    nodes = materialised(nodes, "simhash-nodes")
    groups = components(fingerprint_links(nodes, max_bits))
    nodes = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left")
    kept = nodes.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their fingerprint in hexadecimal and the group of near copies they belong to."""
    found = near_duplicates(read_corpus(spark, base_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
