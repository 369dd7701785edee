"""Packing documents into training sequences of a fixed length, without padding.

The token ids of all documents form one long stream that is cut every
``length`` ids. Two passes do it without moving the ids between tasks:

1. encode the documents where they lie and store the ids; the number of ids of
   each task's part, summed over the parts before it, is the part's offset in
   the stream;
2. every task cuts its own stretch of the stream at multiples of ``length``.
   Windows that lie wholly in the stretch are finished. What sticks out at its
   two ends is stored as boundary records, and only these are brought together
   by sequence.

Rows with a null or empty text give their end id only. Null doc_ids, repeated
rows and further columns are allowed; every row counts as a document. An empty
table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus, tokenizer_file
from eventide.llm.tokens import encoded, with_stream_start

PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()),
                   ("doc_tokens", pa.int64())])
SEQUENCES = ("sequence_id bigint, offset bigint, n_tokens bigint, ids binary, "
             "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>")


def _cut(doc_ids: pa.Array, starts: np.ndarray, ids: list[bytes], length: int) -> pa.RecordBatch:
    """Windows, or parts of windows, that a run of documents without a gap between them covers."""
    n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    ends, first = starts + n, starts // length
    spans = (ends - 1) // length - first + 1
    row = np.repeat(np.arange(len(n)), spans)
    window = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    lo, hi = np.maximum(starts[row], window * length), np.minimum(ends[row], (window + 1) * length)
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(pa.array(row)), pa.array(lo - starts[row]), pa.array(hi - lo), pa.array(lo - window * length),
         pa.array(n[row])], fields=list(PIECE))
    begins = np.flatnonzero(np.diff(window, prepend=-1))
    bounds = np.append(begins, len(window)).astype(np.int32)
    at, to = lo[begins], hi[bounds[1:] - 1]
    stream, zero = b"".join(ids), int(starts[0])
    return pa.RecordBatch.from_arrays(
        [pa.array(window[begins]), pa.array(at - window[begins] * length), pa.array(to - at),
         pa.array([stream[4 * (a - zero) : 4 * (b - zero)] for a, b in zip(at.tolist(), to.tolist(), strict=True)], type=pa.binary()),
         pa.ListArray.from_arrays(pa.array(bounds), pieces)],
        names=["sequence_id", "offset", "n_tokens", "ids", "pieces"])


def pack(docs: DataFrame, tokenizer_json: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of exactly ``length`` ids; only the last one can be shorter.

    Columns: ``sequence_id`` (from 0), ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``) and ``pieces``,
    one for each document in the sequence, in order: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``offset`` (ids before it in
    the sequence) and ``doc_tokens`` (ids of the document, end id included).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                starts, ids = rows.column(1).to_numpy(), rows.column(2).to_pylist()
                ends = starts + np.array([len(x) // 4 for x in ids])
                gaps = [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1).tolist(), len(ids)]
                for a, b in zip(gaps, gaps[1:], strict=False):
                    yield _cut(rows.column(0).slice(a, b - a), starts[a:b], ids[a:b], length)

    stream = with_stream_start(materialised(encoded(docs, tokenizer_json, end_id), "packing-ids"))
    cut = materialised(stream.select("doc_id", "start", "ids").mapInArrow(run, SEQUENCES), "packing-windows")
    whole = cut.where(F.col("n_tokens") == length).drop("offset")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces")))  # at most ``length`` of them
    joined = cut.where(F.col("n_tokens") != length).groupBy("sequence_id").agg(F.sum("n_tokens").alias("n_tokens"), parts.alias("p"))
    joined = joined.select(
        "sequence_id", "n_tokens", F.aggregate("p", F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"),
        F.flatten("p.pieces").alias("pieces"))
    return whole.unionByName(joined)


def pieces_of(sequences: DataFrame) -> DataFrame:
    """One row for each piece, with the CRC-32 of its ids in place of the ids."""
    crc = lambda p: F.crc32(F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int")))
    each = F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"), crc(p).alias("ids_crc32"),
        p["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"), p["offset"].alias("offset")))
    return sequences.select(F.inline(each))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids, one row for each piece of a document."""
    return pieces_of(pack(read_corpus(spark, base_dir), tokenizer_file("byte_bpe_50k.json")))
