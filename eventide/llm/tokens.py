"""Byte-level BPE encoding of text columns, and places in one long stream of token ids.

``encoded`` turns documents into token ids without a shuffle. Each task numbers
its ids from 0; ``with_stream_start`` adds what all earlier tasks hold, which
gives every document its place in the stream of all ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family cut a text into pieces before merging.
#: Doubled plus signs never give back what they took, which changes no piece and saves a fifth of the search.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _vocabulary_bytes() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteLevelEncoder:
    """Ids that the ``tokenizers`` library gives for a byte-level BPE vocabulary in its JSON format.

    The vocabulary is handed to ``tiktoken``, whose merges are several times
    faster. That needs token ids in merge order, as vocabularies of this kind
    have them. Special strings inside a text get their own ids, as
    ``tokenizers`` does by default.
    """

    def __init__(self, tokenizer_json: bytes):
        import tiktoken

        content, byte_of = json.loads(tokenizer_json), _vocabulary_bytes()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.special, self.tokenizer_json = list(special), tokenizer_json
        self.encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text; a null text is an empty one."""
        if not text:
            return np.empty(0, dtype="<u4")
        allowed = {s for s in self.special if s in text}
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4", copy=False)
        except ValueError:  # the pattern gives up on millions of spaces in a row
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_str(self.tokenizer_json.decode()).encode(text, add_special_tokens=False).ids, dtype="<u4")


_encoders: dict[int, ByteLevelEncoder] = {}


def encoder_for(tokenizer_json: bytes) -> ByteLevelEncoder:
    """The worker's encoder for this vocabulary, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = ByteLevelEncoder(tokenizer_json)
    return _encoders[key]


TOKEN_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint"


def encoded(docs: DataFrame, tokenizer_json: bytes, end_id: int = 0, integers: bool = False) -> DataFrame:
    """Token ids of each document followed by ``end_id``, in the order in which tasks read the documents.

    Columns: ``doc_id``, ``part`` (the task), ``part_start`` (ids before the
    document in its task), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text has the end id alone. No shuffle.
    """

    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_for(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids = [encoder.encode(x).tobytes() + end for x in rows.column(1).to_pylist()]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = start + np.cumsum(n)
                if integers:
                    bounds = pa.array(np.append(0, ends - start).astype(np.int32))
                    column = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                else:
                    column = pa.array(ids, type=pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(n), part, dtype=np.int32)), pa.array(ends - n), pa.array(n), column],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start = int(ends[-1])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"{TOKEN_SCHEMA}, ids {'array<int>' if integers else 'binary'}")


def with_stream_start(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document in the stream of all parts in order.

    The totals have one row for each task that wrote ``tokens`` (two numbers),
    so their running sum and their broadcast stay small whatever the corpus.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part")
    return placed.withColumn("start", F.col("base") + F.col("part_start")).drop("base", "part_start", "part")
