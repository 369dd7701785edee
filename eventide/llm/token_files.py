"""Token ids of a corpus as ORC files, in document order.

ORC stores integers run-length and bit-packed in stripes that tasks read side
by side, and keeps minima, maxima and a Bloom filter of ``doc_id`` for every
thousand rows, so a lookup of single documents skips nearly all of a file.

Null texts count as empty and hold the end id alone. Null doc_ids come first;
rows with the same doc_id follow each other in the order of their texts. An
empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.corpus import fresh_folder, read_corpus, tokenizer_file
from eventide.llm.tokens import TOKEN_SCHEMA, encoded, with_stream_start

FILE_SCHEMA = f"{TOKEN_SCHEMA}, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending doc_id order."""
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = encoded(in_order, tokenizer_json, end_id, integers=True)
    files.write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token-file folder: ``doc_id``, ``n_tokens``, ``ids`` and ``start``.

    ``start`` counts the ids of all documents before it. A filter on ``doc_id``
    reaches the files' indexes when it is applied to ``token_rows`` instead.
    """
    return with_stream_start(token_rows(spark, path))


def token_rows(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows as stored, for lookups by ``doc_id``."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def with_checksum(tokens: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids (as little-endian unsigned 32-bit integers) in place of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data, at = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, type=pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and describe every document as read back from them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_corpus(spark, base_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return with_checksum(read_token_files(spark, path))
