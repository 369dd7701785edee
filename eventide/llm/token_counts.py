"""Exact token counts of whole texts under a SentencePiece BPE model.

A merge of such a model never builds a piece that the vocabulary lacks. If no
piece holds a word mark after another character, no merge crosses the place
between a character and the space that follows it: a boundary there is stable,
whatever stands further away. Huge texts are therefore encoded in overlapping
chunks with offsets. Two neighbouring chunks are spliced at the first stable
boundary that both have in their overlap; where there is none (text without
spaces), the overlap is widened until there is one or the text ends.

Null and empty texts have no tokens. Doc_ids are carried as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import read_corpus, tokenizer_file

MARK = "▁"  # stands for a space inside pieces


class ChunkedCounter:
    """Counts the tokens of texts of any length; memory follows the chunk, not the text."""

    def __init__(self, model: bytes, chunk: int = 32_768, overlap: int = 512):
        from sentencepiece import SentencePieceProcessor

        self.model, self.chunk, self.overlap = SentencePieceProcessor(model_proto=model), chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        spaces_kept = self.model.normalize(" a  b ") == f"{MARK}{MARK}a{MARK}{MARK}b{MARK}"
        #: Whether boundaries before spaces are stable; if not, texts are encoded whole.
        self.stable = spaces_kept and not any(MARK in p.lstrip(MARK) for p in pieces)

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk or not self.stable else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if s or not t else self._count_long(t) for n, s, t in zip(counts, short, texts, strict=True)]

    def _begins(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` begin in the text."""
        return [start + a for a, _ in self.model.encode_as_offset_mapping(text[start:end])["offsets"]]

    def _count_long(self, text: str) -> int:
        total, spliced, start = 0, 0, 0
        while start + self.chunk < len(text):
            cut, width = start + self.chunk, self.overlap
            while True:
                end = min(cut + width, len(text))
                left, right = self._begins(text, start, end), set(self._begins(text, cut, end))
                at = next((p for p in left if p > cut and p in right and text[p] == " " and text[p - 1] not in (" ", MARK)), None)
                if at is not None or end == len(text):
                    break
                width *= 2
            if at is None:  # this chunk holds the rest of the text
                return total + sum(p >= spliced for p in left)
            total += sum(spliced <= p < at for p in left)
            spliced, start = at, cut
        return total + sum(p >= spliced for p in self._begins(text, start, len(text)))


_counters: dict[tuple, ChunkedCounter] = {}


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, chunk: int = 32_768, overlap: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row's whole ``text``. No shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(model), chunk, overlap)
        if key not in _counters:
            _counters[key] = ChunkedCounter(model, chunk, overlap)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = pc.fill_null(rows.column(1), "")
                n = _counters[key].count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n, type=pa.int64()),
                     pa.array([x > limit for x in n])], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context of 4096 tokens."""
    return count_tokens(read_corpus(spark, base_dir), tokenizer_file("piece_bpe_32k.model"))
