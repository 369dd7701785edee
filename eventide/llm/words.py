"""Numbers for the words of whole texts, many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are split together until they hold so many bytes; a longer text is split alone.
TOGETHER = 1 << 22


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose column ``text`` holds about ``TOGETHER`` bytes or a single text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    at, total = 0, np.concatenate([[0], np.cumsum(sizes)])
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, total[at] + TOGETHER, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and the end of each text among them.

    Words lie between spaces and the controls tab to carriage return. Null
    texts have none.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # splitting leaves empty words at both ends
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(real), before[np.cumsum(lengths, dtype=np.int64)]


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of every word, equal for equal words, and the end of each text among them."""
    words, ends = split_words(texts)
    return words.dictionary_encode().indices.to_numpy(), ends


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word: its bytes as digits of a number with a large odd base."""
    places = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    found, at = np.empty(len(words), dtype=np.uint64), 0
    while at < len(words):  # some megabytes, or one longer word, at once
        end = max(at + 1, int(np.searchsorted(places, places[at] + (1 << 20), "right")) - 1)
        starts, sizes = places[at:end] - places[at], np.diff(places[at : end + 1])
        digits = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, dtype=np.uint64).cumprod()
        inside = np.arange(places[end] - places[at]) - np.repeat(starts, sizes)
        found[at:end] = np.add.reduceat((data[places[at] : places[end]] + np.uint64(1)) * digits[inside], starts)
        at = end
    return found
