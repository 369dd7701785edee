"""Hashes of all windows of byte strings, and anchors that equal windows share.

Hashes are polynomials modulo 2^64, computed for all places at once from
running sums. Many texts lie one after another in one array of bytes; windows
never reach from one text into the next.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that are hashed at once; running sums take eight times as much.
SEGMENT = 1 << 19


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    if base not in _known_powers:
        steps = np.full(SEGMENT, base, dtype=np.uint64)
        steps[0] = 1
        _known_powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _known_powers[base]


def _stirred(x: np.ndarray) -> np.ndarray:
    """Spreads a hash over all bits, so that its upper bits can rank it."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretches of at most ``SEGMENT`` bytes."""

    def __init__(self, data: np.ndarray):
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE)[: len(data)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums])

    def windows(self, length: int) -> np.ndarray:
        """Hash of ``length`` bytes from every place on."""
        found = self.sums[length:] - self.sums[: len(self.sums) - length]
        return _stirred(found * _powers(_INVERSE)[: len(found)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _stirred((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE)[starts])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return x if span == width else np.minimum(x[: len(x) - (width - span)], x[width - span :])


def anchors(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows of ``length`` bytes that have the same anchor.

    The anchor of a window is its ``gram``-byte string with the least hash, so
    equal windows have it at the same place and fall under the same bucket.
    ``ends`` are the ends of the texts in ``data``. Returns, for each group:
    first window, last window (both by their start in ``data``), the anchor's
    place before the first window's end, the bucket (hash of the anchor) and
    the hash of all bytes that the group's windows cover.
    """
    parts, begin = [], 0
    text_starts = np.concatenate([[0], ends[:-1]])
    while begin + length <= len(data):
        piece = data[begin : begin + SEGMENT]
        hashes = Hashes(piece)
        grams = hashes.windows(gram)
        ranked = (grams & ~np.uint64(SEGMENT - 1)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_minimum(ranked, length - gram + 1) & np.uint64(SEGMENT - 1)).astype(np.int64)
        lo, hi = np.searchsorted(ends, begin, "right"), np.searchsorted(text_starts, begin + len(piece), "left")
        # windows that would leave their text belong to no group
        inside = np.zeros(len(anchor) + 1, dtype=np.int8)
        a = np.clip(text_starts[lo:hi] - begin, 0, len(anchor))
        b = np.clip(ends[lo:hi] - length + 1 - begin, a, len(anchor))
        np.add.at(inside, a, 1)
        np.add.at(inside, b, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
        new[a[a < len(new)]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        first, last = first[inside[first]], last[inside[first]]
        at = anchor[first]
        parts.append((begin + first, begin + last, at - first, grams[at].view(np.int64), hashes.between(first, last + length).view(np.int64)))
        begin += SEGMENT - length + 1
    if not parts:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def split(hashes: Hashes, base: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray, width: int,
          length: int) -> tuple[np.ndarray, ...]:
    """Cut groups of windows into blocks of at most ``width`` windows, aligned to their anchors.

    Windows ``first`` to ``last`` of a context that begins at ``base`` have
    their anchor at ``place`` in it. Returns for each block: its group, first
    and last window, its bucket (hash of the bytes that all windows of the
    aligned block share) and the hash of all bytes that its windows cover.
    """
    low, high = (place - last) // width, (place - first) // width
    counts = high - low + 1
    group = np.repeat(np.arange(len(base)), counts)
    block = (low[group] + np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)) * width
    start, end = np.maximum(first[group], place[group] - block - width + 1), np.minimum(last[group], place[group] - block)
    core = base[group] + place[group] - block
    buckets = hashes.between(core, core - width + 1 + length)
    covered = hashes.between(base[group] + start, base[group] + end + length)
    return group, start, end, buckets.view(np.int64), covered.view(np.int64)
