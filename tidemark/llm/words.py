"""Vectorised words and word shingles of Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and shingles are represented by 64-bit hashes
that are the same in every process. Text is handled in slices of about
``SLICE_BYTES`` so that memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A"): ord("Z") + 1] = _BYTE[ord("a"): ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, _U)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class RollingHash:
    """Hashes of any byte ranges of one buffer, from one pass over it."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        size = max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, _U)
        table = _BYTE_FOLDED if fold_case else _BYTE
        np.cumsum(table[data] * powers[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by start."""
        n = max(len(self._sums) - width, 0)
        return mix((self._sums[width: width + n] - self._sums[:n]) * self._inverse[:n])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes: first row, row after the last, their bytes, and each row's offsets.

    A null counts as an empty text. A row is never cut.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, raw[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (with a last total).

    ``blank`` tells for each of the 256 bytes whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~blank[data]
    change = np.zeros(len(data) + 1, bool)
    change[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | change))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | change))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the number of words before it (with a last total)."""
    starts, ends, first = word_bounds(data, offsets)
    hashes, at = np.empty(len(starts), _U), 0
    while at < len(starts):
        low = starts[at]
        stop = max(int(np.searchsorted(ends, low + SLICE_BYTES, side="right")), at + 1)
        part = RollingHash(data[low: ends[stop - 1]], fold_case)
        hashes[at:stop] = part.ranges(starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return hashes, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words of each text, and for each text the number of shingles before it.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], sizes)
    short = np.repeat(counts < width, sizes)
    left = np.repeat(np.minimum(counts, width), sizes)
    out = np.zeros(len(at), _U)
    for k in range(width):
        step = mix(out * _U(_BASE) + words[np.minimum(at + k, len(words) - 1)]) if len(at) else out
        out = np.where(short & (left <= k), out, step) if short.any() else step
    return out, before
