"""Hashed words of many texts at once, straight from Arrow's text buffer.

A word's 64-bit hash depends only on its bytes, so equal words hash alike in
every task.  Different words collide with a probability near 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Texts are hashed in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(lower: bool = False) -> np.ndarray:
    """One random-looking value per byte; 0 for white space. ``lower`` treats A-Z as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(WHITE_SPACE)] = 0
    return values


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES * 5 // 4)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_POWERS = _Powers()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and each text's first offset (NULL: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts in blocks of about ``BLOCK_BYTES``: first text, last text (exclusive), bytes, text offsets."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(first + 1, last), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as ``(first text, word hashes, word bounds)``.

    Text ``first + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    for first, _, block, offsets in text_blocks(texts):
        yield first, *hash_words(block, offsets, values)


def hash_words(block: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block of texts and each text's bounds among them."""
    if not len(block):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    _POWERS.reach(len(block))
    coded = values[block]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(block)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    coded *= _POWERS.up[:len(block)]
    hashes = mix(np.add.reduceat(coded, starts) * _POWERS.down[starts])
    return hashes, np.searchsorted(starts, bounds)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to each end (exclusive), the same wherever the words stand."""
    _POWERS.reach(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _POWERS.up[:len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))
