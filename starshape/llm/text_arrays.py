"""Texts of an Arrow batch as numpy arrays: bytes with offsets, and hashes of words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are worked on in pieces of about this many bytes, to bound memory; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows in them) for runs of rows; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else None
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << n.bit_length())[:n]


class PrefixHash:
    """Polynomial hashes of any stretch of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def of(self, starts, ends) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (ASCII case folded, split at white space), and where each row's words start."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return PrefixHash(data, _LOWER_VALUES).of(starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct 64-bit shingle hashes) of every text: runs of ``size`` words, or all words if fewer."""
    m = np.uint64(0xD6E8FEB86659FD93)
    for row, data, offsets in text_pieces(texts):
        words, bounds = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * m + words[k:k + len(runs)]
        runs = mixed(runs)
        for i in range(len(offsets) - 1):
            a, b = int(bounds[i]), int(bounds[i + 1])
            if b - a >= size:
                yield row + i, np.unique(runs[a:b - size + 1])
            else:
                whole = b - a
                for w in words[a:b].tolist():
                    whole = (whole * int(m) + w) & 0xFFFFFFFFFFFFFFFF
                yield row + i, np.array([whole] if b > a else [], np.uint64)
