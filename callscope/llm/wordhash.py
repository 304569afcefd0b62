"""Word and shingle hashes of whole texts, computed on Arrow string columns with numpy.

Words are runs of bytes other than the ASCII spaces ``\\x20`` and ``\\x09`` to
``\\x0D``. A sequence's hash is a polynomial over its members' hashes modulo
2**64, taken from one running sum, so every window of a text costs the same
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which keeps the arrays small.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and inverse powers from 0 to size."""
    up, down = (np.full(size + 1, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _ranged_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal sequences get equal hashes wherever they stand."""
    up, down = _powers(1 << max(20, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for runs of rows of about limit bytes; a null text is empty.

    A text longer than the limit forms a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word (with the word count at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACES[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:-1]
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return _ranged_hashes(_BYTE_CODES[data], starts, ends)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of size words within one text, and the index of each one's first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(len(words), dtype=bool)
    for back in range(1, size):
        last = first[1:] - back
        inside[last[last >= first[:-1]]] = False
    at = np.flatnonzero(inside)
    return _ranged_hashes(words, at, at + size), at


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def byte_gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of size bytes, by place."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])
