"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

A word is a run of bytes other than space and tab to carriage return
(0x09-0x0D); letters A-Z count as lower case.  Words are known by a 64-bit
hash, so equal words have equal hashes and different ones differ but for a
chance of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
RADIX = 0x9E3779B97F4A7C13
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """A 64-bit value for each byte, the same for both cases of A-Z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mixed((lower + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


BYTE_VALUES = byte_values()
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the offsets of the run's texts (one more than there
    are texts) and their bytes.  A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(at, at[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, at[row : stop + 1] - at[row], raw[at[row] : at[stop]]
        row = stop


def word_bounds(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first
    word (with the number of words at the end).  ``separators`` tells for each
    byte value whether it parts words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, whatever its place."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(RADIX, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * powers(RADIX_INVERSE, len(data) + 1)[starts]
    return mixed(own + (ends - starts).astype(np.uint64))


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole sequence as one shingle; a text
    without words has none."""
    starts, ends, first = word_bounds(offsets, data)
    words = word_hashes(data, starts, ends)
    rolled = np.full(max(len(words) - width + 1, 0), width, dtype=np.uint64)
    for k in range(width):
        rolled = mixed(rolled * np.uint64(0x2545F4914F6CDD1D) + words[k : k + len(rolled)])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for k in range(a, b):
                whole = mixed(whole * np.uint64(0x2545F4914F6CDD1D) + words[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
