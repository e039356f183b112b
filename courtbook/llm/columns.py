"""Text columns as arrays: slices of bounded size and hashed words, for code that runs in tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The same for text that is hashed at every place, which takes up to 80 times its size in memory.
HASHED_BYTES = SLICE_BYTES // 4

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_CASE = np.arange(256, dtype=np.uint64)
LOWER_CASE[ord("A"):ord("Z") + 1] += np.uint64(32)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def return_free_memory() -> None:
    """Give memory that is free in this process back to the system.

    Spark keeps idle workers for later tasks, and each would go on holding what its last task used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text (at least a row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    batch = None
    return_free_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after another, and the n + 1 bounds of the texts."""
    joined = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(joined) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = joined.buffers()
    bounds = np.frombuffer(bounds, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    known = _powers.__dict__.get("known")
    if known is None or len(known[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        size = max(n, HASHED_BYTES)
        known = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)])) for x in (_BASE, inverse))
        if n <= 2 * SLICE_BYTES:
            _powers.known = known
    return known


class RollingHash:
    """Hashes of any stretches of a byte array in constant time each."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = np.arange(1, 257, dtype=np.uint64)):
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased unless ``exact``), and the n + 1 bounds of each text's words."""
    inside = ~WORD_BREAKS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = np.arange(256, dtype=np.uint64) if exact else LOWER_CASE
    return RollingHash(data, codes + np.uint64(1))(starts, ends), np.searchsorted(starts, bounds)


def word_sequences(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words and the bounds of each text's runs.

    A text with fewer words (but at least one) counts as one run of all its words.
    """
    n = np.diff(bounds)
    runs = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(n)), runs)
    at = bounds[:-1][text] + np.arange(out[-1]) - out[:-1][text]
    left = bounds[1:][text] - at
    values = np.zeros(out[-1], np.uint64)
    for k in range(length):
        there = left > k
        step = values * np.uint64(0xD6E8FEB86659FD93)
        step[there] += hashes[at[there] + k]
        values = mix(step + np.uint64(k + 1))
    return values, out
