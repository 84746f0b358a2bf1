"""Words of Arrow text columns as numpy arrays: byte positions and 64-bit hashes, without a Python string per word.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D. The functions here are small
helpers for code that Spark runs on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; a longer single text is still taken whole.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: An odd base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables are kept by size rounded up to a power of two."""
    return _powers(base, 1 << max(10, (max(n, 1) - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values, in order; ``len(values) - width + 1`` of them."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + values[i:i + n]
    return mix(out)


@dataclass
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i; ``data[start:end]`` are a word's bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, n), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * powers(_INVERSE, n)[self.start])

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The texts with one space after each word, and where each word starts and ends there."""
        size = self.end - self.start
        begin = np.cumsum(size + 1) - (size + 1)
        out = np.full(int((size + 1).sum()), 0x20, dtype=np.uint8)
        inside = np.ones(len(out), dtype=bool)
        inside[begin + size] = False
        out[inside] = self.data[~_SPACE[self.data]]
        return out.tobytes(), begin, begin + size


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a string array; a null text has none. ``lower`` lower-cases A-Z only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    filled = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], filled[:-1])) if len(data) else filled
    after = np.concatenate((filled[1:], [False])) if len(data) else filled
    start = np.flatnonzero(filled & (~before | edge[:-1]))
    end = np.flatnonzero(filled & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, every text whole."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    group = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
