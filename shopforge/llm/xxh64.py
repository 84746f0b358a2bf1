"""XXH64 of many byte ranges of one buffer at once, with numpy; equal to Spark's ``xxhash64`` of each string."""

from __future__ import annotations

import numpy as np

# The five primes of the XXH64 specification.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


def xxh64(data: bytes, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """The unsigned hash of ``data[start[i]:end[i]]`` for every i."""
    padded = data + bytes(8)
    # The eight bytes from every position, as one little-endian number.
    at = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,)).copy()
    size = end - start
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        h = np.full(len(start), seed + P5, dtype=np.uint64)
        pos = start.copy()
        long = np.flatnonzero(size >= 32)
        if len(long):
            state = [np.full(len(long), s, dtype=np.uint64) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            left = np.arange(len(long))
            while len(left):
                p = pos[long[left]]
                for i in range(4):
                    state[i][left] = _round(state[i][left], at[p + 8 * i])
                pos[long[left]] += 32
                left = left[end[long[left]] - pos[long[left]] >= 32]
            total = sum(_turn(s, bits) for s, bits in zip(state, (1, 7, 12, 18)))
            for s in state:
                total = (total ^ _round(np.zeros_like(s), s)) * P1 + P4
            h[long] = total
        h += size.astype(np.uint64)
        left = np.flatnonzero(end - pos >= 8)
        while len(left):
            h[left] = _turn(h[left] ^ _round(np.uint64(0), at[pos[left]]), 27) * P1 + P4
            pos[left] += 8
            left = left[end[left] - pos[left] >= 8]
        left = np.flatnonzero(end - pos >= 4)
        h[left] = _turn(h[left] ^ ((at[pos[left]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        pos[left] += 4
        left = np.flatnonzero(end > pos)
        while len(left):
            h[left] = _turn(h[left] ^ ((at[pos[left]] & np.uint64(0xFF)) * P5), 11) * P1
            pos[left] += 1
            left = left[end[left] > pos[left]]
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))
