"""Hashes of words and byte strings for whole slices of texts at once, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
rng = np.random.default_rng(20240229)
BYTE_VALUES = rng.integers(1 << 63, dtype=np.uint64) + rng.integers(1 << 63, size=256, dtype=np.uint64)
ODD = rng.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A"):ord("Z") + 1] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * ODD[0]
    h = (h ^ (h >> np.uint64(29))) * ODD[1]
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, 2**bits of each."""
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    return made[0], made[1]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text starts and the last ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, A-Z taken as a-z, and where each text's words start and the last end.

    ``breaks`` marks the bytes that start a word even without white space before them.
    """
    data, bounds = raw_bytes(texts)
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    cut = np.zeros(data.size + 1, bool) if breaks is None else breaks.copy()
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = powers(max(21, int(data.size).bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[SMALL[data]] * up[:data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; of all words together if they are fewer."""
    if not words.size:
        return words
    n = min(size, words.size)
    runs = np.full(words.size - n + 1, n, np.uint64)
    for k in range(n):
        runs = runs * ODD[2] + words[k:words.size - n + k + 1]
    return mix(runs)
