"""Hashes of many byte ranges of one buffer at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RangeHasher:
    """Polynomial prefix sums of a buffer, from which any range's hash follows.

    Equal ranges have equal hashes; others differ but for about 1 in 2^64.
    """

    def __init__(self, raw: np.ndarray):
        size = max(1 << 16, 1 << int(len(raw)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(SYMBOLS[raw] * powers[: len(raw)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))
