"""Constant-time Rabin-Karp hashes of arbitrary slices of a sequence."""

import numpy as np

# Multipliers with well-mixed bits. They must be odd to be invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECONDARY_BASE = 0xD1342543DE82EF95


class RollingHash:
    """Polynomial rolling hash: ``values[i:j]`` hashes to the sum of ``values[i + k] * base**k`` modulo 2**64."""

    def __init__(self, values: np.ndarray, base: int = BASE) -> None:
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._prefix[1:])
        self._unshift = _powers(pow(base, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given slices. An empty slice hashes to zero."""
        return (self._prefix[starts + lengths] - self._prefix[starts]) * self._unshift[
            starts
        ]


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Distribute hashes uniformly over at most 2**32 buckets, using all 64 bits."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(SECONDARY_BASE)
    return ((mixed >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
