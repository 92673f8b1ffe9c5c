"""Hash functions for array ranges. All arithmetic is modulo 2**64."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# 2**64 divided by the golden ratio. It is odd, so it has a modular inverse.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_MIN_POWERS = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes of an unsigned array, used to hash any range in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = _power_tables(
            max(_MIN_POWERS, 1 << len(values).bit_length())
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each ``[start, end)`` range. Ranges with equal values have equal hashes regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


@lru_cache(maxsize=4)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables of the base raised to the powers 1, 2, 3, ... and 0, -1, -2, ..."""
    factors = np.full(size, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
    factors[0] = 1
    return np.cumprod(np.full(size, GOLDEN_GAMMA, np.uint64)), np.cumprod(factors)
