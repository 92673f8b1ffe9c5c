"""Sparse suffix array construction using merge sort with hash-based comparisons.

The longest common prefix (LCP), or common extension, of two suffixes is found by binary search over their prefix
hashes, and the next byte determines their order. Each comparison therefore takes a logarithmic number of steps,
however similar the suffixes are. The comparisons in each step of the sort are vectorized.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix

import numpy as np

from feedweir.llm import ragged
from feedweir.llm.hashing import PrefixHashes

_ExtensionFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and each suffix's LCP length with its predecessor (``common``).

    ``common`` is -1 for the first suffix of each group and ends with an extra -1 sentinel.
    """

    order: np.ndarray
    common: np.ndarray

    @cached_property
    def ranks(self) -> np.ndarray:
        return np.argsort(self.order)

    @cached_property
    def longest_matches(self) -> np.ndarray:
        """The maximum LCP length between each suffix and any other suffix in its group."""
        return np.maximum(self.common[:-1], self.common[1:])[self.ranks]

    def classes(self, depth: int | np.ndarray) -> np.ndarray:
        """Return equivalence class ids, shared by suffixes in a group whose first ``depth`` bytes match.

        Passing each suffix's own length as its depth gives identical suffixes the same id.
        """
        depths = depth if np.isscalar(depth) else depth[self.order]
        return np.cumsum(self.common[:-1] < depths)[self.ranks]


class Suffixes:
    """Suffixes of segments of a byte array, defined by their ``starts`` and ``lengths``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.starts, self.lengths = starts, lengths
        self._bytes = data.tobytes() + b"\0"
        self._data = np.frombuffer(self._bytes, np.uint8)
        self._hashes = PrefixHashes(self._data)

    def sort(self, group_offsets: np.ndarray) -> SuffixArray:
        """Sort the suffixes within each group defined by ``group_offsets``.

        The result is verified against the raw bytes. If a hash collision corrupted it, the sort is rerun with
        exact comparisons.
        """
        result = self._merge_sort(group_offsets, self._hashed_extensions)
        return (
            result
            if self._is_right(result)
            else self._merge_sort(group_offsets, self._exact_extensions)
        )

    def _merge_sort(
        self, group_offsets: np.ndarray, lcp_fn: _ExtensionFunction
    ) -> SuffixArray:
        order = positions = np.arange(len(self.starts))
        group_ids = ragged.row_indices(group_offsets)
        group_starts = group_offsets[:-1][group_ids]
        group_ends = group_offsets[1:][group_ids]
        width = 1
        while width < np.diff(group_offsets).max():
            # Merge sorted runs pairwise. A suffix's merged rank is its rank in its own run plus its rank in the other.
            pair_starts = positions - (positions - group_starts) % (2 * width)
            to_merge = np.flatnonzero(pair_starts + width < group_ends)
            pair_starts, midpoints = (
                pair_starts[to_merge],
                pair_starts[to_merge] + width,
            )
            is_left = to_merge < midpoints
            low = np.where(is_left, midpoints, pair_starts)
            high = np.where(
                is_left, np.minimum(midpoints + width, group_ends[to_merge]), midpoints
            )
            while len(active := np.flatnonzero(low < high)):
                probes = (low[active] + high[active]) // 2
                current = order[to_merge[active]]
                other = order[probes]
                comparison = self._lead(current, other, lcp_fn(current, other))
                is_after = (comparison > 0) | ((comparison == 0) & ~is_left[active])
                low[active[is_after]], high[active[~is_after]] = (
                    probes[is_after] + 1,
                    probes[~is_after],
                )
            merged = order.copy()
            merged[to_merge + low - midpoints] = order[to_merge]
            order, width = merged, 2 * width

        lcp = np.full(len(order) + 1, -1)
        non_first = np.flatnonzero(positions > group_starts)
        lcp[non_first] = lcp_fn(order[non_first - 1], order[non_first])
        return SuffixArray(order, lcp)

    def _lead(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Compare the first byte after the common prefix. The result is positive where ``a`` sorts after ``b``."""
        next_byte_a, next_byte_b = (
            np.where(
                lcp < self.lengths[side],
                self._data[self.starts[side] + lcp],
                np.int16(-1),
            )
            for side in (a, b)
        )
        return next_byte_a - next_byte_b

    def _hashed_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limits = np.minimum(self.lengths[a], self.lengths[b])
        a = self.starts[a]
        b = self.starts[b]
        lcp = np.zeros(len(limits), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limits)
            lcp = np.where(
                self._hashes.between(a, a + candidate)
                == self._hashes.between(b, b + candidate),
                candidate,
                lcp,
            )
        return lcp

    def _exact_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = zip(
            self._prefixes(a, self.lengths[a]), self._prefixes(b, self.lengths[b])
        )
        return np.array([len(commonprefix(pair)) for pair in pairs], np.int64)

    def _is_right(self, suffix_array: SuffixArray) -> bool:
        """Validate a suffix array against the raw bytes.

        Equal bytes always have equal hashes, so a collision can only overestimate an LCP length.
        """
        non_first = np.flatnonzero(suffix_array.common >= 0)
        a = suffix_array.order[non_first - 1]
        b = suffix_array.order[non_first]
        lcp = suffix_array.common[non_first]
        return (
            np.bincount(suffix_array.order).max() == 1
            and (self._lead(a, b, lcp) <= 0).all()
            and self._prefixes(a, lcp) == self._prefixes(b, lcp)
        )

    def _prefixes(self, suffixes: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        starts = self.starts[suffixes]
        return [
            self._bytes[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
