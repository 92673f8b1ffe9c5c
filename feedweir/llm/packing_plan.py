"""Plan sequence packing using only the histogram of piece lengths.

Uses non-negative least squares histogram packing (Krell et al., 2021): enumerate patterns of a few lengths that fill
a sequence, fit a repeat count for each, and round the counts to integers. Remaining pieces are packed with best-fit
decreasing. The cost depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

from feedweir.llm import ragged

# Maximum fraction of a sequence that a pattern may leave unused.
_PATTERN_SLACK = 0.001

# Maximum solver iterations per length class. Pieces still unassigned at the limit fall back to best-fit packing.
_STEPS_PER_CLASS = 10


@dataclass(frozen=True)
class PackingPlan:
    """Splits the pieces, sorted by length, into runs that are each assigned to consecutive sequences.

    The first ``n_patterned`` sequences come from patterns.
    """

    run_starts: np.ndarray
    first_sequences: np.ndarray
    pieces_per_sequence: np.ndarray
    n_sequences: int
    n_patterned: int

    def sequences_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the sequence id of each piece, given its zero-based rank in length order."""
        runs = np.searchsorted(self.run_starts, ranks, "right") - 1
        return (
            self.first_sequences[runs]
            + (ranks - self.run_starts[runs]) // self.pieces_per_sequence[runs]
        )


def plan_packing(
    histogram: np.ndarray, max_pieces: int = 12, n_classes: int = 384
) -> PackingPlan:
    """Build a plan for ``histogram[n]`` pieces of each length ``n`` from 1 to the capacity (the last index).

    Patterns contain up to ``max_pieces`` pieces. For pattern fitting, lengths are binned into ``n_classes``
    classes, and each piece is treated as having the maximum length in its class.
    """
    capacity = len(histogram) - 1
    rank_offsets = ragged.lengths_to_offsets(histogram)
    sizes = _class_sizes(histogram, n_classes)
    class_ends = rank_offsets[sizes + 1]
    class_starts = np.append(0, class_ends[:-1])
    bins = _SequenceBins(capacity)

    # Patterns consume the longest pieces in each class first, in descending rank order.
    for pattern, fitted_repeats in _fit_patterns(
        sizes, class_ends - class_starts, capacity, max_pieces
    ):
        used_classes = np.flatnonzero(pattern)
        if repeats := min(
            round(fitted_repeats),
            int(
                (
                    (class_ends - class_starts)[used_classes] // pattern[used_classes]
                ).min()
            ),
        ):
            max_lengths = np.searchsorted(rank_offsets, class_ends[used_classes]) - 1
            class_ends[used_classes] -= repeats * pattern[used_classes]
            first_sequence = bins.open(
                repeats, capacity - int(max_lengths @ pattern[used_classes])
            )
            bins.runs += [
                (class_ends[class_index], first_sequence, pattern[class_index])
                for class_index in used_classes
            ]
    n_patterned = bins.n_sequences

    for length in np.flatnonzero(histogram)[::-1].tolist():
        bins.fit_best(
            length,
            int(rank_offsets[length]),
            int(
                min(
                    rank_offsets[length + 1], class_ends[np.searchsorted(sizes, length)]
                )
            ),
        )
    return PackingPlan(
        *np.array(sorted(bins.runs), np.int64).reshape(-1, 3).T,
        bins.n_sequences,
        n_patterned,
    )


def nonnegative_least_squares(
    row_indices: np.ndarray, values: np.ndarray, target: np.ndarray
) -> dict[int, float]:
    """Minimise ``|Ax - target|`` subject to ``x >= 0`` (Lawson-Hanson) and return the positive entries of ``x``.

    ``A`` is sparse: column ``j`` holds ``values[:, j]`` at ``row_indices[:, j]``, with duplicate entries summed.
    """
    selected, x = np.zeros(0, np.intp), np.zeros(0)
    basis = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    directions = values / np.linalg.norm(values, axis=0)
    for _ in range(_STEPS_PER_CLASS * len(target)):
        gains = np.einsum("ij,ij->j", (target - x @ basis)[row_indices], directions)
        if gains.max(initial=0) <= 1e-7 * np.abs(target).max():
            break
        best_index = gains.argmax()
        column = np.bincount(
            row_indices[:, best_index], values[:, best_index], len(target)
        )
        selected = np.append(selected, best_index)
        x = np.append(x, 0)
        basis = np.vstack([basis, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis @ column

        # Step towards the unconstrained optimum and drop the first column whose coefficient reaches zero.
        while ((optimum := np.linalg.solve(gram, basis @ target)) < 0).any():
            step_sizes = np.divide(
                x, x - optimum, out=np.full(len(x), np.inf), where=optimum < 0
            )
            keep_mask = np.arange(len(x)) != step_sizes.argmin()
            x = np.maximum(x + step_sizes.min() * (optimum - x), 0)
            selected = selected[keep_mask]
            x = x[keep_mask]
            basis = basis[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        x = optimum
    return dict(zip(selected[x > 0].tolist(), x[x > 0].tolist()))


def _class_sizes(histogram: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each class's maximum length, with a leading 0 for an empty slot. Dense ranges get narrower classes."""
    lengths = np.flatnonzero(histogram)
    if len(lengths) > n_classes:
        cumulative_weights = np.sqrt(histogram[lengths]).cumsum()
        lengths = lengths[
            np.searchsorted(
                cumulative_weights,
                np.linspace(0, cumulative_weights[-1], n_classes + 1)[1:],
            )
        ]
    return np.union1d([0], lengths)


def _enumerate_patterns(
    sizes: np.ndarray, capacity: int, max_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return classes and counts for all patterns that fill a sequence with one class plus up to two extra pieces.

    No two pieces longer than half the capacity can share a sequence, so their patterns may leave any amount of slack.
    Otherwise the solver would pack the only pieces that fit alongside them into separate sequences.
    """
    patterns = []
    for copies in range(1, max(max_pieces - 2, 1) + 1):
        free_space = capacity - copies * sizes[:, None] - sizes
        repeated, second = np.nonzero((free_space >= 0) & (sizes[:, None] > 0))
        free_space = free_space[repeated, second]
        third = np.searchsorted(sizes, free_space, "right") - 1
        is_eligible = (free_space - sizes[third] <= _PATTERN_SLACK * capacity) | (
            2 * sizes[repeated] > capacity
        )
        columns = [
            repeated,
            second,
            third,
            np.full(len(free_space), copies),
            second > 0,
            third > 0,
        ]
        patterns.append(np.stack(columns)[:, is_eligible & (third <= second)])
    classes, counts = np.split(
        np.ascontiguousarray(np.concatenate(patterns, axis=1)), 2
    )
    return classes, counts


def _fit_patterns(
    sizes: np.ndarray, n_pieces: np.ndarray, capacity: int, max_pieces: int
) -> list[tuple[np.ndarray, float]]:
    """Return each selected pattern's piece count per class and fitted repeat count, most frequent first."""
    classes, counts = _enumerate_patterns(sizes, capacity, max_pieces)
    # Weight long pieces more heavily, since short leftover pieces are easier to place.
    weights = np.sqrt(sizes / capacity)
    repeats = nonnegative_least_squares(
        classes, counts * weights[classes], n_pieces * weights
    )
    return [
        (
            np.bincount(classes[:, pattern], counts[:, pattern], len(sizes)).astype(
                np.int64
            ),
            repeats[pattern],
        )
        for pattern in sorted(repeats, key=repeats.get, reverse=True)
    ]


class _SequenceBins:
    """Tracks allocated sequences. A range of consecutive sequences with equal free space is stored as one entry."""

    def __init__(self, capacity: int) -> None:
        self.runs: list[tuple[int, int, int]] = []
        self.n_sequences = 0
        self._capacity = capacity
        self._by_room: list[tuple[int, int, int]] = []

    def open(self, count: int, free_space: int) -> int:
        """Allocate ``count`` sequences with ``free_space`` remaining in each, and return the first sequence id."""
        first_sequence = self.n_sequences
        self.n_sequences += count
        self._put(free_space, first_sequence, count)
        return first_sequence

    def fit_best(self, length: int, start: int, end: int) -> None:
        """Assign pieces of the given length with ranks in ``[start, end)`` using best-fit packing."""
        while start < end:
            best_index = bisect_left(self._by_room, (length,))
            if best_index == len(self._by_room):
                self.open(
                    max((end - start) // (self._capacity // length), 1), self._capacity
                )
            free_space, first_sequence, count = self._by_room.pop(best_index)
            pieces_per_sequence = min(free_space // length, end - start)
            n_filled = min(count, (end - start) // pieces_per_sequence)
            self.runs.append((start, first_sequence, pieces_per_sequence))
            self._put(
                free_space - pieces_per_sequence * length, first_sequence, n_filled
            )
            self._put(free_space, first_sequence + n_filled, count - n_filled)
            start += n_filled * pieces_per_sequence

    def _put(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            insort(self._by_room, (free_space, first_sequence, count))
