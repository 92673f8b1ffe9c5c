"""Weighted word shingle sets, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity of two sets with weights x and y is the sum over their common shingles i of
1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and Jiang, 2018). With equal weights it reduces to the Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedweir.llm import ragged
from feedweir.llm.corpus import WHITE_SPACE
from feedweir.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix64

# The row index and shingle hash are packed into one 64-bit key, so a single sort orders a whole batch.
_HASH_BITS = 50

# Prefix hashes use 32 bytes of memory per input byte, so long texts are hashed in chunks.
_HASH_CHUNK_BYTES = 1 << 16

_IS_NON_WHITESPACE = ~ragged.byte_lookup_table(WHITE_SPACE)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingle hashes and their weights for a batch of texts, in ascending hash order within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build shingle sets from lowercased texts, splitting words on ASCII whitespace.

        A text with fewer than ``n_words`` words is a single shingle. Each shingle is weighted by 1 + log(count), so
        that one heavily repeated phrase cannot dominate a text.
        """
        if len(texts) > 1 << (64 - _HASH_BITS):
            raise ValueError("too many texts at once")
        words, word_offsets = _hash_words(texts)
        n_shingles = np.maximum(np.diff(word_offsets) - n_words + 1, 1)
        rows = ragged.row_indices(ragged.lengths_to_offsets(n_shingles))
        starts = ragged.concat_ranges(word_offsets[:-1], n_shingles)
        hashes = mix64(
            PrefixHashes(words).between(
                starts, np.minimum(starts + n_words, word_offsets[1:][rows])
            )
        )

        keys = np.sort(
            (rows.astype(np.uint64) << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))
        )
        run_offsets = ragged.run_offsets(keys)
        offsets = np.searchsorted(run_offsets, ragged.lengths_to_offsets(n_shingles))
        return cls(
            keys[run_offsets[:-1]] & ((1 << _HASH_BITS) - 1),
            1 + np.log(np.diff(run_offsets)),
            offsets,
        )

    @cached_property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def part(self, start: int, end: int) -> ShingleSets:
        offsets = self.offsets[start : end + 1]
        value_slice = slice(offsets[0], offsets[-1])
        return ShingleSets(
            self.shingles[value_slice], self.weights[value_slice], offsets - offsets[0]
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) of length ``n_registers`` for each text.

        The probability that two texts collide in a register equals their similarity. Each shingle seeds a Poisson
        process whose rate is its weight. Every arrival is assigned to a random register, which stores the shingle
        with the earliest arrival. A shingle is pruned once its arrival time exceeds that of every register of its
        text; in a long text most are pruned after the first draw.
        """
        min_times = np.full((len(self.offsets) - 1) * n_registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        shingles = self.shingles
        weights = self.weights
        rows = ragged.row_indices(self.offsets)
        last_arrivals = np.zeros(len(shingles))
        n_drawn = 0
        while len(shingles):
            # Short texts need hundreds of arrivals per shingle, so later iterations draw larger batches.
            draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64) + 1
            random_bits = mix64(shingles + draws[:, None] * GOLDEN_GAMMA)
            registers = rows * n_registers + (
                ((random_bits & 0xFFFFFF) * n_registers) >> 24
            ).view(np.int64)
            arrivals = last_arrivals - np.log(
                ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
            ).cumsum(axis=0)
            times = arrivals / weights

            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[registers])
            signatures[registers.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[rows]
            )
            shingles = shingles[active]
            weights = weights[active]
            rows = rows[active]
            last_arrivals = arrivals[-1][active]
            n_drawn += len(draws)
        return signatures.reshape(-1, n_registers)

    def similarities(self, query_row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity between the query text and each candidate."""
        query = self.part(query_row, query_row + 1)
        sizes = self.offsets[candidate_rows + 1] - self.offsets[candidate_rows]
        candidate_positions = ragged.concat_ranges(self.offsets[candidate_rows], sizes)
        query_positions = np.searchsorted(
            query.shingles[:-1], self.shingles[candidate_positions]
        )
        common = np.flatnonzero(
            query.shingles[query_positions] == self.shingles[candidate_positions]
        )
        x = query.weights[query_positions[common]]
        y = self.weights[candidate_positions[common]]
        offsets = np.searchsorted(common, ragged.lengths_to_offsets(sizes))
        pair_indices = ragged.row_indices(offsets)

        # After sorting by x / y, the max term comes from y for earlier shingles and from x for later ones.
        order = np.lexsort((x / y, pair_indices))
        x, y = x[order], y[order]
        x_cumsum = np.append(0, x.cumsum())
        y_cumsum = np.append(0, y.cumsum())
        x_mass = self.totals[query_row] - (
            x_cumsum[:-1] - x_cumsum[offsets[:-1]][pair_indices]
        )
        y_mass = self.totals[candidate_rows][pair_indices] - (
            y_cumsum[offsets[1:]][pair_indices] - y_cumsum[:-1]
        )
        return np.bincount(
            pair_indices, 1 / (x_mass / x + y_mass / y), len(candidate_rows)
        )

    def private_odds(self) -> np.ndarray:
        """Return, for each text, the weight of the shingles unique to it divided by the weight of its shared ones.

        Two texts with odds a and b have a similarity of at most 1 / (1 + a + b).
        """
        shared = np.add.reduceat(
            self.weights * ragged.is_duplicated(self.shingles), self.offsets[:-1]
        )
        return np.divide(
            self.totals - shared,
            shared,
            out=np.full(len(shared), np.inf),
            where=shared > 0,
        )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per text and band of consecutive registers. Different bands collide only by chance."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for registers in np.moveaxis(
        signatures.reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.flat_bytes(pc.utf8_lower(texts))
    starts, ends = ragged.true_runs(_IS_NON_WHITESPACE.take(data), offsets)
    hashes = (ends - starts).view(np.uint64)
    for chunk in ragged.bounded_slices(np.append(starts, len(data)), _HASH_CHUNK_BYTES):
        start = starts[chunk.start]
        end = ends[chunk.stop - 1]
        hashes[chunk] += PrefixHashes(data[start:end]).between(
            starts[chunk] - start, ends[chunk] - start
        )
    return mix64(hashes), np.searchsorted(starts, offsets)
