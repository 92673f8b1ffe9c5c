"""Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escapes and a block index.

The top four bits of each 64-bit word select how the remaining 60 are divided into slots, which are filled from the
least significant bit. An all-ones slot is an escape: its id is the next entry in a separate array, so a single large
id does not widen adjacent slots. Words never cross block boundaries, so any range of blocks can be decoded
independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedweir.llm import ragged

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

IDS_PER_BLOCK = 480

_SELECTOR_SHIFT = 60


class EncodedBlocks(NamedTuple):
    """Row ``i`` of ``index`` holds the id, word and escape offsets of block ``i``; the last row holds the totals."""

    index: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    best_selectors = _cheapest_selectors(ids)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))

    # Each word's start depends on the previous word, so vectorize across blocks and advance one word at a time.
    is_start = np.zeros(len(ids), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[best_selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    starts = np.flatnonzero(is_start)

    selectors = best_selectors[starts]
    shifts, masks = _slot_layout(selectors, np.diff(starts, append=len(ids)))
    words = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, starts)
    escaped = np.flatnonzero((ids >= masks) & (masks > 0))
    index = np.column_stack(
        [
            block_offsets,
            np.searchsorted(starts, block_offsets),
            np.searchsorted(escaped, block_offsets),
        ]
    )
    return EncodedBlocks(
        index,
        words | (selectors.astype(np.uint64) << _SELECTOR_SHIFT),
        ids[escaped].astype(np.uint32),
    )


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode consecutive blocks. ``encoded`` must contain only those blocks' index rows, words and escapes."""
    id_offsets, word_offsets, _ = (encoded.index - encoded.index[0]).T
    selectors = (encoded.words >> _SELECTOR_SHIFT).astype(np.intp)
    used_slots = SLOTS[selectors]
    # The last word of a block may have unused slots.
    used_slots[word_offsets[1:] - 1] -= np.add.reduceat(
        used_slots, word_offsets[:-1]
    ) - np.diff(id_offsets)

    shifts, masks = _slot_layout(selectors, used_slots)
    ids = (np.repeat(encoded.words, used_slots) >> shifts) & masks
    ids[(ids == masks) & (masks > 0)] = encoded.escapes
    return ids.astype(np.uint32)


def concatenate(parts: Sequence[EncodedBlocks]) -> EncodedBlocks:
    sizes = np.concatenate(
        [np.zeros((1, 3), np.int64), *(np.diff(part.index, axis=0) for part in parts)]
    )
    words = [part.words for part in parts]
    escapes = [part.escapes for part in parts]
    return EncodedBlocks(
        sizes.cumsum(axis=0), np.concatenate(words), np.concatenate(escapes)
    )


def _slot_layout(
    selectors: np.ndarray, used_slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and bit mask of each used slot."""
    offsets = ragged.lengths_to_offsets(used_slots)
    bits = np.repeat(BITS[selectors], used_slots)
    # A word has fewer than 256 slots, so the slot indices are correct despite uint8 wraparound.
    slot_indices = np.arange(offsets[-1]).astype(np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), used_slots
    )
    return slot_indices * bits, (np.uint64(1) << bits) - 1


def _cheapest_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the selector that minimizes bits per id, including escapes, for a word starting at each position."""
    scale = int(np.lcm.reduce(SLOTS))
    min_costs = np.full(len(ids), np.iinfo(np.uint32).max, np.uint32)
    for selector, (slots, bits) in enumerate(zip(SLOTS.tolist(), BITS.tolist())):
        overflow_counts = _window_counts(ids >= max((1 << bits) - 1, 1), slots)
        # Costs are in half words: two for the word and one per escape. Zero-width slots cannot encode an escape.
        weight = scale // slots * len(SLOTS)
        penalty = weight if bits else 2 * scale * len(SLOTS)
        np.minimum(
            min_costs,
            overflow_counts * np.uint32(penalty) + (2 * weight + selector),
            out=min_costs,
        )
    return (min_costs % len(SLOTS)).astype(np.uint8)


def _window_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in the window of size ``width`` starting at each position, using power-of-two sums."""
    counts = np.zeros(len(flags), np.uint8)
    covered = 0
    sums = np.concatenate([flags.view(np.uint8), np.zeros(2 * width, np.uint8)])
    span = 1
    while span <= width:
        if width & span:
            counts += sums[covered : covered + len(flags)]
            covered += span
        sums, span = sums[:-span] + sums[span:], 2 * span
    return counts
