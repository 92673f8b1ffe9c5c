"""Sample suffixes of a text so that identical byte windows select the same relative position.

A window's anchor is the start of its fixed-length substring with the smallest hash, with ties going to the leftmost
(winnowing: Schleimer et al., 2003). Adjacent windows usually share an anchor, and a run of such windows forms a
segment. Every window belongs to exactly one segment, and identical windows belong to segments with equal anchor hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedweir.llm.hashing import PrefixHashes

# Keep each batch of windows small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Segments as parallel arrays. Positions are relative to the text whose row index is given in ``rows``.

    Periodic text produces consecutive duplicate segments. Only the first is listed, and ``echoes`` is the
    number of bytes by which the duplicates extend it.
    """

    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    echoes: np.ndarray
    hashes: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Find the segments of each text. Every text must be at least ``window`` bytes long."""
    run_starts, anchors, hashes = _anchor_runs(data, window, anchor_bytes)

    # Runs can cross text boundaries. Clip them to the windows that lie within a single text.
    stops = offsets[1:] - window + 1
    boundaries = np.sort(np.concatenate([run_starts, offsets[:-1], stops]))
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(
        boundaries[:-1] < np.minimum(boundaries[1:], stops[rows])
    )
    rows, starts, ends = (
        rows[valid_indices],
        boundaries[valid_indices],
        boundaries[valid_indices + 1] + window - 1,
    )
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    anchors, hashes = anchors[run_indices], hashes[run_indices]

    is_duplicate = np.zeros(len(rows), bool)
    text = data.tobytes()
    for i in np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])):
        is_duplicate[i + 1] = (
            text[starts[i] : ends[i]] == text[starts[i + 1] : ends[i + 1]]
        )
    first_indices = np.flatnonzero(~is_duplicate)
    repeat_bytes = (
        ends[np.append(first_indices[1:], len(rows)) - 1] - ends[first_indices]
    )
    positions = (
        column[first_indices] - offsets[rows[first_indices]]
        for column in (starts, anchors, ends)
    )
    return Segments(
        rows[first_indices], *positions, repeat_bytes, hashes[first_indices]
    )


def _anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor position and anchor hash of each run of windows sharing an anchor."""
    batch_results, prev_anchor = [], -1
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        batch = data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        n_positions = len(batch) - anchor_bytes + 1
        hashes = PrefixHashes(batch).between(
            slice(0, n_positions), slice(anchor_bytes, None)
        )
        keys = (hashes & ~_POSITION_MASK) | np.arange(n_positions, dtype=np.uint64)
        batch_anchors = (
            _sliding_minimum(keys, window - anchor_bytes + 1) & _POSITION_MASK
        ).view(np.int64)
        changes = np.flatnonzero(
            batch_anchors != np.append(prev_anchor - offset, batch_anchors[:-1])
        )
        batch_results.append(
            (
                offset + changes,
                offset + batch_anchors[changes],
                hashes[batch_anchors[changes]],
            )
        )
        prev_anchor = offset + batch_anchors[-1]
    run_starts, anchors, hashes = map(np.concatenate, zip(*batch_results))
    return run_starts, anchors, hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
