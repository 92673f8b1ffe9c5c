"""Compute the fraction of each text's shingle weight that is shared with texts that have a different label.

This is an upper bound on the text's similarity to any text with a different label. Shingles are partitioned by hash
and shuffled as one packed array per chunk and hash bucket (``range``) rather than as one row per shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.llm import ragged
from feedweir.llm.batches import map_chunks, map_groups
from feedweir.llm.hashing import mix64
from feedweir.llm.probminhash import ShingleSets

_ENTRY_DTYPE = np.dtype(
    [("shingle", "<u8"), ("label", "<i8"), ("node", "<i8"), ("share", "<f8")]
)

# Sentinel label for an entry whose shingle is known to occur under more than one label.
_MULTIPLE_LABELS = -1


def shared_weights(texts_df: DataFrame, shingle_words: int, n_ranges: int) -> DataFrame:
    """Return the shared weight fraction (``share``) of each ``node`` flagged with ``is_asked``.

    Nodes with no shared weight are omitted. The input must also have a non-negative ``label`` column.
    """
    partition_fn = partial(
        _partition_shingles, shingle_words=shingle_words, n_ranges=n_ranges
    )
    partitioned_df = map_chunks(texts_df, partition_fn, "range long, text binary")
    partial_sums_df = map_groups(
        partitioned_df, ["range"], _sum_shared_weights, "node long, share double"
    )
    return partial_sums_df.groupBy("node").agg(F.sum("share").alias("share"))


def _partition_shingles(
    chunk: pa.RecordBatch, shingle_words: int, n_ranges: int
) -> pa.RecordBatch:
    """Pack a chunk's shingle entries into one row per hash bucket.

    To avoid skew, shingles already shared within the chunk are pre-aggregated to one entry per shingle and one
    per text.
    """
    shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
    rows = ragged.row_indices(shingle_sets.offsets)
    labels, nodes, is_requested = (
        np.asarray(chunk[name])[rows] for name in ("label", "node", "is_asked")
    )
    shares = is_requested * shingle_sets.weights / shingle_sets.totals[rows]
    entries, is_first, is_shared = _group_by_shingle(
        np.rec.fromarrays([shingle_sets.shingles, labels, nodes, shares], _ENTRY_DTYPE)
    )

    nodes, shares = _sum_shares_by_node(entries[is_shared])
    partial_sums = np.rec.fromarrays(
        [
            mix64(~nodes.view(np.uint64)),
            np.full(len(nodes), _MULTIPLE_LABELS),
            nodes,
            shares,
        ],
        _ENTRY_DTYPE,
    )
    entries["label"][is_shared], entries["share"][is_shared] = _MULTIPLE_LABELS, 0
    shuffle_entries = np.concatenate(
        [partial_sums, entries[is_first | (entries["share"] > 0)]]
    )

    bucket_ids = (shuffle_entries["shingle"] % n_ranges).astype(np.int64)
    order = np.argsort(bucket_ids)
    bucket_offsets = ragged.run_offsets(bucket_ids[order])
    packed = ragged.binary_array(
        shuffle_entries[order].view(np.uint8), bucket_offsets * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {"range": bucket_ids[order[bucket_offsets[:-1]]], "text": packed}
    )


def _sum_shared_weights(
    chunk: pa.RecordBatch, group_offsets: np.ndarray
) -> pa.RecordBatch:
    entries, _, is_shared = _group_by_shingle(
        ragged.flat_bytes(chunk["text"])[0].view(_ENTRY_DTYPE)
    )
    return pa.record_batch(
        list(_sum_shares_by_node(entries[is_shared])), ["node", "share"]
    )


def _group_by_shingle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted entries, a mask of each shingle's first entry, and a mask of shingles with multiple labels."""
    entries = entries[np.lexsort((entries["label"], entries["shingle"]))]
    offsets = ragged.run_offsets(entries["shingle"])
    min_labels = entries["label"][offsets[:-1]]
    max_labels = entries["label"][offsets[1:] - 1]
    is_first = np.zeros(len(entries), bool)
    is_first[offsets[:-1]] = True
    return (
        entries,
        is_first,
        np.repeat(
            (min_labels != max_labels) | (min_labels == _MULTIPLE_LABELS),
            np.diff(offsets),
        ),
    )


def _sum_shares_by_node(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    entries = entries[entries["share"] > 0]
    nodes, node_indices = np.unique_inverse(entries["node"])
    return nodes, np.bincount(node_indices, entries["share"], len(nodes)).astype(float)
