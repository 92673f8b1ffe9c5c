"""Exact substring deduplication (Lee et al., 2022) using a sparse suffix array.

Only suffixes that start at an anchor are sorted, and the array is partitioned by anchor hash. Identical windows have
their anchor at the same offset, so a window is a duplicate if and only if another suffix matches its own far enough
both forward and backward. These matches are found with one suffix array per direction. Bytes are shuffled only for
anchors that occur more than once.

An anchor that is too frequent for one task is salted into groups. Each group finds its local duplicates and carries
over one copy of each distinct segment. These are the input to the next pass, which uses longer, more selective
anchors. Once an anchor covers a whole window, each group carries over a single segment, so the passes terminate.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedweir.functions.arrays import bind_once
from feedweir.llm import corpus, ragged, spans
from feedweir.llm.anchors import find_segments
from feedweir.llm.batches import map_chunks, map_groups
from feedweir.llm.corpus import salted_join
from feedweir.llm.suffix_sort import Suffixes
from feedweir.operators.skew import join_large
from feedweir.workspace import StagingTables, materialize

# Each pass operates on document fragments, keyed by the digest of the full text and the fragment's offset in it.
_FRAGMENT_KEY_COLUMNS = ["digest", "origin"]

_SEGMENTS_SCHEMA = (
    "digest binary, origin int, start int, anchor int, end int, echo int, hash long"
)
_MATCHES_SCHEMA = "digest binary, start int, end int, origin int, text binary"

# Each pass divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 20

_SORT_CHUNK_BYTES = 1536 * 1024


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_size: int = 128
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, whether in other rows, duplicate rows or the same text, and they may overlap.
    Matches never cross text boundaries. ``removed_spans`` lists the merged byte ranges that were removed, and
    ``kept_bytes`` holds the exact remainder. ``text`` is set to that remainder, with partial characters replaced by
    U+FFFD. Null texts stay null, and ids are ignored. ``group_size`` is the approximate maximum number of suffixes
    sorted together and does not affect the result.
    """
    if min_bytes < 1 or group_size < 4:
        raise ValueError("min_bytes must be at least 1 and group_size at least 4")
    texts_df = docs.select(
        corpus.text_digest(), lit(0), corpus.sanitized_text().cast("binary")
    ).toDF(*_FRAGMENT_KEY_COLUMNS, "text")
    with StagingTables() as staging:
        pass_results, n_positions = [], min_bytes - min_bytes // 5
        pending_df = texts_df.where(length("text") >= min_bytes)
        while not pass_results or not pending_df.isEmpty():
            pass_results.append(
                _find_repeated_ranges(
                    pending_df,
                    min_bytes,
                    min_bytes - n_positions + 1,
                    group_size,
                    staging,
                )
            )
            pending_df = (
                pass_results[-1]
                .where("text IS NOT NULL")
                .select(*_FRAGMENT_KEY_COLUMNS, "text")
            )
            n_positions = max(n_positions // _NARROWING_FACTOR, 1)

        # The passes treat identical texts as one, so whole-text duplicates are counted separately here.
        text_counts_df = texts_df.groupBy(
            "digest", lit(0).alias("start"), length("text").alias("end")
        ).count()
        matches_df = reduce(DataFrame.union, pass_results).select(
            "digest", "start", "end", lit(1)
        )
        span = when(col("end") - col("start") >= min_bytes, struct("start", "end"))
        removals_df = materialize(
            text_counts_df.where("count > 1")
            .union(matches_df.where("end > start"))
            .groupBy("digest")
            .agg(
                F.max("count").alias("n_rows"),
                spans.merged(collect_list(span)).alias("runs"),
            )
        )

    removed_spans = spans.empty_if_null(col("runs"))
    joined_df = salted_join(
        corpus.wrap_rows(docs, corpus.text_digest()), removals_df, ["digest"], "left"
    )
    output_columns = {
        "text": array_join(transform("parts", make_valid_utf8), ""),
        "kept_bytes": array_join("parts", "").cast("binary"),
        "removed_spans": removed_spans,
    }
    return corpus.unwrap_rows(
        joined_df.withColumn(
            "parts", spans.remaining_parts(corpus.wrapped_text(), removed_spans)
        ),
        output_columns,
    )


def _find_repeated_ranges(
    texts_df: DataFrame,
    window: int,
    anchor_bytes: int,
    group_size: int,
    output_staging: StagingTables,
) -> DataFrame:
    """Run one deduplication pass.

    Return a row for each segment that has a duplicate range (``start``, ``end``) or is carried over (``text``).
    """
    with StagingTables() as staging:
        segment_fn = partial(_list_segments, window=window, anchor_bytes=anchor_bytes)
        segments_df = staging.store(map_chunks(texts_df, segment_fn, _SEGMENTS_SCHEMA))
        repeated_anchors_df = staging.store(
            segments_df.groupBy("hash")
            .agg(count("*").alias("n_rows"), F.max("echo").alias("echo"))
            .where("n_rows > 1 OR echo > 0")
            .select(
                "hash", "n_rows", ceil(col("n_rows") / group_size).alias("n_groups")
            )
        )
        candidates_df = (
            salted_join(segments_df, repeated_anchors_df, ["hash"])
            .groupBy(*_FRAGMENT_KEY_COLUMNS)
            .agg(
                collect_set(
                    struct("hash", "n_groups", "start", "anchor", "end", "echo")
                ).alias("segments")
            )
        )
        distinct_texts_df = texts_df.groupBy(*_FRAGMENT_KEY_COLUMNS).agg(
            first("text").alias("text")
        )
        segment_bytes_df = (
            join_large(
                distinct_texts_df, staging.store(candidates_df), _FRAGMENT_KEY_COLUMNS
            )
            .select(
                *_FRAGMENT_KEY_COLUMNS,
                inline_outer(bind_once(col("text"), _segments_with_bytes)),
            )
            .withColumns(
                {
                    "origin": col("origin") + col("start"),
                    "anchor": col("anchor") - col("start"),
                }
            )
            .withColumn(
                "group",
                pmod(xxhash64(*_FRAGMENT_KEY_COLUMNS, "n_groups"), col("n_groups")),
            )
            .drop("start", "end")
        )
        match_fn = partial(_match_segments, window=window)
        return output_staging.store(
            map_groups(
                segment_bytes_df,
                ["hash", "group"],
                match_fn,
                _MATCHES_SCHEMA,
                _SORT_CHUNK_BYTES,
            )
        )


def _segments_with_bytes(text: Column) -> Column:
    def with_bytes(segment: Column) -> Column:
        return segment.withField(
            "text",
            substring(text, segment["start"] + 1, segment["end"] - segment["start"]),
        )

    return transform("segments", with_bytes)


def _list_segments(
    chunk: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    rows, *positions, hashes = find_segments(
        *ragged.flat_bytes(chunk["text"]), window, anchor_bytes
    )
    return pa.record_batch(
        {
            **{name: chunk[name].take(rows) for name in _FRAGMENT_KEY_COLUMNS},
            **{
                name: values.astype(np.int32)
                for name, values in zip(["start", "anchor", "end", "echo"], positions)
            },
            "hash": hashes.view(np.int64),
        }
    )


def _match_segments(
    chunk: pa.RecordBatch, group_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Find each segment's duplicate byte range and select the segments to carry over to the next pass.

    Every window of a segment contains its anchor, so the duplicate windows form one contiguous range around it.
    """
    data, offsets = ragged.flat_bytes(chunk["text"])
    bytes_before = chunk["anchor"].to_numpy()
    repeat_lengths = chunk["echo"].to_numpy()
    anchors = offsets[:-1] + bytes_before
    bytes_after = np.diff(offsets) - bytes_before
    forward_array = Suffixes(data, anchors, bytes_after).sort(group_offsets)
    backward_array = Suffixes(data[::-1], len(data) - anchors, bytes_before).sort(
        group_offsets
    )

    def get_context_ids(left: int | np.ndarray, right: int | np.ndarray) -> np.ndarray:
        return backward_array.classes(left) * (len(chunk) + 1) + forward_array.classes(
            right
        )

    _, unique_indices, inverse_indices, counts = np.unique_all(
        get_context_ids(bytes_before, bytes_after)
    )
    is_full_match = (counts[inverse_indices] > 1) | (repeat_lengths > 0)
    left_extent = bytes_before * is_full_match
    right_extent = (bytes_after + repeat_lengths) * is_full_match

    max_left = backward_array.longest_matches[unique_indices]
    max_right = forward_array.longest_matches[unique_indices]
    for left in range(max(window - max_right.max(), 0), max_left.max() + 1):
        candidates = unique_indices[(max_left >= left) & (max_right >= window - left)]
        if len(candidates) > 1:
            duplicates = candidates[
                ragged.is_duplicated(get_context_ids(left, window - left)[candidates])
            ]
            left_extent[duplicates] = np.maximum(left_extent[duplicates], left)
            right_extent[duplicates] = np.maximum(
                right_extent[duplicates], window - left
            )

    is_carried_over = np.zeros(len(chunk), bool)
    is_carried_over[unique_indices] = chunk["n_groups"].to_numpy()[unique_indices] > 1
    anchor_doc_offsets = chunk["origin"].to_numpy() + bytes_before
    columns = {
        "digest": chunk["digest"],
        "start": (anchor_doc_offsets - left_extent).astype(np.int32),
        "end": (anchor_doc_offsets + right_extent).astype(np.int32),
        "origin": chunk["origin"],
        "text": chunk["text"].take(
            pa.array(np.arange(len(chunk)), mask=~is_carried_over)
        ),
    }
    return pa.record_batch(columns).filter(is_carried_over | (right_extent > 0))
