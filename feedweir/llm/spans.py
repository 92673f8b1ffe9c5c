"""Merge and remove byte ranges of a text, represented as structs of ``start`` and exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from feedweir.functions.arrays import bind_once

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, there is a gap wherever an end is less than the next start.
    """

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        sort_array(spans["start"]),
        lambda a: bind_once(sort_array(spans["end"]), lambda b: merge_intervals(a, b)),
    )


def empty_if_null(spans: Column) -> Column:
    """Replace null with an empty span array, for rows left unmatched by a left join."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_bytes(merged_spans: Column) -> Column:
    return aggregate(
        merged_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remaining_parts(text: Column, merged_spans: Column) -> Column:
    """Return the substrings before, between and after sorted, disjoint spans. Multi-byte characters may be split."""

    def extract_parts(data: Column) -> Column:
        starts = array_prepend(merged_spans["end"], 0)
        ends = array_append(merged_spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return when(text.isNotNull(), bind_once(text.cast("binary"), extract_parts))
