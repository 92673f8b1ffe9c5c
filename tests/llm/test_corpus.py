"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from feedweir.llm import corpus, ragged, spans
from feedweir.llm.batches import map_groups
from feedweir.session import temporary_settings
from tests.helpers import assert_same_rows, create_df, collect_rows


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 3000, 1, 12).selectExpr("id", "IF(id % 3 > 0, -1, id) AS key")
    lookup = (
        df.groupBy("key")
        .agg(count("*").alias("n_rows"), F.min("id").alias("first"))
        .where("key < 9")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = corpus.salted_join(df, lookup, ["key"], "left", max_rows=100)
        actual = collect_rows(joined.select("id", "first", spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in actual],
        [(n, 1 if n % 3 else n if n < 9 else None) for n in range(3000)],
    )
    assert len({partition_id for _, first, partition_id in actual if first == 1}) > 3


def test_unwrap_rows_replaces_columns_case_insensitively(spark):
    wrapped = corpus.wrap_rows(
        create_df(spark, [(1, "old", "x")], "doc_id BIGINT, Score STRING, row STRING")
    )
    result = corpus.unwrap_rows(wrapped, {"score": lit(0.5), "new": lit(2)})
    assert (result.columns, collect_rows(result)) == (
        ["doc_id", "score", "row", "new"],
        [(1, 0.5, "x", 2)],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert collect_rows(
        spark.sql("SELECT string(X'61FF62') AS text").select(corpus.sanitized_text())
    ) == [("a\ufffdb",)]


def test_span_merge_and_removal_handle_nested_adjacent_and_disjoint_spans(spark):
    input_spans = [
        {"start": a, "end": b} for a, b in [(7, 8), (0, 5), (1, 2), (5, 6), (1, 2)]
    ]
    merged = create_df(
        spark, [("0123456789", input_spans)], f"text STRING, spans {spans.SPANS_TYPE}"
    ).withColumn("runs", spans.merged(col("spans")))
    result = merged.select(
        "runs",
        spans.covered_bytes(merged.runs),
        spans.remaining_parts(merged.text, merged.runs),
    )
    assert collect_rows(result) == [
        ([{"start": 0, "end": 6}, {"start": 7, "end": 8}], 7, ["", "6", "89"])
    ]


def test_map_groups_does_not_split_groups_across_chunks(spark):
    def count_rows(chunk, offsets):
        return pa.record_batch(
            {"key": chunk["key"].take(offsets[:-1]), "n": np.diff(offsets)}
        )

    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key", "'four' AS text")
    assert_same_rows(
        map_groups(df, ["key"], count_rows, "key long, n long", 10),
        [(n, 2 * n + 1) for n in range(10)],
    )


def test_bounded_slices_respect_limits_and_isolate_oversized_rows():
    offsets = ragged.lengths_to_offsets([2, 2, 9, 0, 0, 0, 0, 1])
    assert [(s.start, s.stop) for s in ragged.bounded_slices(offsets, 4, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]
