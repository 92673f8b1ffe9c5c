"""Reports on rejected lines: breakdowns by sender, consecutive runs within files, and samples by reason."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, xxhash64

from feedweir.functions.sql import identifier, quote
from feedweir.operators.ordered import OrderedGroups
from feedweir.operators.parse import string_value
from feedweir.operators.route import (
    INVALID,
    OK,
    PARSE_ERROR,
    rejected,
    filter_by_status,
)
from feedweir.operators.skew import MAX_GROUP_ROWS
from feedweir.operators.validate import VIOLATION_LABELS
from feedweir.workspace import materialize

# Number of items the frequency sketch tracks per reportable item. The sketch's error is below
# 3.5 * total / tracked items, so this keeps it under a tenth of the reporting threshold.
_SKETCH_SIZE_FACTOR = 40


def reject_rates(routed: DataFrame, key: str) -> DataFrame:
    """Return the line count, reject rate and most frequent violation for each string value of ``key``.

    Lines without a string value form the NULL group. Ties are broken by pointer, then keyword, ascending.
    """
    violation_counts = (
        routed.selectExpr(
            f"{string_value(key)} AS sender",
            "status",
            "posexplode_outer(violations) AS (nth, fault)",
        )
        .selectExpr(
            "sender",
            "status",
            "coalesce(nth, 0) = 0 AS counts_line",
            "fault.pointer",
            "fault.keyword",
        )
        .groupBy("sender", "pointer", "keyword")
        .agg(
            count("*").alias("violations"),
            count_if("counts_line").alias("lines"),
            expr(f"count_if(counts_line AND status != {quote(OK)})").alias("rejected"),
        )
    )
    top_violation = expr(
        "min(IF(keyword IS NULL, NULL, struct(-violations AS rank, pointer, keyword)))"
    )
    return (
        violation_counts.groupBy("sender")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("rejected").alias("rejected"),
            top_violation.alias("top"),
        )
        .selectExpr(
            f"sender AS {identifier(key)}",
            "line_count",
            "rejected",
            "rejected / line_count AS reject_rate",
            "top.pointer AS top_pointer",
            "top.keyword AS top_keyword",
        )
    )


def frequent_reject_values(
    routed: DataFrame, key: str, min_support: float = 0.01
) -> DataFrame:
    """Return the string values of ``key`` found in at least ``min_support`` of the invalid lines that have one.

    Counts come from a fixed-size sketch, which avoids a shuffle by value. There are no false
    negatives, but values slightly below the threshold may also be reported.
    """
    k = math.ceil(2 / min_support)
    top_k = f"approx_top_k(sender, {k}, {k * _SKETCH_SIZE_FACTOR})"
    return (
        filter_by_status(routed, INVALID)
        .selectExpr(f"{string_value(key)} AS sender")
        .where("sender IS NOT NULL")
        .selectExpr(f"{top_k} AS top", "count(*) AS total")
        .selectExpr("inline(top)", "total")
        .where(f"count >= 0.9 * {min_support} * total")
        .selectExpr(f"item AS {identifier(key)}", "count AS invalid_lines")
    )


def reject_bursts(
    routed: DataFrame, min_lines: int = 5, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find runs of at least ``min_lines`` consecutive rejected lines within each file.

    Uses gaps and islands: rejected lines are in the same run if the same number of accepted lines precede them.
    """
    is_ok = col("status") == OK
    statuses = materialize(routed.select("source_file", "line_id", "status"))
    with_run_ids = OrderedGroups.of(
        statuses, ["source_file"], ["line_id"], max_rows
    ).with_count_before("run", is_ok)
    return (
        rejected(with_run_ids.rows)
        .groupBy("source_file", "run")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count("*").alias("line_count"),
            count_if(col("status") == PARSE_ERROR).alias("malformed"),
        )
        .where(col("line_count") >= min_lines)
        .drop("run")
    )


def sample_by_reason(routed: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` rejected lines per reason, adding each reason's total as ``population``.

    The lines with the smallest hashes are selected, so the sample is independent of input order
    and partitioning, and each task shuffles only its local top ``size`` lines per reason.
    """
    reasons = f"coalesce({VIOLATION_LABELS}, array(status))"
    candidates = materialize(
        rejected(routed).selectExpr(f"explode({reasons}) AS reason", "line_id", "raw")
    )
    window = Window.partitionBy("reason").orderBy(
        xxhash64(lit(seed), "reason", "line_id"), "line_id"
    )
    sampled = (
        candidates.withColumn("nth", row_number().over(window))
        .where(col("nth") <= size)
        .drop("nth")
    )
    return sampled.join(
        candidates.groupBy("reason").agg(count("*").alias("population")), "reason"
    )
