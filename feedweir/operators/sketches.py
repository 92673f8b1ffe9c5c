"""Approximate distinct counts and percentiles using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

# 2 ** 14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_LOG2_REGISTERS = 14

# A quantile's rank error is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 5000


def distinct_summaries(
    df: DataFrame, group_column: str, **sketch_columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and one HyperLogLog sketch per named column list in ``sketch_columns``."""
    # Hash first to combine multiple columns and to count the empty string, which a sketch would skip.
    sketches = [
        hll_sketch_agg(xxhash64(*sketch_columns[name]), _LOG2_REGISTERS).alias(name)
        for name in sketch_columns
    ]
    return df.groupBy(group_column).agg(count("*").alias("row_count"), *sketches)


def estimate_distinct(sketches_df: DataFrame, group_column: str) -> DataFrame:
    """Estimate distinct counts per group, plus a grand total row in which ``group_column`` is NULL."""
    sketch_names = [
        field.name
        for field in sketches_df.schema
        if isinstance(field.dataType, BinaryType)
    ]
    total_df = sketches_df.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_names),
    )
    combined_df = sketches_df.unionByName(total_df, allowMissingColumns=True)
    return combined_df.select(
        group_column,
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_names),
    )


def estimate_percentiles(
    df: DataFrame, group_column: str, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and an ``estimate`` (always one of the group's values) per group and ``pct``."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(group_column)
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            group_column, "row_count", posexplode("estimates").alias("nth", "estimate")
        )
        .select(
            group_column,
            get(lit(list(percents)), "nth").alias("pct"),
            "row_count",
            "estimate",
        )
    )
