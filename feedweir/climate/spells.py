"""Detect heat waves and cold snaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    month,
    rank,
    row_number,
    when,
)


def find_extreme_spells(
    days: DataFrame, percentile: int = 90, min_days: int = 3, min_sample_size: int = 50
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days that are all 'warm' or all 'cold', with their peak.

    A day is warm if at least ``percentile`` percent of the station's days in that calendar month were colder, and
    cold if as many were warmer. Calendar months with fewer than ``min_sample_size`` days are skipped. All steps
    reuse the partitioning of the station days, so no extra shuffle is needed.
    """
    month_window = Window.partitionBy("id", month("obs_date"))
    ranked = days.withColumns(
        {
            "n": count("*").over(month_window),
            "n_colder": rank().over(month_window.orderBy("temp")) - 1,
            "n_up_to": count("*").over(month_window.orderBy("temp")),
        }
    )
    is_warm, is_cold = (
        expr(f"100 * {count_sql} >= {percentile} * n")
        for count_sql in ("n_colder", "(n - n_up_to)")
    )
    kind = when(is_warm, "warm").when(is_cold, "cold")
    extremes = (
        ranked.where(col("n") >= min_sample_size)
        .withColumn("kind", kind)
        .where("kind IS NOT NULL")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days of the same kind.
    run_key = date_sub(
        "obs_date",
        row_number().over(Window.partitionBy("id", "kind").orderBy("obs_date")),
    )
    return (
        extremes.withColumn("run", run_key)
        .groupBy("id", "kind", "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            expr("int(count(*))").alias("day_count"),
            expr("IF(kind = 'warm', max(temp), min(temp))").alias("peak_temp"),
        )
        .where(col("day_count") >= min_days)
        .select("id", "first_date", "last_date", "kind", "day_count", "peak_temp")
    )
