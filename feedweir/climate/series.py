"""Build and summarise a clean daily time series per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    month,
    year,
)

from feedweir.functions.dates import days_in_month
from feedweir.operators.skew import MAX_GROUP_ROWS, reduce_by, task_count

FIRST_YEAR, LAST_YEAR = 1900, 9999

# Plausible range of daily means in Celsius; values outside it are sentinel codes or use other units.
MIN_TEMP, MAX_TEMP = -90, 60

# Minimum number of station days for a reliable monthly mean.
MIN_MONTH_DAYS = 20


def has_valid_date() -> Column:
    return expr(
        f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND day BETWEEN 1 AND {days_in_month('year', 'month')}"
    )


def has_invalid_day() -> Column:
    """Return a predicate matching rows with a valid month but an out-of-range day."""
    return expr(
        f"month BETWEEN 1 AND 12 AND day NOT BETWEEN 1 AND {days_in_month('year', 'month')}"
    )


def has_plausible_value(
    min_value: float = MIN_TEMP, max_value: float = MAX_TEMP
) -> Column:
    return expr(f"value BETWEEN {min_value}F AND {max_value}F")


def station_date_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("obs_date")


def aggregate_station_days(
    readings: DataFrame,
    max_rows: int = MAX_GROUP_ROWS,
    plausible: tuple[float, float] = (MIN_TEMP, MAX_TEMP),
) -> DataFrame:
    """Compute ``temp`` (mean of distinct plausible values) and a ``readings`` count per ``id`` and valid ``obs_date``.

    Readings are shuffled once by station, with the partition count scaled to the input size. Downstream per-station
    aggregations, windows and joins reuse that partitioning. A skewed station with more than ``max_rows`` readings is
    first pre-aggregated to days across all tasks, so no single task receives all of its raw readings.
    """
    valid_readings = readings.where(
        col("id").isNotNull() & has_valid_date() & has_plausible_value(*plausible)
    ).selectExpr(
        "id",
        "make_date(year, month, day) AS obs_date",
        "double(value) AS temp",
        "1L AS readings",
    )
    return reduce_by(
        valid_readings, ["id"], _aggregate_daily_values, readings, max_rows
    )


def _aggregate_daily_values(values: DataFrame) -> DataFrame:
    reading_count = F.sum("readings").alias("readings")
    distinct_values = values.groupBy("id", "obs_date", "temp").agg(reading_count)
    return distinct_values.groupBy("id", "obs_date").agg(
        avg("temp").alias("temp"), reading_count
    )


def repartition_by_station(stored: DataFrame) -> DataFrame:
    """Repartition stored station days or months by station, into partitions of bounded size."""
    return stored.repartition(task_count(stored), "id")


def join_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Hash-join station days or months to one row per station, shuffling only ``stations`` and avoiding a sort."""
    return df.join(stations.hint("shuffle_hash"), "id")


def station_months(days: DataFrame, *more: Column) -> DataFrame:
    """Compute ``day_count``, ``mean_temp`` and the aggregates in ``more`` for station months with enough days."""
    return (
        days.groupBy(
            "id", year("obs_date").alias("year"), month("obs_date").alias("month")
        )
        .agg(
            expr("int(count(*))").alias("day_count"),
            avg("temp").alias("mean_temp"),
            *more,
        )
        .where(col("day_count") >= MIN_MONTH_DAYS)
    )


def yearly_summary(days: DataFrame) -> DataFrame:
    """Summarise each station year: mean, coldest and warmest day (earliest on ties) and days below zero."""
    return (
        days.groupBy("id", year("obs_date").alias("year"))
        .agg(
            expr("int(count(*))").alias("day_count"),
            avg("temp").alias("mean_temp"),
            expr("min(struct(temp, obs_date))").alias("coldest"),
            expr("min(struct(-temp AS rank, obs_date, temp))").alias("warmest"),
            expr("int(count_if(temp < 0))").alias("freezing_days"),
        )
        .selectExpr(
            "id",
            "year",
            "day_count",
            "mean_temp",
            "coldest.temp AS min_temp",
            "coldest.obs_date AS coldest_date",
            "warmest.temp AS max_temp",
            "warmest.obs_date AS warmest_date",
            "freezing_days",
        )
    )


def coverage(days: DataFrame) -> DataFrame:
    """Compute each station's completeness between its first and last day, and its longest gap."""
    return (
        days.withColumn(
            "gap_start", date_add(lag("obs_date").over(station_date_window()), 1)
        )
        .withColumn("gap", datediff("obs_date", "gap_start"))
        .groupBy("id")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("day_count"),
            expr("count(*) / (datediff(max(obs_date), min(obs_date)) + 1)").alias(
                "completeness"
            ),
            expr("count_if(gap > 0)").alias("gap_count"),
            expr("coalesce(max(gap), 0)").alias("longest_gap"),
            expr(
                "min(IF(gap > 0, struct(-gap AS rank, gap_start), NULL)).gap_start"
            ).alias("longest_gap_start"),
        )
    )


def interpolate_gaps(days: DataFrame, max_gap: int = 3) -> DataFrame:
    """Linearly interpolate an ``estimate`` for each date in a gap of at most ``max_gap`` days.

    Weather varies too much to interpolate longer gaps, so that data must be requested again.
    """
    window = station_date_window()
    intervals = days.select(
        "id",
        col("obs_date").alias("start"),
        "temp",
        (lead("temp").over(window) - col("temp")).alias("change"),
        (datediff(lead("obs_date").over(window), "obs_date") - 1).alias("gap_length"),
    )
    return (
        intervals.where(col("gap_length").between(1, max_gap))
        .selectExpr("*", "explode(sequence(1, gap_length)) AS nth")
        .selectExpr(
            "id",
            "start + nth AS obs_date",
            "temp + change * nth / (gap_length + 1) AS estimate",
            "gap_length",
        )
    )
