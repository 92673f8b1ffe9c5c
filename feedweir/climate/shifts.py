"""Detect and correct level shifts in a station's series, such as those caused by a relocation or a new sensor.

Nearby stations share the same weather, so it cancels out in the difference between a station and
its neighbourhood median. A step in that difference is attributed to the station. Change points are
found by binary segmentation with the standard normal homogeneity test (Alexandersson, 1986).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from feedweir.climate.neighbours import Neighbourhoods
from feedweir.climate.series import repartition_by_station, station_months
from feedweir.functions.arrays import array_mean, bind_once
from feedweir.operators.skew import join_lookup
from feedweir.workspace import StagingTables, materialize

# Days further than this from their monthly median are treated as measurement errors.
_MAX_DAY_DEPARTURE = 10

# With only one neighbour, it is ambiguous which of the two stations has shifted.
_MIN_NEIGHBOURS = 2

_LEVELLING_ITERATIONS = 2

# Median absolute difference between successive values of Gaussian noise, in standard deviations.
_MEDIAN_STEP = 0.954
_MIN_NOISE = 0.1

# Outlier threshold for a month, in standard deviations from the rolling median.
_OUTLIER_DEVIATIONS = 5


def find_shifts(
    days: DataFrame,
    neighbourhoods: Neighbourhoods,
    min_shift: float = 1.0,
    min_months: int = 6,
    min_score: float = 6.0,
) -> DataFrame:
    """Return one row per shift: ``id``, ``shift_date`` (first month at the new level) and ``shift`` in degrees.

    A step is significant if it has ``min_months`` compared months on each side and a magnitude of at least
    ``min_shift`` degrees and ``min_score`` standard errors. It is detected against a median that includes the
    station, which is robust to one shifted neighbour, and measured against the neighbours alone.
    Shorter runs of outliers, such as a period reported in other units, are filtered out first.
    """
    with StagingTables() as staging:
        departures = _with_noise(_compute_departures(days, neighbourhoods))
        staged = pending = staging.store(
            _smooth_series(_drop_outlier_months(departures, min_shift, min_months))
        )
        segment_levels = []
        while not segment_levels or not pending.isEmpty():
            segmented = _split_at_best_step(
                repartition_by_station(pending), min_shift, min_months, min_score
            )
            previous, staged = staged, staging.store(segmented)
            final_segments = repartition_by_station(staged.where("NOT was_split"))
            segment_levels.append(
                staging.store(
                    final_segments.groupBy("id", "part").agg(
                        median("difference").alias("level")
                    )
                )
            )
            pending = staged.where("was_split")
            staging.release(previous)
        level_change = col("level") - lag("level").over(
            Window.partitionBy("id").orderBy("part")
        )
        shifts = reduce(DataFrame.union, segment_levels).select(
            "id", col("part").alias("shift_date"), level_change.alias("shift")
        )
        return materialize(shifts.where("shift IS NOT NULL"))


def remove_shifts(days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Adjust every station day to the level of the station's latest segment.

    Adds ``next_shift`` (date of the next shift), ``adjustment`` (sum of all later shifts) and ``adjusted_temp``.
    """
    sorted_shifts = sort_array(collect_list(struct("shift_date", "shift"))).alias(
        "shifts"
    )
    return (
        join_lookup(
            days, materialize(shifts.groupBy("id").agg(sorted_shifts)), ["id"], "left"
        )
        .selectExpr(
            "id",
            "obs_date",
            "temp",
            "filter(shifts, entry -> entry.shift_date > obs_date) AS later",
        )
        .selectExpr(
            "id",
            "obs_date",
            "temp",
            "get(later, 0).shift_date AS next_shift",
            "coalesce(aggregate(later, 0D, (total, entry) -> total + entry.shift), 0) AS adjustment",
            "temp + adjustment AS adjusted_temp",
        )
    )


def _compute_departures(days: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Compute each station month's ``departure`` from the local median and ``difference`` from the neighbour median.

    A median polish first removes each station's typical offset. Otherwise the medians would jump
    whenever a warm or cold site starts or stops reporting.
    """
    inlier_temps = expr(
        f"filter(temps, temp -> abs(temp - temps[int(size(temps) / 2)]) <= {_MAX_DAY_DEPARTURE})"
    )
    months = (
        station_months(days, sort_array(collect_list("temp")).alias("temps"))
        .withColumn("usual", inlier_temps)
        .select(
            "id",
            expr("make_date(year, month, 1) AS month"),
            array_mean("usual").alias("level"),
        )
    )
    offset = expr("median(IF(neighbours > 0, level - local_median, NULL))").over(
        Window.partitionBy("id")
    )
    for _ in range(_LEVELLING_ITERATIONS):
        with_medians = neighbourhoods.with_block_medians(months, "month", "level")
        months = with_medians.select(
            "id", "month", (col("level") - zeroifnull(offset)).alias("level")
        )
    return (
        neighbourhoods.with_block_medians(months, "month", "level")
        .where(f"neighbours >= {_MIN_NEIGHBOURS}")
        .selectExpr(
            "id",
            "month",
            "level - local_median AS departure",
            "level - neighbour_median AS difference",
        )
    )


def _with_noise(departures: DataFrame) -> DataFrame:
    """Add each station's ``noise``, estimated from month-to-month differences to be robust to level shifts."""
    station_window = Window.partitionBy("id")
    deltas = departures.withColumn(
        "move",
        col("departure") - lag("departure").over(station_window.orderBy("month")),
    )
    noise = median(F.abs("move")).over(station_window) / _MEDIAN_STEP
    return deltas.withColumn("noise", greatest(noise, lit(_MIN_NOISE))).drop("move")


def _drop_outlier_months(
    series: DataFrame, min_shift: float, min_months: int
) -> DataFrame:
    """Drop months that are far from the rolling median, which only follows persistent level shifts.

    At the ends of a series the window slides inwards instead of shrinking, so it stays robust to outliers there too.
    """
    station_window = Window.partitionBy("id")
    window_size = 2 * min_months - 1
    ordered_window = station_window.orderBy("month")
    windowed = series.select(
        "*",
        collect_list("departure")
        .over(ordered_window.rowsBetween(1 - window_size, window_size - 1))
        .alias("nearby"),
        least(row_number().over(ordered_window), lit(window_size)).alias("own_place"),
    )
    start_sql = f"greatest(least(own_place - {min_months - 1}, size(nearby) - {window_size - 1}), 1)"
    rolling_median = bind_once(
        expr(f"sort_array(slice(nearby, {start_sql}, {window_size}))"),
        lambda a: a[shiftright(size(a), 1)],
    )
    threshold = greatest(_OUTLIER_DEVIATIONS * col("noise"), lit(min_shift))
    return windowed.where(F.abs(col("departure") - rolling_median) <= threshold).select(
        *series.columns
    )


def _smooth_series(series: DataFrame) -> DataFrame:
    """Apply a 3-point rolling median, which removes spikes but keeps steps, and initialise one ``part`` per station."""
    station_window = Window.partitionBy("id")
    ordered_window = station_window.orderBy("month")
    windowed = series.select(
        "*",
        lag("departure").over(ordered_window).alias("before"),
        lead("departure").over(ordered_window).alias("after"),
    )
    median_sql = "sort_array(array(coalesce(before, after), departure, coalesce(after, before)))[1]"
    return windowed.select(
        "id",
        "month",
        "difference",
        expr(f"coalesce({median_sql}, departure) AS departure"),
        "noise",
        F.min("month").over(station_window).alias("part"),
    )


def _split_at_best_step(
    series: DataFrame, min_shift: float, min_months: int, min_score: float
) -> DataFrame:
    """Split each segment (``part``, keyed by its first month) at its highest-scoring significant step, if any."""
    segment_window = Window.partitionBy("id", "part")
    preceding_window = segment_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = series.select(
        "*",
        count("*").over(preceding_window).alias("n_before"),
        F.sum("departure").over(preceding_window).alias("sum_before"),
        count("*").over(segment_window).alias("n"),
        F.sum("departure").over(segment_window).alias("total"),
    )
    magnitude_sql = (
        "abs((total - sum_before) / (n - n_before) - try_divide(sum_before, n_before))"
    )
    score_sql = f"{magnitude_sql} * sqrt(n_before * (n - n_before) / n) / noise"
    is_significant = f"least(n_before, n - n_before) >= {min_months} AND {magnitude_sql} >= {min_shift} AND {score_sql} >= {min_score}"
    best_split = expr(
        f"max(IF({is_significant}, struct({score_sql} AS score, month), NULL))"
    ).over(segment_window)
    return sums.withColumn("best", best_split).selectExpr(
        "id",
        "month",
        "difference",
        "departure",
        "noise",
        "IF(month >= best.month, best.month, part) AS part",
        "best IS NOT NULL AS was_split",
    )
