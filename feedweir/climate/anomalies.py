"""Temperature anomalies per station, per grid cell, and as a yearly index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    get,
    inline,
    struct,
    when,
    zeroifnull,
)

from feedweir.climate.neighbours import placed_stations
from feedweir.climate.series import FIRST_YEAR, join_stations, station_months
from feedweir.functions.arrays import array_mean
from feedweir.functions.sql import double_array
from feedweir.workspace import materialize


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """Compute monthly anomalies against the station's calendar-month mean; NULL if only one year has that month."""
    month_window = Window.partitionBy("id", "month")
    normal = when(
        count("*").over(month_window) > 1, avg("mean_temp").over(month_window)
    )
    return (
        station_months(days)
        .withColumn("normal_temp", normal)
        .selectExpr("*", "mean_temp - normal_temp AS anomaly")
    )


def grid_means(
    anomalies: DataFrame, stations: DataFrame, degrees: int = 5
) -> DataFrame:
    """Average anomalies per month and grid cell, keyed by the cell's south-west corner.

    The north pole is assigned to the cell south of it, and longitude 180 wraps to -180.
    """
    cells = placed_stations(stations).selectExpr(
        "id",
        f"int(floor(least(floor(lat), 89) / {degrees}) * {degrees}) AS cell_lat",
        f"int(floor(IF(lon = 180, -180, floor(lon)) / {degrees}) * {degrees}) AS cell_lon",
    )
    return (
        join_stations(anomalies.where("anomaly IS NOT NULL"), cells)
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(count("*").alias("stations"), avg("anomaly").alias("mean_anomaly"))
    )


def fit_yearly_index(days: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit year effects and a baseline per station and calendar month by alternating least squares.

    The yearly values for each baseline are collected into one row up front. Each iteration is then a
    single scan that fits the baselines row by row and averages the residuals by year. Only the year
    effects (at most 8,100) are carried between iterations.
    """
    months = collect_list(struct("year", "mean_temp")).alias("months")
    series = materialize(station_months(days).groupBy("id", "month").agg(months))

    def update_year_effects(effects: dict[int, float]) -> DataFrame:
        years = range(FIRST_YEAR, max(effects, default=0) + 1)
        effect_lookup = expr(double_array(effects.get(year, 0.0) for year in years))
        baseline = array_mean(
            "months",
            lambda m: m.mean_temp - zeroifnull(get(effect_lookup, m.year - FIRST_YEAR)),
        )
        return (
            series.withColumn("baseline", baseline)
            .select(inline("months"), "baseline")
            .groupBy("year")
            .agg(
                count("*").alias("station_months"),
                expr("avg(mean_temp - baseline)").alias("year_effect"),
            )
        )

    yearly_index = update_year_effects({})
    for _ in range(iterations - 1):
        yearly_index = update_year_effects(
            {row.year: row.year_effect for row in yearly_index.collect()}
        )
    return yearly_index
