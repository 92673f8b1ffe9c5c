"""Detect runs of readings reported in Fahrenheit or with missing minus signs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    map_from_entries,
    median,
    month,
    struct,
)

from feedweir.climate.series import station_date_window, join_stations

# Plausible range of daily means in Fahrenheit, which also covers the Celsius range.
PLAUSIBLE_RANGE_ANY_UNIT = (-130, 140)

# Floating-point tolerance for comparing computed temperatures.
_TOLERANCE = 1e-9

_CORRECTIONS = {"fahrenheit": "(temp - 32) / 1.8D", "sign": "0 - temp"}


def find_unit_errors(
    days: DataFrame,
    trusted_days: DataFrame,
    min_excess: float = 10,
    min_days: int = 3,
    max_mae: float = 5,
) -> DataFrame:
    """Return the days in each faulty run, with the run's ``fault`` and date range and each day's ``corrected_temp``.

    A day's normal is its station's median for the calendar month in ``trusted_days``. A run is at least
    ``min_days`` successive observations that are all more than ``min_excess`` above their normals. The correction
    with the lowest mean absolute error is applied; runs where that error still exceeds ``max_mae`` are omitted.
    """
    normals = (
        trusted_days.groupBy("id", month("obs_date").alias("month"))
        .agg(median("temp").alias("normal"))
        .groupBy("id")
        .agg(map_from_entries(collect_list(struct("month", "normal"))).alias("normals"))
    )
    flagged_days = join_stations(days, normals).selectExpr(
        "id",
        "obs_date",
        "temp",
        "normals[month(obs_date)] AS normal",
        f"coalesce(temp - normal > {min_excess + _TOLERANCE}D, false) AS is_high",
    )
    run_window = Window.partitionBy("id", "stretch")
    mae_columns = {
        name: expr(f"avg(abs({sql} - normal))").over(run_window)
        for name, sql in _CORRECTIONS.items()
    }
    candidates = (
        flagged_days.withColumn(
            "stretch", count_if(~col("is_high")).over(station_date_window())
        )
        .where("is_high")
        .withColumns(
            {
                "day_count": count("*").over(run_window),
                "coldest": F.min("temp").over(run_window),
                **mae_columns,
            }
        )
        .withColumns(
            {
                "first_date": F.min("obs_date").over(run_window),
                "last_date": F.max("obs_date").over(run_window),
            }
        )
    )
    is_sign_error = f"coldest >= -{_TOLERANCE}D AND sign < fahrenheit - {_TOLERANCE}D"
    is_correctable = f"day_count >= {min_days} AND IF({is_sign_error}, sign, fahrenheit) <= {max_mae + _TOLERANCE}D"
    return candidates.where(is_correctable).selectExpr(
        "id",
        "obs_date",
        "temp",
        f"IF({is_sign_error}, 'sign', 'fahrenheit') AS fault",
        f"IF({is_sign_error}, {_CORRECTIONS['sign']}, {_CORRECTIONS['fahrenheit']}) AS corrected_temp",
        "first_date",
        "last_date",
    )
