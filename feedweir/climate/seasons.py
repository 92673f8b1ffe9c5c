"""Model each station's annual cycle and long-term trend."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feedweir.climate.series import join_stations

# A 365.25-day year in quarter days. Integer arithmetic avoids rounding errors when comparing phases.
_QUARTER_DAYS_PER_YEAR = 1461

# Maps each predictor to its coefficient column.
_COEFFICIENT_COLUMNS = {
    "years": "trend_per_year",
    "cosine": "cos_weight",
    "sine": "sin_weight",
}


def fit_seasonal_models(days: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``base_temp + trend_per_year * (t - mean t) + a cos(2 pi t) + b sin(2 pi t)`` by least squares.

    ``t`` is in years since 1970. One aggregation computes each station's covariances, and Cramer's rule
    solves its normal equations. The fit is unique if the days cover at least three distinct phases of the
    year; otherwise the coefficients are NULL. ``rmse`` is computed in a second pass over the days, because
    deriving it from the covariances is numerically unstable for a close fit.
    """
    angle_sql = f"2 * pi() * phase / {_QUARTER_DAYS_PER_YEAR}"
    features = days.selectExpr(
        "id",
        "temp",
        f"4 * unix_date(obs_date) / {_QUARTER_DAYS_PER_YEAR} AS years",
        f"pmod(4 * unix_date(obs_date), {_QUARTER_DAYS_PER_YEAR}) AS phase",
        f"cos({angle_sql}) AS cosine",
        f"sin({angle_sql}) AS sine",
    )
    variables = sorted([*_COEFFICIENT_COLUMNS, "temp"])
    pairs = combinations_with_replacement(variables, 2)
    # The sum of (phase - min) * (max - phase) is positive if and only if there are at least three distinct phases.
    phase_spread_sql = "(min(phase) + max(phase)) * sum(phase) - sum(phase * phase) - count(*) * min(phase) * max(phase)"
    moments = features.groupBy("id").agg(
        count("*").alias("day_count"),
        expr(f"{phase_spread_sql} > 0 AS is_unique"),
        *(expr(f"avg({name}) AS mean_{name}") for name in variables),
        *(
            expr(f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}")
            for a, b in pairs
        ),
    )
    coefficients = [
        f"IF(is_unique, try_divide({_determinant_sql(replaced=name)}, {_determinant_sql()}), NULL) AS {coefficient}"
        for name, coefficient in _COEFFICIENT_COLUMNS.items()
    ]
    intercept_sql = (
        "mean_temp - cos_weight * mean_cosine - sin_weight * mean_sine AS base_temp"
    )
    models = moments.where(f"day_count >= {min_days}").selectExpr(
        "id", "day_count", "mean_years", *coefficients, intercept_sql
    )

    prediction_sql = "base_temp + trend_per_year * (years - mean_years) + cos_weight * cosine + sin_weight * sine"
    return (
        join_stations(features, models)
        .groupBy("id", "day_count", "base_temp", *_COEFFICIENT_COLUMNS.values())
        .agg(expr(f"sqrt(avg(pow(temp - ({prediction_sql}), 2)))").alias("rmse"))
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_".join(["cov", *sorted([a, b])])


def _determinant_sql(replaced: str | None = None) -> str:
    """Build SQL for the predictor covariance determinant, using covariances with temp in the ``replaced`` column."""
    columns = ["temp" if name == replaced else name for name in _COEFFICIENT_COLUMNS]
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _COEFFICIENT_COLUMNS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
