"""Train a classifier on reviewed readings to estimate the probability that a stored reading is wrong."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    date_add,
    expr,
    lit,
    make_date,
    when,
)

from feedweir import files
from feedweir.climate.series import (
    has_plausible_value,
    has_valid_date,
    aggregate_station_days,
)
from feedweir.operators.skew import join_large, join_lookup, reduce_by, task_count
from feedweir.workspace import materialize

# Offsets of the surrounding days used as context for a reading.
_NEARBY_DAY_OFFSETS = {"two_before": -2, "before": -1, "after": 1, "two_after": 2}

# Features that indicate a wrong value. Each defaults to 0 when its context is missing and is clipped
# at the limit, since larger values add no information.
_FEATURE_LIMIT = 3
_FEATURES = {
    "implausible": "double(NOT is_plausible)",
    "from_median": "abs(value - median) / 10",
    "from_median_in_spreads": "abs(value - median) / (2 * spread + 2)",
    "from_nearest_day": "least(abs(value - before), abs(value - after)) / 10",
    "equal_days": " + ".join(
        f"int(double(value) <=> {name})" for name in _NEARBY_DAY_OFFSETS
    ),
    "fits_with_other_sign": "double(abs(value + median) + 2 < abs(value - median))",
}
_DEFAULT_COEFFICIENTS = (-3.0, [1.0] * len(_FEATURES))


class ScoredReviews(NamedTuple):
    """Review scores and their AUC. ``held_out_auc`` is None unless the held-out set contains both classes."""

    scores: DataFrame
    held_out_auc: float | None

    def save(self, folder: str) -> DataFrame:
        """Write the ``scores`` as Parquet with ``quality.json`` beside them, and return them as stored."""
        spark = self.scores.sparkSession
        self.scores.write.parquet(f"{folder}/scores")
        files.write_text_atomic(
            spark,
            f"{folder}/quality.json",
            json.dumps({"held_out_auc": self.held_out_auc}),
        )
        return spark.read.schema(self.scores.schema).parquet(f"{folder}/scores")


def score_reviews(
    reviews: DataFrame, readings: DataFrame, held_out: Column
) -> ScoredReviews:
    """Assign each review a ``score`` from 0 to 1 by logistic regression on how well its reading fits the station.

    Features use only the readings and training excludes held-out reviews, so held-out labels cannot
    leak into the scores. Falls back to equal weights unless the training set contains both classes.
    """
    features = materialize(
        _build_features(reviews.withColumn("held_out", held_out), readings)
    )
    labelled = features.where("suspect IS NOT NULL").selectExpr(
        "*", "double(suspect) AS label"
    )
    num_classes_by_split = dict(
        labelled.groupBy("held_out").agg(count_distinct("suspect")).collect()
    )

    intercept, weights = (
        _fit_logistic_regression(labelled.where("NOT held_out"))
        if num_classes_by_split.get(False) == 2
        else _DEFAULT_COEFFICIENTS
    )
    log_odds_sql = " + ".join(
        [
            f"{intercept!r}D",
            *(f"{weight!r}D * {name}" for weight, name in zip(weights, _FEATURES)),
        ]
    )
    score = expr(f"1 / (1 + exp(-({log_odds_sql})))").alias("score")

    auc = None
    if num_classes_by_split.get(True) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(labelled.where("held_out").select("label", score))
    return ScoredReviews(features.select("review_id", "held_out", score), auc)


def _fit_logistic_regression(labelled: DataFrame) -> tuple[float, list[float]]:
    """Return the intercept and weights, bounded at zero because correlated features would make some negative."""
    lower_bounds = Matrices.dense(1, len(_FEATURES), [0.0] * len(_FEATURES))
    regression = LogisticRegression(
        regParam=0.001, maxIter=50, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    )
    model = regression.fit(
        labelled.select("label", array_to_vector(array(*_FEATURES)).alias("features"))
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _monthly_climate(readings: DataFrame) -> DataFrame:
    """Compute the ``median`` and interquartile range (``spread``) per station and calendar month."""

    def sum_bin_counts(values: DataFrame) -> DataFrame:
        return values.groupBy("id", "month", "tenth").agg(F.sum("n").alias("n"))

    # Rounding plausible values to tenths leaves at most 1,501 bins, which bounds the exact percentile's memory use.
    values = readings.where(has_plausible_value()).selectExpr(
        "id", "month", "int(rint(value * 10)) AS tenth"
    )
    return (
        reduce_by(values.withColumn("n", lit(1)), ["id"], sum_bin_counts, readings)
        .groupBy("id", "month")
        .agg(expr("percentile(tenth, array(0.25, 0.5, 0.75), n)").alias("tenths"))
        .selectExpr(
            "id",
            "month",
            "tenths[1] / 10 AS median",
            "(tenths[2] - tenths[0]) / 10 AS spread",
        )
    )


def _build_features(reviews: DataFrame, readings: DataFrame) -> DataFrame:
    climatology = materialize(_monthly_climate(readings))
    num_partitions = task_count(readings)
    reading_date = when(has_valid_date(), make_date("year", "month", "day"))
    dated_reviews = reviews.withColumns(
        {"reviewed": reading_date, "is_plausible": has_plausible_value()}
    )
    offsets_sql = ", ".join(map(str, _NEARBY_DAY_OFFSETS.values()))
    lookup_dates = (
        dated_reviews.select("id", "reviewed")
        .distinct()
        .selectExpr("*", f"explode(array({offsets_sql})) AS shift")
        .withColumn("obs_date", date_add("reviewed", "shift"))
    )
    join_keys = ["id", "obs_date"]
    nearby_temps = materialize(
        join_large(
            lookup_dates.repartition(num_partitions, *join_keys),
            aggregate_station_days(readings).repartition(num_partitions, *join_keys),
            join_keys,
        )
        .repartition(num_partitions, "id", "reviewed")
        .groupBy("id", "reviewed")
        .agg(
            *(
                expr(f"max(temp) FILTER (WHERE shift = {offset})").alias(name)
                for name, offset in _NEARBY_DAY_OFFSETS.items()
            )
        )
    )
    enriched = join_lookup(
        join_lookup(dated_reviews, climatology, ["id", "month"], "left"),
        nearby_temps,
        ["id", "reviewed"],
        "left",
    )
    features = (
        f"least(coalesce(double({sql}), 0), {_FEATURE_LIMIT}) AS {name}"
        for name, sql in _FEATURES.items()
    )
    return enriched.selectExpr("review_id", "held_out", "suspect", *features)
