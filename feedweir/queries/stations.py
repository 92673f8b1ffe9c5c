"""Quality control and climate statistics over the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.climate import (
    anomalies,
    copies,
    faults,
    seasons,
    series,
    shifts,
    spells,
    suspects,
    units,
    zones,
)
from feedweir.climate.neighbours import Neighbourhoods
from feedweir.sources.tables import read_with_bounded_splits, read_table
from feedweir.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# Daily values are correlated over shorter distances than monthly means.
_DAILY_RADIUS_KM = 50
_MONTHLY_RADIUS_KM = 75


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive to one temperature per station and valid calendar date."""
    return series.aggregate_station_days(_read_archive(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's completeness and longest gap to guide backfill requests."""
    return series.coverage(daily_series(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for missing days in gaps of up to three days."""
    return series.interpolate_gaps(daily_series(spark, data_dir))


def yearly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature, coldest and warmest day, and days below freezing per station and year."""
    return series.yearly_summary(daily_series(spark, data_dir))


def spikes_and_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-day spikes and stuck-sensor flatlines."""
    return faults.sensor_faults(daily_series(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station days that deviate by more than 10 degrees from the median of stations within 50 km."""
    return faults.neighbour_outliers(
        daily_series(spark, data_dir),
        _build_neighbourhoods(spark, data_dir, _DAILY_RADIUS_KM),
    )


def clipped_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible range per station and calendar month by clipping outliers until none remain."""
    return faults.clipped_bounds(daily_series(spark, data_dir))


def convert_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ledger temperatures entered in Fahrenheit or without a minus sign, with corrected values."""
    ledger_df = read_with_bounded_splits(spark, data_dir, "ledger_readings")
    ledger_daily_df = series.aggregate_station_days(
        ledger_df, plausible=units.PLAUSIBLE_RANGE_ANY_UNIT
    )
    return units.find_unit_errors(ledger_daily_df, daily_series(spark, data_dir))


def warm_and_cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days in the warmest or coldest decile for their station and month."""
    return spells.find_extreme_spells(daily_series(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly means and their anomalies relative to its calendar-month normals."""
    return anomalies.monthly_anomalies(daily_series(spark, data_dir))


def gridded_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly anomalies on a five-degree grid so that dense station networks do not dominate a map."""
    return anomalies.grid_means(
        monthly_anomalies(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def yearly_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly temperature index across stations with different reporting periods and climates."""
    return anomalies.fit_yearly_index(daily_series(spark, data_dir))


def copied_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids that share duplicate months of data to avoid double-counting a site."""
    return copies.find_duplicate_stations(daily_series(spark, data_dir))


def seasonal_station_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual cycle and trend to model expected temperatures."""
    return seasons.fit_seasonal_models(daily_series(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by annual cycle into six zones whose members can share validation bounds."""
    return zones.cluster_zones(daily_series(spark, data_dir))


def suspect_reading_classifier(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a classifier and score every review, including open ones.

    Every fifth day of the month is held out for testing. The scores are saved with the holdout metrics.
    """
    reviews_df = read_table(spark, data_dir, "reading_reviews")
    scored = suspects.score_reviews(
        reviews_df, _read_archive(spark, data_dir), held_out=col("day") % 5 == 0
    )
    log.info("area under the ROC curve on held-out reviews: %s", scored.held_out_auc)
    return scored.save(output_path or create_scratch_dir(spark, "output"))


def station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and size of level shifts relative to neighbours, for checking against station history."""
    return shifts.find_shifts(
        daily_series(spark, data_dir),
        _build_neighbourhoods(spark, data_dir, _MONTHLY_RADIUS_KM),
    )


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station days, with values before a persistent shift adjusted to the post-shift level."""
    daily_df = materialize(daily_series(spark, data_dir).drop("readings"))
    shifts_df = shifts.find_shifts(
        series.repartition_by_station(daily_df),
        _build_neighbourhoods(spark, data_dir, _MONTHLY_RADIUS_KM),
    )
    return shifts.remove_shifts(daily_df, shifts_df)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_bounded_splits(spark, data_dir, "daily_archive")


def _build_neighbourhoods(
    spark: SparkSession, data_dir: str, radius_km: float
) -> Neighbourhoods:
    station_ids_df = _read_archive(spark, data_dir).select("id").distinct()
    return Neighbourhoods.within(
        series.join_stations(station_ids_df, read_table(spark, data_dir, "stations")),
        radius_km,
    )
