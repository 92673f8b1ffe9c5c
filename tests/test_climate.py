"""Test climate statistics against brute-force reference implementations, using sample tables and synthetic edge cases."""

import json
import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedweir.climate import copies, seasons, series, suspects, zones
from feedweir.queries import inputs, stations
from feedweir.queries.stations_sql import MONTHLY_ANOMALIES, STATION_DAYS
from feedweir.sources.tables import read_table
from tests.helpers import DAILY_TEMPS_SCHEMA, assert_same_rows, create_df, collect_rows

LOCATIONS_SCHEMA = "id STRING, lat DOUBLE, lon DOUBLE"


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(*row)].append(row)
    return groups


def make_date_range(count, start=date(2000, 1, 1), step=1):
    return [start + timedelta(n * step) for n in range(count)]


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lat_term = math.sin((lat_a - lat_b) / 2)
    lon_term = math.sin((lon_a - lon_b) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(lat_term**2 + math.cos(lat_a) * math.cos(lat_b) * lon_term**2)
        )
    )


def reference_neighbour_stats(days, coords):
    neighbours = {
        a: {b for b in coords if b != a and haversine_km(coords[a], coords[b]) <= 50}
        for a in coords
    }
    for date_rows in grouped(
        (row for row in days if row[0] in coords), lambda _, day, __: day
    ).values():
        for station, day, temp in date_rows:
            yield station, day, temp, [
                value for other, _, value in date_rows if other in neighbours[station]
            ]


@pytest.fixture(scope="module")
def days(duck):
    return [row[:3] for row in duck.sql(STATION_DAYS).fetchall()]


def test_neighbour_check(spark, data_dir, duck, days):
    predicate = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND id IN (SELECT id FROM daily_archive)"
    coords = {
        station: lat_lon
        for station, *lat_lon in duck.sql(
            f"SELECT id, lat, lon FROM stations WHERE {predicate}"
        ).fetchall()
    }
    expected = [
        (station, day, temp, len(neighbour_temps), median(neighbour_temps))
        for station, day, temp, neighbour_temps in reference_neighbour_stats(
            days, coords
        )
        if len(neighbour_temps) >= 2 and abs(temp - median(neighbour_temps)) > 10
    ]
    assert_same_rows(stations.neighbour_check(spark, data_dir), expected)


def test_linear_interpolation_fills_only_short_gaps(spark):
    rows = [
        ("a", date(2000, 2, 27), 0.0),
        ("a", date(2000, 3, 2), 8.0),
        ("a", date(2000, 3, 7), 0.0),
    ]
    filled_df = series.interpolate_gaps(
        create_df(spark, [*rows, ("b", date(2000, 3, 9), 1.0)], DAILY_TEMPS_SCHEMA)
    )
    assert [row[:3] for row in collect_rows(filled_df)] == [
        ("a", *day) for day in zip(make_date_range(3, date(2000, 2, 28)), [2, 4, 6])
    ]


def reference_sigma_clip(days):
    for (station, month), rows in grouped(
        days, lambda station, day, _: (station, day.month)
    ).items():
        temps = np.array([temp for _, _, temp in rows])
        passes = 0
        while not (
            inlier_mask := abs(temps - temps.mean()) <= 3 * temps.std() + 1e-9
        ).all():
            temps, passes = temps[inlier_mask], passes + 1
        yield station, month, len(temps), len(rows) - len(temps), passes, float(
            temps.min()
        ), float(temps.max())


def test_clipped_value_bounds(spark, data_dir, days):
    assert_same_rows(
        stations.clipped_value_bounds(spark, data_dir), reference_sigma_clip(days)
    )


def reference_duplicate_groups(days):
    stations_by_readings = defaultdict(set)
    for (station, *_), rows in grouped(
        days, lambda station, day, _: (station, day.year, day.month)
    ).items():
        if len(rows) >= 20 and len({temp for _, _, temp in rows}) >= 5:
            stations_by_readings[frozenset(row[1:] for row in rows)].add(station)
    groups = []
    for ids in stations_by_readings.values():
        groups = [group for group in groups if not group & ids] + [
            ids.union(*(g for g in groups if g & ids))
        ]
    return [
        (station, min(group), len(group))
        for group in groups
        if len(group) > 1
        for station in group
    ]


def test_copied_station_groups(spark, data_dir, days):
    assert_same_rows(
        stations.copied_station_groups(spark, data_dir),
        reference_duplicate_groups(days),
    )


def test_duplicate_groups_are_transitive_and_ignore_flatlines_and_partial_matches(
    spark,
):
    def make_month_rows(station, month, num_days=20, distinct_temps=5):
        return [
            (station, day, float(day.day % distinct_temps))
            for day in make_date_range(num_days, date(2000, month, 1))
        ]

    rows = [
        row
        for month, pair in enumerate(["dc", "cb", "ba"], 1)
        for station in pair
        for row in make_month_rows(station, month)
    ]
    rows += (
        make_month_rows("stuck1", 5, distinct_temps=4)
        + make_month_rows("stuck2", 5, distinct_temps=4)
        + make_month_rows("longer", 1, num_days=21)
    )
    assert_same_rows(
        copies.find_duplicate_stations(create_df(spark, rows, DAILY_TEMPS_SCHEMA)),
        [(station, "a", 4) for station in "abcd"],
    )


def test_yearly_temperature_index(spark, data_dir, duck):
    monthly = (
        duck.sql(f"SELECT id, year, month, mean_temp FROM ({MONTHLY_ANOMALIES})")
        .df()
        .assign(effect=0.0)
    )
    for _ in range(10):
        baseline = (
            (monthly.mean_temp - monthly.effect)
            .groupby([monthly.id, monthly.month])
            .transform("mean")
        )
        monthly["effect"] = (
            (monthly.mean_temp - baseline).groupby(monthly.year).transform("mean")
        )
    expected = [
        (year, len(rows), float(rows.effect.iloc[0]))
        for year, rows in monthly.groupby("year")
    ]
    assert_same_rows(stations.yearly_temperature_index(spark, data_dir), expected)


def reference_least_squares(days):
    for station, rows in grouped(days, lambda station, *_: station).items():
        if len(rows) >= 365:
            t = np.array([(day - date(1970, 1, 1)).days for _, day, _ in rows]) / 365.25
            temps = np.array([temp for _, _, temp in rows])
            design = np.column_stack(
                [
                    np.ones(len(t)),
                    t - t.mean(),
                    np.cos(2 * np.pi * t),
                    np.sin(2 * np.pi * t),
                ]
            )
            weights, _, rank, _ = np.linalg.lstsq(design, temps, rcond=1e-11)
            fit = [
                *weights.tolist(),
                float(np.sqrt(np.mean((design @ weights - temps) ** 2))),
            ]
            yield station, len(rows), *(fit if rank == 4 else [None] * 5)


def test_seasonal_station_model(spark, data_dir, days):
    assert_same_rows(
        stations.seasonal_station_model(spark, data_dir),
        reference_least_squares(days),
        tolerance=1e-7,
    )


def test_seasonal_model_handles_exact_and_rank_deficient_fits(spark):
    def make_rows_every_four_years(station, offsets):
        starts = [date(1900, 1, 1) + timedelta(offset) for offset in offsets]
        return [
            (station, day, float(day.year % 7))
            for start in starts
            for day in make_date_range(400, start, 1461)
        ]

    rows = [("flat", day, 55.5) for day in make_date_range(365, date(9998, 1, 1))] + [
        ("short", day, 1.0) for day in make_date_range(364)
    ]
    rows += (
        make_rows_every_four_years("one", [0])
        + make_rows_every_four_years("two", [0, 100])
        + make_rows_every_four_years("three", [0, 100, 200])
    )
    expected = list(reference_least_squares(rows))
    assert {row[0] for row in expected if row[2] is None} == {"one", "two"}
    assert_same_rows(
        seasons.fit_seasonal_models(create_df(spark, rows, DAILY_TEMPS_SCHEMA)),
        expected,
        tolerance=1e-7,
    )


def assert_zone_quality(result_df, days):
    by_month = grouped(days, lambda station, day, _: (station, day.month))
    monthly_means = {
        key: np.mean([temp for _, _, temp in rows]) for key, rows in by_month.items()
    }
    expected_ids = sorted(
        {
            station
            for station, _ in monthly_means
            if all((station, month) in monthly_means for month in range(1, 13))
        }
    )
    profiles = np.array(
        [
            [monthly_means[station, month] for month in range(1, 13)]
            for station in expected_ids
        ]
    )
    actual_ids, means, labels, distances = map(
        np.array, zip(*sorted(collect_rows(result_df)))
    )
    assert (
        actual_ids.tolist() == expected_ids
        and np.allclose(means, profiles.mean(axis=1))
        and set(labels) <= set(range(6))
    )

    centroids = {zone: profiles[labels == zone].mean(axis=0) for zone in set(labels)}
    centroid_distances = {
        zone: np.linalg.norm(profiles - centroid, axis=1)
        for zone, centroid in centroids.items()
    }
    assert np.allclose(
        distances,
        [centroid_distances[zone][index] for index, zone in enumerate(labels)],
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.98
    )
    bands = [
        profiles[band]
        for band in np.array_split(np.argsort(means, kind="stable"), 6)
        if len(band)
    ]
    assert (distances**2).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in bands
    ) + 1e-6


def test_climate_zones(spark, data_dir, days):
    assert_zone_quality(stations.climate_zones(spark, data_dir), days)


def test_zone_clustering_separates_hemispheres(spark):
    rng = random.Random(0)
    climates = {
        f"s{n}": (rng.choice([0, 12, 25]) + rng.random(), rng.choice([-12, 12]))
        for n in range(100)
    }
    rows = [
        (
            station,
            date(2000, month, 1),
            mean + amplitude * math.cos(month * math.pi / 6),
        )
        for station, (mean, amplitude) in climates.items()
        for month in range(1, 13)
    ]
    assert_zone_quality(
        zones.cluster_zones(create_df(spark, rows, DAILY_TEMPS_SCHEMA)), rows
    )


def reference_roc_auc(scores_and_labels):
    positive, negative = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_classifier_is_comparable_to_median_baseline_without_label_leakage(
    spark, data_dir, duck, tmp_path
):
    reviews = duck.sql(
        """SELECT review_id, day % 5 = 0, suspect, coalesce(abs(value - median), 0),
            (id, year, month, day, value)::VARCHAR
        FROM reading_reviews
        LEFT JOIN (SELECT id, month, median(value) AS median FROM daily_archive WHERE isfinite(value) GROUP BY ALL)
        USING (id, month)"""
    ).fetchall()
    rows = collect_rows(
        stations.suspect_reading_classifier(spark, data_dir, str(tmp_path))
    )
    scores = {review_id: score for review_id, _, score in rows}
    assert sorted(row[:2] for row in rows) == sorted(review[:2] for review in reviews)
    assert all(0 <= score <= 1 for score in scores.values())
    assert all(
        len({scores[row[0]] for row in group}) == 1
        for group in grouped(reviews, lambda *row: row[4]).values()
    )

    held_out_rows = [
        (scores[review_id], distance, label)
        for review_id, held_out, label, distance, _ in reviews
        if held_out
    ]
    auc = reference_roc_auc([(score, label) for score, _, label in held_out_rows])
    if (
        min(sum(row[2] is label for row in held_out_rows) for label in (True, False))
        >= 30
    ):
        assert (
            auc
            >= reference_roc_auc(
                [(distance, label) for _, distance, label in held_out_rows]
            )
            - 0.03
        )
    assert auc >= 0.8
    assert json.loads((tmp_path / "quality.json").read_text()) == {
        "held_out_auc": pytest.approx(auc)
    }

    held_out = col("day") % 5 == 0
    flipped_df = read_table(spark, data_dir, "reading_reviews").withColumn(
        "suspect", col("suspect") != held_out
    )
    rescored = suspects.score_reviews(
        flipped_df, inputs.read_archive(spark, data_dir), held_out
    )
    assert_same_rows(rescored.scores, rows)
    assert rescored.held_out_auc == pytest.approx(1 - auc)


def test_missing_value_sentinel_scores_at_least_as_high_as_normal_value(
    spark, data_dir
):
    reviews_df = read_table(spark, data_dir, "reading_reviews")
    unknown_station_rows = [
        (-1, "unknown", 2000, 1, 1, -999.9, None),
        (-2, "unknown", 2000, 1, 1, 5.0, None),
    ]
    combined_df = reviews_df.union(
        create_df(spark, unknown_station_rows, reviews_df.schema.toDDL())
    )
    scored = suspects.score_reviews(
        combined_df, inputs.read_archive(spark, data_dir), held_out=lit(False)
    )
    scores = dict(collect_rows(scored.scores.select("review_id", "score")))
    assert scores[-1] >= scores[-2]
    assert scored.held_out_auc is None


def test_homogenized_series_preserves_all_days_and_applies_detected_shifts(
    spark, data_dir, days
):
    shifts = grouped(
        collect_rows(stations.station_shifts(spark, data_dir)),
        lambda station, *_: station,
    )
    expected = [
        (
            station,
            day,
            temp + sum(size for _, start, size in shifts[station] if start > day),
        )
        for station, day, temp in days
    ]
    assert_same_rows(
        stations.homogenize_series(spark, data_dir).select(
            "id", "obs_date", "adjusted_temp"
        ),
        expected,
    )
