"""Cluster stations into climate zones by their annual temperature cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    element_at,
    expr,
    lit,
    map_entries,
    month,
    rint,
    sqrt,
    struct,
    transform,
    zip_with,
)

from feedweir.functions.arrays import array_mean, array_sum
from feedweir.functions.sql import double_array
from feedweir.operators.ordered import OrderedGroups
from feedweir.workspace import materialize

Centroids = dict[int, list[float]]

_MONTHS = range(12)


def monthly_profiles(days: DataFrame) -> DataFrame:
    """Compute a ``profile`` of twelve monthly means and their ``mean_temp`` for stations with data in every month."""
    means = [expr(f"avg(temp) FILTER (WHERE month = {index + 1})") for index in _MONTHS]
    return (
        days.withColumn("month", month("obs_date"))
        .groupBy("id")
        .agg(array(*means).alias("profile"))
        .withColumn("mean_temp", array_mean("profile"))
        .where("mean_temp IS NOT NULL")
    )


def cluster_zones(
    days: DataFrame, num_zones: int = 6, max_reassigned_fraction: float = 0.005
) -> DataFrame:
    """Cluster the profiles with k-means and return each station's ``zone_no`` and ``distance`` to its centroid.

    Clusters are initialised from quantile bands of mean temperature, so no seed is needed and the result is never
    worse than those bands. Iteration stops when at most ``max_reassigned_fraction`` of stations would change
    cluster. Each iteration is one aggregation, and only the centroids are carried between iterations.
    """
    profiles = materialize(monthly_profiles(days).withColumn("everyone", lit(True)))
    num_stations = profiles.count()
    ranked = (
        OrderedGroups.of(profiles, ["everyone"], ["mean_temp", "id"])
        .with_count_before("rank")
        .rows
    )
    banded = materialize(
        ranked.select(
            "id",
            "mean_temp",
            "profile",
            _rank_band(num_stations, num_zones).alias("band"),
        )
    )

    assignment = col("band")
    centroids, _ = _update_centroids(banded, assignment, assignment)
    while centroids:
        new_assignment = _nearest_centroid(centroids)
        new_centroids, num_reassigned = _update_centroids(
            banded, assignment, new_assignment
        )
        if num_reassigned <= max_reassigned_fraction * num_stations:
            break
        assignment = new_assignment
        centroids = new_centroids
    distance = _distance_to_centroid(
        element_at(_centroid_map(centroids), col("zone_no"))
    )
    return banded.withColumn("zone_no", assignment).select(
        "id", "mean_temp", "zone_no", distance.alias("distance")
    )


def _rank_band(num_stations: int, num_zones: int) -> Column:
    """Bucket ranks into bands of near-equal size, with the larger bands first."""
    size, remainder = divmod(num_stations, num_zones)
    return expr(
        f"int(IF(rank < {remainder * (size + 1)}, rank DIV {size + 1}, (rank - {remainder}) DIV {max(size, 1)}))"
    )


def _update_centroids(
    profiles: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[Centroids, int]:
    """Return the centroids for ``new_assignment`` and the number of reassigned stations."""
    centroid = array(*(expr(f"avg(profile[{index}])") for index in _MONTHS))
    zone_stats = (
        profiles.select(
            "profile", old_assignment.alias("old_zone"), new_assignment.alias("zone")
        )
        .groupBy("zone")
        .agg(
            centroid.alias("centre"), expr("count_if(zone != old_zone)").alias("moved")
        )
        .collect()
    )
    return {row.zone: row.centre for row in zone_stats}, sum(
        row.moved for row in zone_stats
    )


def _centroid_map(centroids: Centroids) -> Column:
    entries_sql = ", ".join(
        f"{zone}, {double_array(centroid)}" for zone, centroid in centroids.items()
    )
    return expr(f"CAST(map({entries_sql}) AS MAP<INT, ARRAY<DOUBLE>>)")


def _distance_to_centroid(centroid: Column) -> Column:
    return sqrt(array_sum(zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest zone, rounding distances to ten decimals so floating-point noise cannot cause oscillation."""

    def to_candidate(entry: Column) -> Column:
        return struct(
            rint(_distance_to_centroid(entry.value) * 1e10).alias("distance"),
            entry.key.alias("zone"),
        )

    return array_min(
        transform(map_entries(_centroid_map(centroids)), to_candidate)
    ).zone
