"""Detect station ids that duplicate the same site's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedweir.climate.series import station_months
from feedweir.operators.components import connected_components
from feedweir.operators.skew import join_lookup, reduce_by
from feedweir.workspace import materialize

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


def find_duplicate_stations(days: DataFrame, min_distinct_temps: int = 5) -> DataFrame:
    """Group stations that share an identical month into connected components, labelled by their smallest id.

    Months with few distinct temperatures are ignored, since two stuck sensors may match by chance.
    Months are compared by a 128-bit fingerprint. Each station is linked to the smallest id with the
    same fingerprint, so n duplicates produce n edges rather than n * n.
    """
    daily_temps = expr(
        "sort_array(collect_list(struct(unix_date(obs_date) AS day, temp + 0D AS temp)))"
    )
    fingerprints = materialize(
        station_months(days, daily_temps.alias("days"))
        .where(f"size(array_distinct(days.temp)) >= {min_distinct_temps}")
        .selectExpr(
            "id", "xxhash64(1, days) AS print_high", "xxhash64(2, days) AS print_low"
        )
    )
    counts = fingerprints.selectExpr(
        *_FINGERPRINT_COLUMNS, "id AS first_id", "1L AS holders"
    )
    duplicates = materialize(
        reduce_by(
            counts, _FINGERPRINT_COLUMNS, _merge_fingerprint_counts, fingerprints
        ).where("holders > 1")
    )

    edges = join_lookup(fingerprints, duplicates, _FINGERPRINT_COLUMNS).select(
        "id", "first_id"
    )
    components = connected_components(edges).toDF("id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(components, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )


def _merge_fingerprint_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("first_id").alias("first_id"), F.sum("holders").alias("holders")
    )
