"""Operators for keys with multiple records: deduplication, change history and source reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit, min_by, sha2, struct, when

from feedweir.operators.ordered import OrderedGroups
from feedweir.operators.route import OK
from feedweir.operators.skew import MAX_GROUP_ROWS, FrameStats, reduce_by, task_count
from feedweir.workspace import materialize

# Sort columns for arrival order, with the line ID as the tiebreaker.
ARRIVAL_ORDER = ("landed_at", "line_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by arrival order. ``aggregates`` are computed over all rows of each key."""
    value_columns = [
        name for name in df.columns if name not in {*keys, *ARRIVAL_ORDER, *aggregates}
    ]
    latest = F.max(struct(*ARRIVAL_ORDER, *value_columns)).alias("last")
    grouped_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select(*keys, "last.*", *aggregates)


def prepare_upserts(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
    census: FrameStats | None = None,
) -> DataFrame:
    """Return the latest source row per key, with ``_replaces`` indicating whether the key exists in ``target_df``.

    Both inputs should be materialized. Each side is shuffled once, and skewed keys with more than about ``max_rows``
    rows are pre-aggregated. If ``census`` holds statistics for ``target_df`` that show no skewed keys, the target is
    also scanned only once.
    """
    num_tasks = max(task_count(source_df), task_count(target_df, census=census))
    latest_df = reduce_by(
        source_df,
        keys,
        lambda df: get_latest_records(df, keys),
        source_df,
        max_rows,
        num_tasks,
    )
    keys_df = reduce_by(
        target_df.select(*keys),
        keys,
        lambda df: df.distinct(),
        target_df,
        max_rows,
        num_tasks,
        census,
    )
    flagged_keys_df = keys_df.withColumn("_replaces", lit(True)).hint("shuffle_hash")
    return latest_df.join(flagged_keys_df, list(keys), "left").fillna(
        {"_replaces": False}
    )


def value_history(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive records with the same ``value`` into one validity interval.

    ``valid_to`` is NULL for the current version. The input should be materialized.
    """
    versions = (
        OrderedGroups.of(df, keys, ARRIVAL_ORDER, max_rows)
        .with_previous("previous_value", "value")
        .where("NOT value <=> previous_value")
        .with_count_before("earlier_versions")
        .with_next("valid_to", "landed_at")
    )
    return versions.rows.selectExpr(
        *keys,
        "int(earlier_versions + 1) AS version_no",
        "value",
        "landed_at AS valid_from",
        "valid_to",
    )


def count_resends_per_file(routed_df: DataFrame) -> DataFrame:
    """Return ``line_count``, ``resent_lines`` and ``resent_share`` for each ``source_file``.

    A resend is a line first seen in another file. Accepted lines are compared by record, all others by raw text.
    Duplicates within the file where a line was first seen do not count as resends.
    """
    is_accepted = col("status") == OK
    dedup_keys = {
        "record": when(is_accepted, col("record")),
        "raw": when(~is_accepted, sha2("raw", 256)),
    }
    counts_df = materialize(
        routed_df.withColumns(dedup_keys)
        .groupBy(*dedup_keys, "source_file")
        .agg(count("*").alias("lines"), F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    first_df = counts_df.groupBy(*dedup_keys).agg(
        min_by(struct("source_file", "lines"), "arrival").alias("first")
    )
    return (
        counts_df.selectExpr("source_file", "lines", "lines AS resent")
        .union(first_df.selectExpr("first.source_file", "0", "-first.lines"))
        .groupBy("source_file")
        .agg(F.sum("lines").alias("line_count"), F.sum("resent").alias("resent_lines"))
        .selectExpr("*", "resent_lines / line_count AS resent_share")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, flagging those whose rows conflict on ``value``."""
    return (
        df.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where("copies > 1")
        .selectExpr("*", "distinct_values > 1 AS conflicting")
    )


def reconcile(
    feed_df: DataFrame, archive_df: DataFrame, keys: Sequence[str], group_by: str
) -> DataFrame:
    """Count feed-only, archive-only, matching and mismatched keys, grouped by the key column ``group_by``.

    A key matches if it has the same set of distinct values in both sources. Aggregating instead of
    joining removes duplicates before the shuffle and avoids join fan-out.
    """
    df = feed_df.selectExpr(*keys, "value", "1 AS side").union(
        archive_df.selectExpr(*keys, "value", "2 AS side")
    )
    per_value = df.groupBy(*keys, "value").agg(bit_or("side").alias("sides"))
    per_key = per_value.groupBy(*keys).agg(
        bit_or("sides").alias("sides"), F.expr("every(sides = 3)").alias("agrees")
    )
    return per_key.groupBy(group_by).agg(
        F.expr("count_if(sides = 1)").alias("only_feed"),
        F.expr("count_if(sides = 2)").alias("only_archive"),
        F.expr("count_if(agrees)").alias("agreeing"),
        F.expr("count_if(sides = 3 AND NOT agrees)").alias("differing"),
    )
