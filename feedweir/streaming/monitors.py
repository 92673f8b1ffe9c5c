"""Streaming jobs that monitor a feed and maintain a summary table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod

from feedweir.functions.sql import quote
from feedweir.operators.counters import exceeds_reject_rate, status_counts
from feedweir.operators.route import accepted, route
from feedweir.plans.output import Output
from feedweir.schemas import Feed
from feedweir.session import temporary_settings
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.summary_table import SummaryTable
from feedweir.streaming.jobs import RunningJob, start
from feedweir.workspace import staged

# State grows by only 8,760 rows per year, regardless of input volume.
_HOURLY_STATE_PARTITIONS = 2


def start_quality_monitor(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    min_lines: int = 20,
    max_reject_rate: Fraction = Fraction(1, 10),
    interval: str | None = None,
) -> RunningJob:
    """Count lines by status in hourly tumbling windows on ``landed_at``.

    ``alert`` is set for windows with at least ``min_lines`` lines and a reject rate above ``max_reject_rate``.
    """
    hourly_df = (
        route(lines_df, feed)
        .groupBy(F.window("landed_at", "1 hour").start.alias("window_start"))
        .agg(count("*").alias("line_count"), *status_counts())
        .withColumn(
            "alert",
            (col("line_count") >= min_lines) & exceeds_reject_rate(max_reject_rate),
        )
    )
    table = Dataset(f"{output.path}/hours", hourly_df.schema)
    with temporary_settings(
        lines_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(_HOURLY_STATE_PARTITIONS)},
    ):
        return start(
            hourly_df,
            output,
            table,
            lambda df, _: table.replace(df),
            interval,
            mode="complete",
        )


def start_session_monitor(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    sender_column: str,
    gap_duration: str = "24 hours",
    interval: str | None = None,
    num_buckets: int = 16,
) -> RunningJob:
    """Sessionize accepted lines by sender, starting a new session after a gap longer than ``gap_duration``.

    Each batch appends its sessions to a ``SummaryTable`` partitioned by sender hash bucket. The table merges
    sessions within ``gap_duration`` of each other, so a late line can still bridge two existing sessions.
    """
    keys = ["bucket", sender_column]
    aggs = [F.min("session_start"), F.max("session_end"), F.sum("readings")]
    events_df = accepted(route(lines_df, feed), "landed_at").select(
        pmod(F.hash(sender_column), lit(num_buckets)).alias("bucket"),
        sender_column,
        col("landed_at").alias("session_start"),
        col("landed_at").alias("session_end"),
        lit(1).cast("long").alias("readings"),
    )

    def merge_sessions(df: DataFrame, group_id: Column) -> DataFrame:
        return (
            df.groupBy(*keys, group_id.alias("_number"))
            .agg(*aggs)
            .drop("_number")
            .toDF(*events_df.columns)
        )

    def sessionize(df: DataFrame) -> DataFrame:
        # Rows starting in the same gap-sized window share a session. Pre-aggregate to reduce skew from busy senders.
        partial_df = merge_sessions(df, F.window("session_start", gap_duration))
        window = Window.partitionBy(*keys).orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("session_start") > previous_end + expr(
            f"INTERVAL {quote(gap_duration)}"
        )
        numbered_df = partial_df.withColumn("_opens", is_new_session).withColumn(
            "_session", count_if("_opens").over(window)
        )
        return merge_sessions(numbered_df, col("_session"))

    parts = Dataset(f"{output.path}/sessions", events_df.schema, ("bucket",))
    table = SummaryTable(parts, sessionize, events_df.columns[1:])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as df:
            table.add(batch_id, df)

    return start(events_df, output, table, write_batch, interval)
