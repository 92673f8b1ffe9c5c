"""Queries that run the incremental and streaming jobs over the daily feed, including a stop and restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from feedweir import files
from feedweir.plans.incremental import load_new_files
from feedweir.plans.output import Output
from feedweir.queries import inputs
from feedweir.sinks.line_files import restore_files
from feedweir.sinks.reject_logs import CHANNELS
from feedweir.sources.lines import stream_lines
from feedweir.streaming import loads, monitors
from feedweir.streaming.jobs import RunningJob
from feedweir.workspace import create_scratch_dir

# Ids of the deliveries moved into the inbox before each job run.
_DELIVERIES_PER_RUN = ((0, 1), (2,))


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads on one inbox: with the files complete by the end of January 2025, then all files.

    The ledger tracks loaded files, so the second run processes only the new ones.
    """
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    inbox = create_scratch_dir(spark, "inbox")
    for lines_df in inputs.split_lines_by_cutoff(spark, data_dir):
        restore_files(lines_df, inbox)
        dataset = load_new_files(spark, inbox, feed, output).dataset
    return dataset.read(spark)


def stream_text_inbox(
    spark: SparkSession, data_dir: str, table: str = "scratch_inbox_readings"
) -> DataFrame:
    """Stream text files and return all readings and rejects with their source file. Later files land between runs."""
    feed = inputs.daily_feed(spark)
    inbox = create_scratch_dir(spark, "inbox")
    output = Output(create_scratch_dir(spark, "output"), log_file_names=True)
    for lines_df in inputs.split_lines_by_cutoff(spark, data_dir):
        restore_files(lines_df, inbox)
        loads.watch_inbox(spark, inbox, feed, output, table).finish()

    result_df = spark.table(table).withColumn("channel", lit("dataset"))
    logs = output.reject_logs
    for channel, read in zip(
        CHANNELS, (logs.read_parsing, logs.read_validation, logs.read_framework)
    ):
        rejects_df = read(spark).select(
            "source_file", "raw", lit(channel).alias("channel")
        )
        result_df = result_df.unionByName(rejects_df, allowMissingColumns=True)
    return result_df.select("source_file", "channel", "raw", *feed.record.names)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream, writing each accepted line exactly once."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    return _replay(
        spark,
        data_dir,
        lambda df: loads.start_ingest(df, feed, output, keep=["line_id"]),
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings in the stream while keeping corrections."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    return _replay(
        spark, data_dir, lambda df: loads.start_distinct_ingest(df, feed, output)
    )


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value per station and day, even when corrections are read out of order."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    return _replay(
        spark,
        data_dir,
        lambda df: loads.start_upsert(df, feed, output, inputs.STATION_DAY),
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by status in hourly arrival windows, with an alert for windows with a high reject rate."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    return _replay(
        spark, data_dir, lambda df: monitors.start_quality_monitor(df, feed, output)
    )


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's deliveries, starting a new session after more than a day of inactivity."""
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    return _replay(
        spark,
        data_dir,
        lambda df: monitors.start_session_monitor(df, feed, output, "id"),
    )


def _replay(
    spark: SparkSession, data_dir: str, start_job: Callable[[DataFrame], RunningJob]
) -> DataFrame:
    """Replay all daily lines through a job in three deliveries, one micro-batch each, and return its output.

    Lines are hash-partitioned into deliveries regardless of ``landed_at``, so most of them arrive late.
    """
    lines_df = inputs.daily_lines(spark, data_dir)
    staging_dir = f"{create_scratch_dir(spark, 'outbox')}/lines"
    inbox = create_scratch_dir(spark, "inbox")
    deliveries_df = lines_df.withColumn(
        "delivery", pmod(xxhash64("line_id"), sum(map(len, _DELIVERIES_PER_RUN)))
    )
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)

    for run_deliveries in _DELIVERIES_PER_RUN:
        files_per_batch = 1
        for delivery in run_deliveries:
            if file_names := files.list_names(
                spark, f"{staging_dir}/delivery={delivery}"
            ):
                files.move(
                    spark, f"{staging_dir}/delivery={delivery}", f"{inbox}/{delivery}"
                )
                files_per_batch = max(files_per_batch, len(file_names))
        dataset = start_job(stream_lines(spark, inbox, files_per_batch)).finish()
    return dataset.read(spark)
