"""Helpers for starting streaming jobs and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir import files
from feedweir.plans.output import Output
from feedweir.session import temporary_settings
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.summary_table import SummaryTable

# Keep state on disk in RocksDB and checkpoint it incrementally. A query copies the session settings at startup.
_QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningJob(NamedTuple):
    query: StreamingQuery
    dataset: Dataset | SummaryTable

    def finish(self) -> Dataset | SummaryTable:
        """Wait for the query to terminate and return the output dataset. Raise if the query failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.dataset


def start(
    stream_df: DataFrame,
    output: Output,
    dataset: Dataset | SummaryTable,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    mode: str = "append",
) -> RunningJob:
    """Start a query that triggers every ``interval`` (e.g. '1 minute'). If None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    files.make_folder(stream_df.sparkSession, dataset.path)
    with temporary_settings(stream_df.sparkSession, _QUERY_SETTINGS):
        return RunningJob(
            writer.start(checkpointLocation=f"{output.path}/progress"), dataset
        )
