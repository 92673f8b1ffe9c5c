"""Main ingestion job: load JSON Lines files into a validated, partitioned dataset with reject logs and counters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from feedweir import files
from feedweir.operators.counters import Counters
from feedweir.operators.route import route
from feedweir.plans.output import Output, load_overwriting_logs
from feedweir.schemas import Feed
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.sinks.reject_logs import RejectLogs
from feedweir.sources.lines import read_lines

# Written to the dataset directory last, so it also serves as the run's completion marker.
COUNTERS_FILE = "_counters.json"


class IngestResult(NamedTuple):
    dataset: Dataset
    reject_logs: RejectLogs
    counters: Counters


def run_ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    output_schema_path: str,
    input_schema_path: str | None = None,
    error_path: str | None = None,
    *,
    partition_by: Sequence[str] = ("year",),
    file_format: str = "parquet",
    grouped_log: bool = False,
) -> IngestResult:
    """Ingest JSON Lines files, overwriting the dataset and reject logs of any previous run.

    Every line is routed to the dataset or to exactly one reject log, and bad lines never fail the job.
    Without an input schema, every line that converts to the record schema is loaded. Schemas and paths
    are validated first, so a run that fails these checks leaves the existing output unchanged.
    """
    feed = Feed.load(spark, output_schema_path, input_schema_path)
    output = Output(
        output_path, error_path, tuple(partition_by), file_format, grouped_log
    )
    dataset = output.dataset(feed.record)
    output.refuse_overlap(spark, input_path)

    counters = load_overwriting_logs(
        route(read_lines(spark, input_path), feed),
        output,
        resolve_run_name("ingest"),
        dataset.replace,
    )
    files.write_text(spark, f"{dataset.path}/{COUNTERS_FILE}", counters.to_json())
    return IngestResult(dataset, output.reject_logs, counters)
