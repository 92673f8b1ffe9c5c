"""Output directory layout and the steps shared by all load jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedweir import files
from feedweir.operators.counters import Counters, count_lines
from feedweir.operators.route import accepted, select_outcomes
from feedweir.schemas import Record
from feedweir.session import run_concurrently
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import LoadHistory
from feedweir.sinks.reject_logs import RejectLogs
from feedweir.workspace import staged

# Callback that writes accepted rows and returns the number added to the dataset, or None if all were added.
Store = Callable[[DataFrame], int | None]


@dataclass(frozen=True)
class Output:
    """Output settings. Records go to ``<path>/partitions``; reject logs and history default to sibling directories."""

    path: str
    error_path: str | None = None
    partition_by: tuple[str, ...] = ("year",)
    file_format: str = "parquet"
    grouped_log: bool = False
    log_file_names: bool = False
    history_path: str | None = None

    def dataset(self, record: Record, *extra_fields: StructField) -> Dataset:
        """Return the output dataset, with ``extra_fields`` (such as lineage columns) before the record's fields."""
        schema = StructType([*extra_fields, *record.struct])
        return Dataset(
            f"{self.path}/partitions", schema, self.partition_by, self.file_format
        )

    @property
    def reject_logs(self) -> RejectLogs:
        return RejectLogs(
            self.error_path or f"{self.path}/errors",
            self.grouped_log,
            self.log_file_names,
        )

    @property
    def history(self) -> LoadHistory:
        return LoadHistory(self.history_path or f"{self.path}/history")

    def quarantine(self, schema: StructType) -> Dataset:
        return Dataset(f"{self.path}/quarantine", schema)

    def refuse_overlap(self, spark: SparkSession, input_path: str) -> None:
        """Raise if a run would overwrite its own input, or if the next run would read this one's output."""
        for target_dir in (self.path, self.reject_logs.path):
            if files.paths_overlap(spark, input_path, target_dir):
                raise ValueError(
                    f"the input {input_path} and the output {target_dir} must not contain each other"
                )


class LoadResult(NamedTuple):
    counters: Counters
    written: int


def load_overwriting_logs(
    df: DataFrame, output: Output, run_name: str, write_fn: Store, *extra_cols: str
) -> Counters:
    """Load routed lines and record the run in the history, overwriting all previous reject logs."""
    result = load(df, output.reject_logs, write_fn, *extra_cols)
    output.history.record(df.sparkSession, run_name, *result)
    return result.counters


def load_appending_logs(
    df: DataFrame, output: Output, run_name: str, write_fn: Store, *extra_cols: str
) -> Counters:
    """Load routed lines and record the run in the history, preserving the reject logs of other runs."""
    result = load(df, output.reject_logs.of_run(run_name), write_fn, *extra_cols)
    output.history.record(df.sparkSession, run_name, *result)
    return result.counters


def load(
    df: DataFrame, logs: RejectLogs, write_fn: Store, *extra_cols: str
) -> LoadResult:
    """Count routed lines, log rejects and pass accepted rows to ``write_fn``, parsing the input only once.

    All input is staged before any output is written, so unreadable input fails the job with the output intact.
    """
    with staged(
        select_outcomes(df, *dict.fromkeys([*extra_cols, *logs.origin]))
    ) as outcomes_df:
        return store_and_log_outcomes(
            outcomes_df, logs, lambda: write_fn(accepted(outcomes_df, *extra_cols))
        )


def store_and_log_outcomes(
    df: DataFrame, logs: RejectLogs, write_fn: Callable[[], int | None]
) -> LoadResult:
    """Count materialized outcomes, log rejects and run ``write_fn``, all concurrently."""
    spark = df.sparkSession
    counters, rows_written, _ = run_concurrently(
        spark, lambda: count_lines(df), write_fn, lambda: logs.write(df)
    )
    return LoadResult(
        counters, counters.accepted if rows_written is None else rows_written
    )
