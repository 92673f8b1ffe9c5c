"""Incremental ingestion: load only the text files that previous runs have not loaded."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from feedweir import files
from feedweir.operators.counters import Counters
from feedweir.operators.route import route
from feedweir.operators.skew import join_large
from feedweir.plans.ingest import IngestResult
from feedweir.plans.output import Output, load
from feedweir.schemas import Feed
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.journal import append_once, journal_folder
from feedweir.sources.lines import list_files, read_listed_files
from feedweir.workspace import staged

_LEDGER_SCHEMA = "source_file STRING, path STRING, length BIGINT, batch STRING"


def load_new_files(
    spark: SparkSession,
    input_path: str,
    feed: Feed,
    output: Output,
    files_per_batch: int = 100_000,
) -> IngestResult:
    """Append records from new files, identified by file name, tagging each record with its ``source_file``.

    Runs are named ``append_1``, ``append_2`` and so on. A run first registers the new files in the dataset's ledger,
    in batches small enough to collect their paths on the driver, and then loads each batch exactly once. After an
    interruption, the next run resumes with the same name and batches, and adds any files that have arrived since.
    """
    dataset = output.dataset(feed.record, StructField("source_file", StringType()))
    output.refuse_overlap(spark, input_path)
    num_runs = sum(
        bool(re.fullmatch(r"append_\d+", name))
        for name in output.history.run_names(spark)
    )
    run_name = f"append_{num_runs + 1}"
    ledger = _ledger_dataset(dataset)
    marker_dir = journal_folder(dataset, "appended")

    def list_pending_batches() -> list[str]:
        """List the batches of this run and of any unfinished run.

        Another dataset that shares the history may have since taken an unfinished run's name.
        """
        other_completed_runs = set(files.list_names(spark, marker_dir)) - {run_name}
        batch_names = (
            name.partition("batch=")[2] for name in files.list_names(spark, ledger.path)
        )
        return [
            name
            for name in batch_names
            if name and _run_name_from_batch(name) not in other_completed_runs
        ]

    unseen_df = join_large(
        list_files(spark, input_path),
        loaded_files(spark, dataset),
        ["source_file"],
        "anti",
    )
    with staged(unseen_df) as new_df:
        if num_batches := math.ceil(new_df.count() / files_per_batch):
            prefix = lit(f"{run_name}.{len(list_pending_batches())}.")
            ledger.append(
                new_df.withColumn(
                    "batch", concat(prefix, pmod(xxhash64("path"), lit(num_batches)))
                )
            )

    def load_batch(batch: str) -> Counters:
        paths = [
            path
            for (path,) in ledger.partition(batch).read(spark).select("path").collect()
        ]
        if not paths:
            return Counters()
        routed_df = route(read_listed_files(spark, paths), feed)
        logs = output.reject_logs.of_run(batch)
        return load(
            routed_df, logs, lambda df: append_once(dataset, batch, df), "source_file"
        ).counters

    batches = list_pending_batches()
    counters = Counters(*map(sum, zip(*map(load_batch, batches))))
    for name in set(map(_run_name_from_batch, batches)):
        files.write_text(spark, f"{marker_dir}/{name}")
    output.history.record(spark, run_name, counters, counters.accepted)
    return IngestResult(dataset, output.reject_logs, counters)


def loaded_files(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read the ledger of all files registered by a run, including files with no accepted lines."""
    files.make_folder(spark, _ledger_dataset(dataset).path)
    return _ledger_dataset(dataset).read(spark)


def _run_name_from_batch(batch: str) -> str:
    return batch.partition(".")[0]


def _ledger_dataset(dataset: Dataset) -> Dataset:
    return Dataset(
        journal_folder(dataset, "ledger"),
        StructType.fromDDL(_LEDGER_SCHEMA),
        ("batch",),
    )
