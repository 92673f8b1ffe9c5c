"""Streaming jobs that load accepted lines into a dataset exactly once and log rejected lines.

Each batch is recorded as a separate run, named ``batch_<number>``, in the output's history and reject logs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import FractionalType, StructType

from feedweir.operators.route import accepted, select_outcomes, route
from feedweir.operators.versions import ARRIVAL_ORDER, get_latest_records
from feedweir.plans.output import Output, store_and_log_outcomes, load_appending_logs
from feedweir.schemas import Feed
from feedweir.session import add_package_to_worker_path
from feedweir.sinks.catalog import attach_all_partitions, publish_table
from feedweir.sinks.journal import append_once
from feedweir.sinks.summary_table import SummaryTable
from feedweir.sources.lines import stream_text_lines, with_line_ids
from feedweir.streaming.jobs import RunningJob, start
from feedweir.workspace import staged

_TRACKING_COLUMNS_DDL = "landed_at TIMESTAMP_NTZ, line_id BIGINT, deliveries BIGINT"


def watch_inbox(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    output: Output,
    table_name: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> RunningJob:
    """Ingest each new text file in ``input_dir`` once. Records and reject logs include the source file name."""
    output.refuse_overlap(spark, input_dir)
    lines_df = stream_text_lines(spark, input_dir, files_per_batch)
    return start_ingest(
        lines_df,
        feed,
        replace(output, log_file_names=True),
        ["source_file"],
        interval,
        table_name,
    )


def start_ingest(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    keep: Sequence[str] = (),
    interval: str | None = None,
    table_name: str | None = None,
) -> RunningJob:
    """Append accepted lines with their ``keep`` columns. Update the external table, if given, after each batch."""
    spark = lines_df.sparkSession
    dataset = output.dataset(feed.record, *(lines_df.schema[name] for name in keep))
    if table_name:
        publish_table(spark, table_name, dataset)

    def write_batch(routed_df: DataFrame, batch_id: int) -> None:
        run_name = f"batch_{batch_id}"
        load_appending_logs(
            routed_df,
            output,
            run_name,
            lambda df: append_once(dataset, run_name, df),
            *keep,
        )
        if table_name:
            attach_all_partitions(spark, table_name, dataset)

    return start(
        _classify_lines(lines_df, feed), output, dataset, write_batch, interval
    )


def start_distinct_ingest(
    lines_df: DataFrame, feed: Feed, output: Output, interval: str | None = None
) -> RunningJob:
    """Append deduplicated records, dropping duplicates regardless of how late they arrive.

    The state store holds only the fields of each record seen, so batch cost is independent of the dataset size.
    A second, stateless branch logs and counts all lines. Duplicates are counted as accepted but not written.
    """
    dataset = output.dataset(feed.record)
    # State keys are compared bitwise, so add zero to normalize -0.0 to 0.0.
    floats = {
        field.name: field.dataType
        for field in dataset.schema
        if isinstance(field.dataType, FractionalType)
    }
    records_df = accepted(route(lines_df, feed)).withColumns(
        {name: (col(name) + 0).cast(t) for name, t in floats.items()}
    )
    add_package_to_worker_path(lines_df.sparkSession)
    deduped_df = records_df.mapInArrow(
        _deduplicate_per_batch, records_df.schema
    ).dropDuplicates()
    union_df = (
        _classify_lines(lines_df, feed)
        .drop("record")
        .unionByName(deduped_df.select(struct("*").alias("record")), True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_name = f"batch_{batch_id}"
        with staged(batch_df) as df:
            new_records_df = df.where("status IS NULL").select("record.*")

            def write_records() -> int:
                append_once(dataset, run_name, new_records_df)
                return new_records_df.count()

            counts = store_and_log_outcomes(
                df.where("status IS NOT NULL"),
                output.reject_logs.of_run(run_name),
                write_records,
            )
        output.history.record(batch_df.sparkSession, run_name, *counts)

    return start(union_df, output, dataset, write_batch, interval)


def start_upsert(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    keys: Sequence[str],
    interval: str | None = None,
) -> RunningJob:
    """Upsert into a ``SummaryTable``, keeping the latest record per key by arrival order and a ``deliveries`` count."""
    dataset = output.dataset(feed.record)
    parts = replace(
        dataset,
        schema=StructType(
            [*dataset.schema, *StructType.fromDDL(_TRACKING_COLUMNS_DDL)]
        ),
    )
    parts.check_merge_keys(keys)

    def merge_records(df: DataFrame) -> DataFrame:
        return get_latest_records(df, keys, deliveries=F.sum("deliveries"))

    table = SummaryTable(parts, merge_records, parts.schema.names)

    def write_batch(routed_df: DataFrame, batch_id: int) -> None:
        def upsert_records(df: DataFrame) -> None:
            table.add(batch_id, df.selectExpr("*", "1L AS deliveries"))

        load_appending_logs(
            with_line_ids(routed_df),
            output,
            f"batch_{batch_id}",
            upsert_records,
            *ARRIVAL_ORDER,
        )

    return start(_classify_lines(lines_df, feed), output, table, write_batch, interval)


def _classify_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    return select_outcomes(
        route(lines_df, feed), *(name for name in lines_df.columns if name != "raw")
    )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` has no partial aggregation, so it would send every copy of a record to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
