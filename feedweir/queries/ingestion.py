"""Variants of the text file ingestion job, and external tables over its output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
)

from feedweir.operators.route import route
from feedweir.plans.compaction import write_value_named_folders
from feedweir.plans.ingest import IngestResult, run_ingest
from feedweir.plans.output import load_overwriting_logs
from feedweir.queries import inputs
from feedweir.queries.inputs import DAILY_RECORD, DAILY_SCHEMA
from feedweir.schemas import bundled_path
from feedweir.session import run_concurrently
from feedweir.sinks.catalog import attach_partition, publish_table, register_table
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.sinks.line_files import restore_files
from feedweir.sinks.reject_logs import CHANNELS
from feedweir.sources.lines import read_lines
from feedweir.sources.tables import read_table
from feedweir.workspace import create_scratch_dir


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily feed with schema validation and return the stored readings."""
    return _ingest_daily(spark, data_dir, DAILY_SCHEMA).dataset.read(spark)


def daily_ingest_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily feed without an input schema and return all readings that pass type conversion."""
    return _ingest_daily(spark, data_dir, None).dataset.read(spark)


def daily_ingest_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validated readings as unpartitioned Parquet and JSON Lines, and return both tagged with ``out_format``."""
    lines_df = read_lines(
        spark, inputs.write_text_files(inputs.daily_lines(spark, data_dir))
    )
    feed = inputs.daily_feed(spark)
    output = inputs.new_output(spark)
    parquet_dataset = Dataset(f"{output.path}/parquet", feed.record.struct)
    jsonl_dataset = Dataset(
        f"{output.path}/jsonl", feed.record.struct, file_format="json"
    )

    def write_both_formats(df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: parquet_dataset.replace(df),
            lambda: jsonl_dataset.replace(df),
        )

    load_overwriting_logs(
        route(lines_df, feed), output, resolve_run_name("ingest"), write_both_formats
    )
    parquet_df = parquet_dataset.read(spark).selectExpr("'parquet' AS out_format", "*")
    return parquet_df.union(
        jsonl_dataset.read(spark).selectExpr("'jsonl' AS out_format", "*")
    )


def daily_ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each output after a second run, with a minimum year of 1950, overwrites the first."""
    input_dir = inputs.write_text_files(inputs.daily_lines(spark, data_dir))
    output_dir = create_scratch_dir(spark, "output")
    error_dir = create_scratch_dir(spark, "errors")
    run_ingest(spark, input_dir, output_dir, DAILY_RECORD, DAILY_SCHEMA, error_dir)
    result = run_ingest(
        spark,
        input_dir,
        output_dir,
        DAILY_RECORD,
        inputs.daily_schema_since(spark, 1950),
        error_dir,
    )

    years_df = result.dataset.read(spark).selectExpr(
        "'partitions/' || string(year) AS output_name"
    )
    log_dfs = [
        read_lines(spark, result.reject_logs.folder(name)).select(lit(f"errors/{name}"))
        for name in CHANNELS
    ]
    return (
        reduce(DataFrame.union, log_dfs, years_df)
        .groupBy("output_name")
        .agg(count("*").alias("records"))
    )


def station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nested station reports using the same job with the station schemas, partitioned by network."""
    folder = inputs.write_text_files(inputs.station_lines(spark, data_dir))
    record = bundled_path("station.avsc")
    schema = bundled_path("station.schema.json")
    result = run_ingest(
        spark,
        folder,
        create_scratch_dir(spark, "output"),
        record,
        schema,
        partition_by=["network"],
    )
    return result.dataset.read(spark)


def ingest_and_publish_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "scratch_daily_readings",
    output_path: str | None = None,
) -> DataFrame:
    """Ingest the daily feed, publish it as an external table, and return yearly aggregates from that table.

    Without ``output_path`` the files are deleted when the application exits, so only set ``table`` together with it.
    """
    publish_table(
        spark, table, _ingest_daily(spark, data_dir, DAILY_SCHEMA, output_path).dataset
    )
    return (
        spark.table(table)
        .groupBy("year")
        .agg(
            count("*").alias("readings"),
            count_distinct("id").alias("stations"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def register_daily_table(
    spark: SparkSession, data_dir: str, table: str = "scratch_archived_readings"
) -> DataFrame:
    """Register an external table over directories named by year value, adding only the 1971 partition."""
    table_dir = f"{create_scratch_dir(spark, 'output')}/partitions"
    archive_df = inputs.read_archive(spark, data_dir)
    write_value_named_folders(archive_df, table_dir, "year")
    register_table(spark, table, Dataset(table_dir, archive_df.schema, ("year",)))
    attach_partition(spark, table, {"year": 1971}, f"{table_dir}/1971")
    return spark.table(table)


def scan_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and byte counts for each source file by scanning the files directly."""
    input_dir = create_scratch_dir(spark, "input")
    restore_files(read_table(spark, data_dir, "daily_lines"), input_dir)
    return (
        read_lines(spark, input_dir)
        .groupBy("source_file")
        .agg(
            count("*").alias("line_count"),
            count_if(col("raw").rlike(r"\A[ \t]*+\z")).alias("blank_lines"),
            F.sum(octet_length("raw")).alias("byte_count"),
            F.max(length("raw")).alias("longest_line"),
        )
    )


def _ingest_daily(
    spark: SparkSession,
    data_dir: str,
    input_schema: str | None,
    output_path: str | None = None,
) -> IngestResult:
    input_dir = inputs.write_text_files(inputs.daily_lines(spark, data_dir))
    return run_ingest(
        spark,
        input_dir,
        output_path or create_scratch_dir(spark, "output"),
        DAILY_RECORD,
        input_schema,
    )
