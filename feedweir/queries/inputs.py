"""Input tables and schemas for the predefined queries."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from feedweir import files
from feedweir.operators.route import route
from feedweir.operators.skew import join_lookup
from feedweir.plans.output import Output
from feedweir.schemas import Feed, InputSchema, bundled_path
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.line_files import write_lines
from feedweir.sources.tables import read_table, repartition_if_underpartitioned
from feedweir.workspace import materialize, create_scratch_dir

DAILY_RECORD = bundled_path("daily.avsc")
DAILY_SCHEMA = bundled_path("daily.schema.json")

# Natural key of a reading. The stored dataset does not enforce uniqueness on it.
STATION_DAY = ("id", "year", "month", "day")


def daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underpartitioned(
        read_table(spark, data_dir, "daily_lines"), "line_id"
    )


def split_lines_by_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the lines into those from files that had fully landed by the end of January 2025 and the rest."""
    df = read_table(spark, data_dir, "daily_lines")
    later_files_df = materialize(
        df.where("landed_at >= TIMESTAMP_NTZ '2025-02-01'")
        .select("source_file")
        .distinct()
    )
    earlier_df, later_df = (
        join_lookup(df, later_files_df, ["source_file"], how)
        for how in ("anti", "semi")
    )
    return earlier_df, later_df


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underpartitioned(
        read_table(spark, data_dir, "station_lines"), "line_id"
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_archive")


def daily_feed(spark: SparkSession) -> Feed:
    return Feed.load(spark, DAILY_RECORD, DAILY_SCHEMA)


def bundled_schema(spark: SparkSession, name: str) -> InputSchema:
    return InputSchema.parse(
        files.read_text(spark, bundled_path(f"{name}.schema.json"))
    )


def daily_schema_since(spark: SparkSession, min_year: int) -> str:
    """Write a copy of the daily schema with the given minimum year and return its path."""
    schema = json.loads(files.read_text(spark, DAILY_SCHEMA))
    schema["properties"]["year"]["minimum"] = min_year
    path = f"{create_scratch_dir(spark, 'schema')}/daily.schema.json"
    files.write_text(spark, path, json.dumps(schema))
    return path


def routed_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(daily_lines(spark, data_dir), daily_feed(spark))


def new_output(spark: SparkSession) -> Output:
    return Output(create_scratch_dir(spark, "output"))


def write_text_files(lines_df: DataFrame) -> str:
    """Write the lines as text files in a new scratch directory and return its path."""
    input_dir = f"{create_scratch_dir(lines_df.sparkSession, 'input')}/lines"
    write_lines(lines_df, input_dir)
    return input_dir


def store_archive(spark: SparkSession, data_dir: str, output: Output) -> Dataset:
    """Seed the output dataset with the archive to simulate previous loads."""
    dataset = output.dataset(daily_feed(spark).record)
    dataset.replace(read_archive(spark, data_dir))
    return dataset
