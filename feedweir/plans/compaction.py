"""Compaction jobs that rewrite data into a target number of files without modifying the rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir import files
from feedweir.operators.skew import GroupSizes
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.sinks.journal import rewrite_once

MAX_FILE_ROWS = 10_000_000


def write_one_file_per_partition(
    df: DataFrame, target: Dataset, sizes: GroupSizes | None = None
) -> None:
    """Write exactly one file per partition. Partition row counts are computed first unless ``sizes`` is provided.

    A single task streams each entire partition. If partitions may be skewed and a single file is not
    required, use ``write_balanced_files``.
    """
    sizes = sizes or GroupSizes.of(df, target.partition_by)
    target.write(sizes.deal_out(df, max(sizes.total, 1)), maxRecordsPerFile=0)
    target.remember_columns(df.sparkSession)


def write_balanced_files(
    df: DataFrame, target: Dataset, min_files: int = 50, max_rows: int = MAX_FILE_ROWS
) -> None:
    """Split large partitions into files of at most ``min(ceil(total_rows / min_files), max_rows)`` rows.

    A partition that needs k files is distributed across k tasks. Each task rolls over to a new file at the row
    limit, so even with an uneven distribution there are at most k partially filled files and at most 2k in total.
    """
    sizes = GroupSizes.of(df, target.partition_by)
    rows_per_file = max(1, min(math.ceil(sizes.total / min_files), max_rows))
    target.write(sizes.deal_out(df, rows_per_file), maxRecordsPerFile=rows_per_file)
    target.remember_columns(df.sparkSession)


def compact_in_place(
    spark: SparkSession,
    dataset: Dataset,
    write_fn: Callable[[DataFrame, Dataset], None] = write_balanced_files,
) -> None:
    """Compact a dataset in place using one of the two writers above, preserving all stored columns."""
    source = dataset.with_stored_columns(spark)
    rewrite_once(
        spark,
        source,
        resolve_run_name("compaction"),
        lambda target: write_fn(source.read(spark), target),
    )


def write_value_named_folders(df: DataFrame, folder: str, column: str) -> None:
    """Write a new directory with subdirectories named by value only, such as ``1971``, keeping the column in the files.

    Partition discovery does not recognize these directories; each must be added to a table by its location.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    output_df = df.withColumn("bare_name", col(column))
    Dataset(folder, output_df.schema, ("bare_name",)).append(output_df)
    for name in files.list_names(spark, folder):
        if value := name.partition("=")[2]:
            files.move(spark, f"{folder}/{name}", f"{folder}/{value}")


def with_file_names(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read the dataset with a ``file_name`` column. File names are unique within a partition."""
    return dataset.read(spark).select("*", "_metadata.file_name")
