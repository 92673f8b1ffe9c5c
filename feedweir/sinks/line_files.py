"""Write a DataFrame of lines to text files that round-trip without loss."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql.functions import col, concat, lit, row_number, when

from feedweir import files
from feedweir.operators.skew import join_lookup, task_count
from feedweir.session import temporary_settings
from feedweir.sources.lines import encode_file_name, row_index_in_task

_BYTE_ORDER_MARK = "\ufeff"

# Maximum open files per task. Beyond this limit, the task sorts its remaining lines by file.
_WRITE_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def write_lines(
    lines_df: DataFrame, folder: str, mode: str = "error", line_sep: str = "\n"
) -> None:
    """Write the ``raw`` column to text files without repartitioning."""
    _text_writer(lines_df.select(_protected(row_index_in_task() == 0))).mode(mode).text(
        folder, lineSep=line_sep
    )


def restore_files(df: DataFrame, folder: str) -> None:
    """Add one file per ``source_file`` to ``folder``, named by ``encode_file_name``. Line order is not preserved.

    Each file is streamed by a single task, so the largest file determines the runtime.
    """
    spark = df.sparkSession
    named_df = df.select(encode_file_name(col("source_file")).alias("name"), "raw")
    num_tasks = task_count(df)
    output_df = named_df.repartition(num_tasks, "name")
    bom_files_df = (
        named_df.where(col("raw").startswith(_BYTE_ORDER_MARK))
        .select("name")
        .distinct()
    )
    if not bom_files_df.isEmpty():
        # Sort only the rare files with a line starting with U+FEFF, since only they need the first line identified.
        is_first = row_number().over(Window.partitionBy("name").orderBy("raw")) == 1
        sorted_df = join_lookup(named_df, bom_files_df, ["name"], "semi").select(
            "name", _protected(is_first)
        )
        output_df = (
            join_lookup(named_df, bom_files_df, ["name"], "anti")
            .repartition(num_tasks, "name")
            .union(sorted_df)
        )

    staging_dir = files.UniqueFolder(spark, folder, "_restoring")
    staging_path = f"{staging_dir.path}/files"
    with temporary_settings(spark, _WRITE_WITHOUT_SORTING):
        _text_writer(output_df).partitionBy("name").text(staging_path)

    def publish_file(subdir: str) -> None:
        (part_file,) = files.list_names(spark, f"{staging_path}/{subdir}")
        files.move(
            spark,
            f"{staging_path}/{subdir}/{part_file}",
            f"{folder}/{unquote(subdir.removeprefix('name='))}",
        )

    files.run_in_parallel(
        publish_file,
        [
            name
            for name in files.list_names(spark, staging_path)
            if name.startswith("name=")
        ],
    )
    staging_dir.remove()


def _protected(is_first: Column) -> Column:
    """Prepend a byte order mark if a file's first line starts with U+FEFF, which readers would otherwise strip."""
    needs_bom = is_first & col("raw").startswith(_BYTE_ORDER_MARK)
    return (
        when(needs_bom, concat(lit(_BYTE_ORDER_MARK), "raw"))
        .otherwise(col("raw"))
        .alias("raw")
    )


def _text_writer(lines_df: DataFrame) -> DataFrameWriter:
    return lines_df.write.options(compression="none", maxRecordsPerFile=0)
