"""Read files as one row per line. A leading byte order mark is stripped from each file."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    shiftright,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

# Each line has a unique ID that orders it within its file, a source file, an arrival time and its raw text.
LINE_SCHEMA = "line_id BIGINT, source_file STRING, landed_at TIMESTAMP_NTZ, raw STRING"

# Extensions that make Spark treat a file as compressed or still being copied.
_SPECIAL_EXTENSIONS = "bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd|_COPYING_"

# Skip the checksum file lookup for local files, because it fails for names containing a colon.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# A file must never be skipped because of its age.
_MAX_FILE_AGE = "36500d"


def encode_file_name(name: Column) -> Column:
    """Percent-encode colons and the dot of a special extension in a text file name. The readers decode it again."""
    escaped = regexp_replace(name, "%(?=25|3A|2E)", "%25")
    return regexp_replace(
        regexp_replace(escaped, ":", "%3A"),
        rf"(?i)\.(?=(?:{_SPECIAL_EXTENSIONS})\z)",
        "%2E",
    )


def row_index_in_task() -> Column:
    """Return the zero-based index of each row within its task."""
    return monotonically_increasing_id() % 2**33


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files, directories or globs into ``source_file`` and ``raw`` columns, including blank lines."""
    return (
        spark.read.options(**_WITHOUT_CHECKSUMS)
        .text(path)
        .select(_source_file(), col("value").alias("raw"))
    )


def read_listed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Call ``read_lines`` on literal file paths, escaping any glob characters."""
    return read_lines(
        spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``source_file``, ``path`` and ``length`` for each non-empty file without reading its contents."""
    return (
        spark.read.options(**_WITHOUT_CHECKSUMS)
        .load(path, "binaryFile")
        .select(_source_file(), "path", "length")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with ``LINE_SCHEMA`` from a directory and its subdirectories."""
    return _stream_reader(spark, files_per_batch).schema(LINE_SCHEMA).parquet(folder)


def stream_text_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files in a directory and its subdirectories. Files must be added atomically.

    ``landed_at`` is the file modification time in UTC. A stream cannot number its rows, so the result has
    ``split_start`` instead of ``line_id``. ``with_line_ids`` uses it to assign IDs within each batch.
    """
    mtime = col("_metadata.file_modification_time")
    return (
        _stream_reader(spark, files_per_batch)
        .text(folder)
        .select(
            col("_metadata.file_block_start").alias("split_start"),
            _source_file(),
            timestamp_add(
                "MICROSECOND", unix_micros(mtime), expr("TIMESTAMP_NTZ '1970'")
            ).alias("landed_at"),
            col("value").alias("raw"),
        )
    )


def with_line_ids(batch_df: DataFrame) -> DataFrame:
    """Add a ``line_id``, if missing, that orders lines within each file. The batch must not have been shuffled."""
    if "line_id" in batch_df.columns:
        return batch_df
    # Splits start at least 1 KiB apart and have fewer than 2**31 lines.
    return batch_df.withColumn(
        "line_id", shiftleft(shiftright("split_start", 10), 31) + row_index_in_task()
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Without recursiveFileLookup, Spark reads the entire batch twice if any file name looks like a glob.
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True, **_WITHOUT_CHECKSUMS
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _source_file() -> Column:
    # The scan returns URI-encoded names, in which "+" is literal and must not be decoded as a space.
    disk_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    decoded_name = f"regexp_replace(replace(replace({disk_name}, '%3A', ':'), '%2E', '.'), '%25(?=25|3A|2E)', '%')"
    return expr(
        f"IF(contains(_metadata.file_name, '%'), {decoded_name}, _metadata.file_name)"
    ).alias("source_file")
