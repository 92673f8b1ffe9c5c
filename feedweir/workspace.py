"""Materialize intermediate DataFrames to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedweir import files
from feedweir.session import temporary_settings

# Shuffle files are not read again after the write, but Spark would otherwise keep them until the next GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder within the shared ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = files.UniqueFolder(spark, _get_checkpoint_dir(spark), label)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size statistics.
    """
    return _written(df, create_scratch_dir(df.sparkSession, "table"))


class StagingTables:
    """Context manager for a job's temporary tables. Any tables not yet released are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, files.UniqueFolder] = {}

    def __enter__(self) -> StagingTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a staging table and read it back. See ``materialize``."""
        folder = files.UniqueFolder(
            df.sparkSession, _get_checkpoint_dir(df.sparkSession), "stage"
        )
        try:
            stored = _written(df, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[stored] = folder
        return stored

    def release(self, *stored: DataFrame) -> None:
        for df in stored:
            self._folders.pop(df).remove()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, then delete its files."""
    with StagingTables() as staging:
        yield staging.store(df)


def _written(df: DataFrame, folder: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
