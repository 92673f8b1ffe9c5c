"""Registration of datasets as external tables in the session catalog. No data is copied or deleted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from feedweir import files
from feedweir.functions.sql import identifier, quote
from feedweir.sinks.dataset import Dataset


def register_table(spark: SparkSession, name: str, dataset: Dataset) -> None:
    """Drop and recreate an external table. Partitions are visible only once added to the catalog."""
    drop_table(spark, name)
    partition_by = ", ".join(map(identifier, dataset.partition_by))
    spark.sql(
        f"CREATE TABLE {_table(name)} ({dataset.columns_ddl}) USING {dataset.file_format}"
        + (f" PARTITIONED BY ({partition_by})" if partition_by else "")
        + f" LOCATION {quote(files.qualify_path(spark, dataset.path))}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {_table(name)}")


def attach_partition(
    spark: SparkSession,
    name: str,
    partition_values: Mapping[str, object],
    location: str,
) -> None:
    """Register a directory as the partition with the given column values, regardless of the directory's name."""
    spec = ", ".join(
        f"{identifier(column)} = {quote(str(value))}"
        for column, value in partition_values.items()
    )
    quoted_location = quote(files.qualify_path(spark, location))
    spark.sql(
        f"ALTER TABLE {_table(name)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {quoted_location}"
    )


def publish_table(spark: SparkSession, name: str, dataset: Dataset) -> None:
    """Register a dataset and all of its partitions as an external table."""
    register_table(spark, name, dataset)
    attach_all_partitions(spark, name, dataset)


def attach_all_partitions(spark: SparkSession, name: str, dataset: Dataset) -> None:
    """Recover new partitions and refresh the table to pick up changes in existing ones."""
    files.make_folder(spark, dataset.path)
    if dataset.partition_by:
        spark.sql(f"ALTER TABLE {_table(name)} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {_table(name)}")


def _table(name: str) -> str:
    return ".".join(map(identifier, name.split(".")))
