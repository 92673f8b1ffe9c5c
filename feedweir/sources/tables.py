"""Read Parquet tables by name from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators.skew import split_count
from feedweir.session import clone_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_with_bounded_splits(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, limiting the rows per input split as far as Parquet row groups allow.

    Spark splits files by byte size, so a split of highly compressed data can hold tens of millions of rows.
    """
    df = read_table(spark, data_dir, name)
    num_splits = split_count(df)
    if num_splits <= df.rdd.getNumPartitions():
        return df
    # Lower openCostInBytes as well, since it acts as the minimum split size.
    settings = {
        "spark.sql.files.minPartitionNum": str(num_splits),
        "spark.sql.files.openCostInBytes": "1",
    }
    # A scan uses the split settings of the session that created it. The union binds it to the caller's session.
    return df.limit(0).union(read_table(clone_session(spark, settings), data_dir, name))


def repartition_if_underpartitioned(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use half of them.

    Compressed lines are expensive to parse relative to their size on disk. Scans that already
    have enough splits, including all large ones, are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, unique_column)
    )
