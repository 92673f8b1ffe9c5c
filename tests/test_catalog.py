"""Tests for registering stored datasets as external tables."""

import pyarrow.parquet as pq
import pytest

from feedweir.plans.compaction import write_value_named_folders
from feedweir.sinks.catalog import attach_partition, drop_table, register_table
from feedweir.sinks.dataset import Dataset
from tests.helpers import READINGS_SCHEMA, list_data_files, create_df, collect_rows


def test_external_table_reads_only_attached_partitions_and_keeps_files_on_drop(
    spark, tmp_path
):
    readings_df = create_df(
        spark,
        [("a", 1971, 2, 30, 1.0), ("b", 0, 1, 1, 2.0), ("c", -4, 1, 1, 3.0)],
        READINGS_SCHEMA,
    )
    table_dir = f"{tmp_path}/it's here"
    write_value_named_folders(readings_df, table_dir, "year")
    data_files = list_data_files(table_dir)
    assert [path.parent.name for path in data_files] == ["-4", "0", "1971"]
    assert pq.read_schema(data_files[0]).names == readings_df.columns

    for _ in range(2):
        register_table(
            spark, "some_years", Dataset(table_dir, readings_df.schema, ("year",))
        )
        assert collect_rows(spark.table("some_years")) == []
        attach_partition(spark, "some_years", {"year": 1971}, f"{table_dir}/1971")
        attach_partition(spark, "some_years", {"year": 1972}, f"{table_dir}/1972")
        assert collect_rows(spark.table("some_years")) == [("a", 2, 30, 1.0, 1971)]
    drop_table(spark, "some_years")
    assert not spark.catalog.tableExists("some_years")
    assert list_data_files(table_dir) == data_files


def test_drop_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("owns_its_files")
    with pytest.raises(ValueError, match="not an external table"):
        drop_table(spark, "owns_its_files")
    assert spark.table("owns_its_files").count() == 1
