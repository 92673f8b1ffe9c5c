"""A file-based dataset, optionally partitioned by one or more columns."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from feedweir import files
from feedweir.functions.sql import identifier, quote
from feedweir.operators.skew import MAX_GROUP_ROWS, GroupSizes, join_lookup
from feedweir.session import temporary_settings

# Writer options per file format: Snappy Parquet with 500 MiB row groups, or uncompressed JSON Lines.
FORMATS = {
    "parquet": {"compression": "snappy", "parquet.block.size": 500 * 1024 * 1024},
    "json": {"compression": "none", "ignoreNullFields": False},
}

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Target rows per task for large writes. This also determines the output file size.
TASK_ROWS = 20_000_000

_MAX_LISTED_PARTITIONS = 1000

# Each task streams rows to a file and falls back to sorting only when it encounters a second partition.
_SORT_ONLY_MIXED_TASKS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class Dataset:
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        names = self.schema.names
        if self.file_format not in FORMATS:
            raise ValueError(
                f"format must be one of {sorted(FORMATS)}, not {self.file_format!r}"
            )
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(
                f"column names must differ by more than their case: {names}"
            )
        if not set(self.partition_by) < set(names):
            raise ValueError(
                f"partition columns {self.partition_by} must be some, but not all, of {names}"
            )

    @property
    def columns_ddl(self) -> str:
        return ", ".join(
            f"{identifier(field.name)} {field.dataType.simpleString()}"
            for field in self.schema
        )

    @property
    def partition_column(self) -> str:
        """The single partition column. Jobs that target specific partitions require exactly one."""
        if len(self.partition_by) != 1:
            raise ValueError(f"expected one partition column, not {self.partition_by}")
        return self.partition_by[0]

    def check_merge_keys(self, keys: Sequence[str]) -> None:
        """Validate that the merge keys include the partition column and are not nullable.

        All rows for a key must be in the same partition, and a null key would never match an existing row.
        """
        if self.partition_column not in keys or any(
            self.schema[key].nullable for key in keys
        ):
            raise ValueError(
                f"merge keys must include {self.partition_column} and cannot be nullable: {keys}"
            )

    def within_partitions_of(
        self, existing_df: DataFrame, reference_df: DataFrame
    ) -> DataFrame:
        """Filter ``existing_df`` to the partitions present in ``reference_df``.

        Uses an IN filter to enable partition pruning, or a semi join if there are too many partitions to list.
        """
        column = self.partition_column
        partitions_df = reference_df.select(column).distinct()
        partition_rows = partitions_df.take(_MAX_LISTED_PARTITIONS + 1)
        if len(partition_rows) > _MAX_LISTED_PARTITIONS:
            return join_lookup(existing_df, partitions_df, [column], "semi").select(
                *existing_df.columns
            )
        data_type = self.schema[column].dataType.simpleString()
        literals = ", ".join(
            f"CAST({quote(_as_text(value))} AS {data_type})"
            for (value,) in partition_rows
        )
        return existing_df.where(
            f"{identifier(column)} IN ({literals})" if partition_rows else "false"
        )

    def remember_columns(self, spark: SparkSession) -> None:
        """Save this schema under ``_schemas``, alongside the schemas of earlier writes."""
        schema_json = self.schema.json()
        path = f"{self.path}/_schemas/{sha256(schema_json.encode()).hexdigest()}.json"
        if not files.exists(spark, path):
            self.with_stored_columns(spark)
            files.write_text_atomic(spark, path, schema_json)

    def with_stored_columns(self, spark: SparkSession) -> Dataset:
        """Return the dataset with all saved schemas merged into its own. Raise if a column's type has changed."""
        fields = {field.name: field for field in self.schema}
        for name in files.list_names(spark, f"{self.path}/_schemas"):
            if name.endswith(".json"):
                for field in StructType.fromJson(
                    json.loads(files.read_text(spark, f"{self.path}/_schemas/{name}"))
                ):
                    known = fields.setdefault(
                        field.name,
                        StructField(field.name, field.dataType, True, field.metadata),
                    )
                    if known.dataType != field.dataType:
                        raise ValueError(
                            f"{self.path} stores {field.name} as {field.dataType.simpleString()}"
                        )
        return replace(self, schema=StructType(list(fields.values())))

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Select the dataset's columns from ``df``, filling missing columns with their default value or null."""
        missing = [field for field in self.schema if field.name not in df.columns]
        defaults = {
            f.name: expr(f.metadata.get("EXISTS_DEFAULT", "NULL")).cast(f.dataType)
            for f in missing
        }
        return df.withColumns(defaults).select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with columns in schema order. A filter on a partition column skips whole folders."""
        # Pass column defaults only for Parquet. The JSON reader would re-evaluate them for every row.
        schema = self.schema if self.file_format == "parquet" else self.columns_ddl
        return spark.read.load(self.path, self.file_format, schema).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, sized_like: DataFrame | None = None) -> None:
        """Overwrite the entire dataset directory, including stale partitions and partial files.

        Rows per partition are counted first. If ``df`` is expensive to compute, pass ``sized_like`` to count instead.
        """
        self.write(self._clustered(df, sized_like))
        self.remember_columns(df.sparkSession)

    def append(
        self, df: DataFrame, sized_like: DataFrame | GroupSizes | None = None
    ) -> None:
        """Append rows as new files. Jobs that may be interrupted and retried should append through the journal."""
        self.write(self._clustered(df, sized_like), "append")

    def append_apart(
        self,
        df: DataFrame,
        column: str,
        prefixes: Mapping[object, str],
        sized_like: DataFrame | None = None,
    ) -> None:
        """Append rows to separate files for each value of ``column``, without storing that column.

        ``prefixes`` maps each non-null value to its file name prefix.
        """
        spark = df.sparkSession
        schema = StructType([*self.schema, df.schema[column]])
        staging_dir = files.UniqueFolder(spark, self.path, "_appending")
        Dataset(
            staging_dir.path, schema, (self.partition_column, column), self.file_format
        ).append(df, sized_like)
        prefix_by_dir = {
            f"{column}={_as_text(value)}": prefix for value, prefix in prefixes.items()
        }

        def publish_partition(partition: str) -> None:
            source = f"{staging_dir.path}/{partition}"
            target = f"{self.path}/{partition}"
            files.make_folder(spark, target)
            for subdir in files.list_names(spark, source):
                for name in files.list_names(spark, f"{source}/{subdir}"):
                    files.move(
                        spark,
                        f"{source}/{subdir}/{name}",
                        f"{target}/{prefix_by_dir.get(subdir, '')}{name}",
                    )

        files.run_in_parallel(
            publish_partition,
            [name for name in files.list_names(spark, staging_dir.path) if "=" in name],
        )
        staging_dir.remove()

    def folder_name(self, value: object) -> str:
        """Return the directory name for a value of the first partition column."""
        escaped = _ESCAPED_IN_FOLDER_NAMES.sub(
            lambda match: f"%{ord(match[0]):02X}", _as_text(value)
        )
        return f"{self.partition_by[0]}={escaped}"

    def partition(self, value: object) -> Dataset:
        """Return one top-level partition as a dataset, without its partition column."""
        column, *subpartition_columns = self.partition_by
        schema = StructType([field for field in self.schema if field.name != column])
        return Dataset(
            f"{self.path}/{self.folder_name(value)}",
            schema,
            tuple(subpartition_columns),
            self.file_format,
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites the entire dataset without repartitioning ``df``."""
        return (
            df.select(*self.schema.names)
            .write.format(self.file_format)
            .mode("overwrite")
            .options(partitionOverwriteMode="static", **FORMATS[self.file_format])
            .partitionBy(*self.partition_by)
        )

    def write(self, df: DataFrame, mode: str = "overwrite", **options: int) -> None:
        """Save ``df`` using ``writer``. Tasks that write a single partition skip the sort, regardless of size."""
        with temporary_settings(
            df.sparkSession, _SORT_ONLY_MIXED_TASKS if self.partition_by else {}
        ):
            self.writer(df).mode(mode).options(**options).save(self.path)

    def _clustered(
        self, df: DataFrame, sized_like: DataFrame | GroupSizes | None = None
    ) -> DataFrame:
        """Repartition so that each small partition is written as one file and large ones are split across tasks."""
        if not self.partition_by:
            return df
        if isinstance(sized_like, GroupSizes):
            sizes = sized_like
        else:
            sizes = GroupSizes.of(
                df if sized_like is None else sized_like, self.partition_by
            )
        rows_per_task = sizes.total // (
            2 * df.sparkSession.sparkContext.defaultParallelism
        )
        return sizes.deal_out(df, min(max(rows_per_task, MAX_GROUP_ROWS), TASK_ROWS))


def _as_text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
