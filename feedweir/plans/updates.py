"""Jobs that update an existing dataset: append, partition overwrite and upsert.

Each job commits through the dataset's journal, preserves the reject logs of previous runs and adds its counters to
the history. Runs with an explicit ``run_name`` are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import BooleanType, StructField, StructType

from feedweir import files
from feedweir.operators.counters import Counters
from feedweir.operators.route import route
from feedweir.operators.skew import FrameStats, GroupSizes, join_lookup
from feedweir.operators.versions import ARRIVAL_ORDER, prepare_upserts
from feedweir.plans.output import Output, load_appending_logs
from feedweir.schemas import Feed
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.sinks.journal import (
    append_once,
    change_count,
    journal_folder,
    replaced_partitions,
    rewrite_once,
)

_REPLACES_FIELD = StructField("_replaces", BooleanType())


class MergeResult(NamedTuple):
    """Result of a merge: ``merged`` holds the upserted rows and ``replaced`` the affected partitions before the merge.

    In ``merged``, ``_replaces`` indicates whether a row replaced existing rows.
    """

    dataset: Dataset
    merged: Dataset
    replaced: Dataset
    keys: Sequence[str]
    counters: Counters

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full dataset with each row's merge outcome: 'inserted', 'updated' or 'kept'.

        If the files are labelled and the dataset has not changed since the merge, the outcome is derived from
        file names. Otherwise it is derived from a join on the merge keys.
        """
        df = self.dataset.read(spark)
        version = change_count(spark, self.dataset)
        if files.exists(spark, _labelled_marker_path(self.merged, version)):
            name = col("_metadata.file_name")
            prefixes = _file_prefixes(version)
            is_update = when(name.startswith(prefixes[True]), True).when(
                name.startswith(prefixes[False]), False
            )
            df = df.withColumn("_replaces", is_update)
        else:
            df = join_lookup(
                df,
                self.merged.read(spark).select(*self.keys, "_replaces"),
                self.keys,
                "left",
            )
        outcome = expr(
            "CASE WHEN _replaces THEN 'updated' WHEN NOT _replaces THEN 'inserted' ELSE 'kept' END"
        )
        return df.select(*self.dataset.schema.names, outcome.alias("outcome"))


def append_lines(
    lines_df: DataFrame, feed: Feed, output: Output, run_name: str | None = None
) -> Counters:
    """Append accepted lines as new files. The record schema may add fields that existing files lack."""
    dataset, run_name = output.dataset(feed.record), resolve_run_name("add", run_name)
    return load_appending_logs(
        route(lines_df, feed),
        output,
        run_name,
        lambda df: append_once(dataset, run_name, df),
    )


def reload_partitions(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    values: Sequence[object],
    run_name: str | None = None,
) -> Counters:
    """Overwrite the partitions in ``values`` from the input lines, truncating any that have no accepted lines."""
    dataset, run_name = output.dataset(feed.record), resolve_run_name(
        "reload", run_name
    )
    partition_column = dataset.partition_column

    def overwrite_partitions(df: DataFrame) -> int:
        reload_df = df.where(col(partition_column).isin(list(values)))
        rewrite_once(
            lines_df.sparkSession,
            dataset,
            run_name,
            lambda target: target.append(reload_df),
            emptied=values,
        )
        return reload_df.count()

    return load_appending_logs(
        route(lines_df, feed), output, run_name, overwrite_partitions
    )


def merge_lines(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    keys: Sequence[str],
    run_name: str | None = None,
    label_files: bool = False,
) -> MergeResult:
    """Upsert the latest accepted line for each key, replacing all existing rows with that key.

    Only partitions with accepted lines are read, and each is written once. Existing rows keep columns that are
    missing from the feed's record schema; new rows get the defaults for those columns, or null if there is none.

    With ``label_files``, inserted and updated rows are written to separate files prefixed with their outcome.
    Reading the outcomes then requires no shuffle, but a small partition has up to three files instead of one.
    """
    spark, dataset, run_name = (
        lines_df.sparkSession,
        output.dataset(feed.record),
        resolve_run_name("merge", run_name),
    )
    dataset.check_merge_keys(keys)
    existing = dataset.with_stored_columns(spark)
    merged = Dataset(
        journal_folder(dataset, f"merged/{run_name}"),
        StructType([*dataset.schema, _REPLACES_FIELD]),
    )

    def write_merged_partitions(df: DataFrame, target: Dataset) -> None:
        affected_df = existing.within_partitions_of(existing.read(spark), df)
        stats = FrameStats.of(affected_df, existing.partition_by, keys)
        merged.replace(prepare_upserts(df, affected_df, keys, census=stats))
        changes_df = merged.read(spark)
        unchanged_df = join_lookup(
            affected_df,
            changes_df.where("_replaces").select(*keys),
            keys,
            "anti",
            census=stats,
        )
        if label_files:
            align_schema = replace(
                existing, schema=StructType([*existing.schema, _REPLACES_FIELD])
            ).with_defaults
            upserts_df = align_schema(changes_df)
            version = change_count(spark, dataset) + 1
            sizing_df = align_schema(affected_df).union(upserts_df)
            target.append_apart(
                align_schema(unchanged_df).union(upserts_df),
                "_replaces",
                _file_prefixes(version),
                sizing_df,
            )
            files.write_text(spark, _labelled_marker_path(merged, version))
        else:
            upserts_df = existing.with_defaults(changes_df)
            sizes = stats.sizes + GroupSizes.of(upserts_df, existing.partition_by)
            target.append(unchanged_df.unionByName(upserts_df), sized_like=sizes)

    def upsert(df: DataFrame) -> int:
        rewrite_once(
            spark,
            existing,
            run_name,
            lambda target: write_merged_partitions(df, target),
        )
        return merged.read(spark).count()

    counters = load_appending_logs(
        route(lines_df, feed), output, run_name, upsert, *ARRIVAL_ORDER
    )
    return MergeResult(
        dataset, merged, replaced_partitions(dataset, run_name), keys, counters
    )


def _file_prefixes(version: int) -> dict[bool, str]:
    """Return file name prefixes keyed by ``_replaces``. The version distinguishes them from those of earlier merges."""
    return {True: f"updated-{version}-", False: f"inserted-{version}-"}


def _labelled_marker_path(merged: Dataset, version: int) -> str:
    return f"{merged.path}/_labelled-{version}"
