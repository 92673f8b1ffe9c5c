"""An aggregate table maintained incrementally by a stream, at a cost proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedweir.sinks.dataset import Dataset
from feedweir.sinks.journal import append_once, rewrite_once

_BATCHES_PER_COMPACTION = 16

# Spark includes the same UUID in the names of all files from one write.
_WRITE_ID = "regexp_extract(_metadata.file_name, '^part-[0-9]+-(.{36})')"


@dataclass(frozen=True)
class SummaryTable:
    """A merge-on-read table. Batches append partial aggregates to ``parts``, and ``combine`` merges them by key.

    ``combine`` must give the same result however its input was pre-aggregated. ``columns`` lists the output columns.
    """

    parts: Dataset
    combine: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]

    @property
    def path(self) -> str:
        return self.parts.path

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(self.parts.read(spark)).select(*self.columns)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Idempotently append the aggregates of a materialized batch, and compact the table periodically."""
        append_once(
            self.parts, f"batch_{batch_id}", self.combine(batch_df), sized_like=batch_df
        )
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self.compact(batch_df.sparkSession, f"compaction_{batch_id}")

    def compact(
        self, spark: SparkSession, change_id: str, min_growth: float = 0.5
    ) -> None:
        """Compact partitions to one row per key if growth relative to their largest write exceeds ``min_growth``.

        The threshold keeps the total compaction cost proportional to the number of rows added.
        """
        column = self.parts.partition_column

        def write_compacted(target: Dataset) -> None:
            existing_df = self.parts.read(spark)
            write_counts_df = existing_df.groupBy(column, expr(_WRITE_ID)).count()
            growth_df = write_counts_df.groupBy(column).agg(
                (F.sum("count") / F.max("count") - 1).alias("growth")
            )
            to_compact_df = self.parts.within_partitions_of(
                existing_df, growth_df.where(col("growth") > min_growth)
            )
            target.append(self.combine(to_compact_df), sized_like=to_compact_df)

        rewrite_once(spark, self.parts, change_id, write_compacted)
