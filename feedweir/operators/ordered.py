"""Window functions for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from feedweir.operators.skew import MAX_GROUP_ROWS, find_heavy_keys, join_lookup
from feedweir.workspace import materialize

# Chunk id for groups that were not split.
_UNCHUNKED = -1

# Caps the number of tasks; beyond this, chunks get larger instead.
_MAX_CHUNKS = 50_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and totally ordered within each group by the ``order`` columns.

    Skewed groups are split into chunks of consecutive rows. Window functions run within each chunk,
    and values are carried across chunk boundaries using one summary row per chunk.
    """

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_chunks: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int = MAX_GROUP_ROWS,
    ) -> OrderedGroups:
        """Split groups with more than about ``max_rows`` rows into chunks. ``df`` should be materialized."""
        unchunked = df.withColumn("_chunk", lit(_UNCHUNKED))
        heavy_keys = find_heavy_keys(df, keys, max_rows)
        if heavy_keys is None:
            return cls(unchunked, keys, order, has_chunks=False)

        skewed = join_lookup(df, heavy_keys, keys, "semi")
        partitioned = skewed.repartitionByRange(
            min(skewed.count() // max_rows + 1, _MAX_CHUNKS), *keys, *order
        )
        # Range partition boundaries are nondeterministic, so the chunk ids must be materialized.
        chunks = materialize(partitioned.withColumn("_chunk", spark_partition_id()))
        non_skewed = join_lookup(unchunked, heavy_keys, keys, "anti")
        return cls(non_skewed.unionByName(chunks), keys, order, has_chunks=True)

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop("_chunk")

    def where(self, condition: Column | str) -> OrderedGroups:
        return replace(self, chunked=self.chunked.where(condition))

    def with_previous(self, name: str, column: str) -> OrderedGroups:
        """Add the previous row's value (lag) of a non-null column, or NULL for a group's first row."""
        last = max_by(column, struct(*self.order))
        return self._with_window(
            name,
            col(column),
            last,
            lambda value, window: lag(value).over(window),
            coalesce,
        )

    def with_next(self, name: str, column: str) -> OrderedGroups:
        """Add the next row's value (lead) of a non-null column, or NULL for a group's last row."""
        first = min_by(column, struct(*self.order))
        return self._with_window(
            name,
            col(column),
            first,
            lambda value, window: lead(value).over(window),
            coalesce,
        )

    def with_count_before(
        self, name: str, condition: Column | None = None
    ) -> OrderedGroups:
        """Add the number of preceding rows in the group, counting only those that match ``condition`` if given."""
        return self.with_sum_before(
            name, lit(1) if condition is None else condition.cast("int")
        )

    def with_sum_before(self, name: str, weight: Column) -> OrderedGroups:
        """Add the running sum of a non-null value within the group, excluding the current row."""

        def sum_preceding(value: Column, window: WindowSpec) -> Column:
            return (
                F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                )
                - value
            )

        return self._with_window(
            name,
            weight,
            F.sum(weight),
            sum_preceding,
            lambda local_sum, carry: local_sum + zeroifnull(carry),
        )

    def _with_window(
        self,
        name: str,
        value: Column,
        summary: Column,
        window_func: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply ``window_func`` within each chunk and across chunk summaries, then combine the results."""
        chunk_keys = [*self.keys, "_chunk"]
        windowed = self.chunked.withColumn(
            name,
            window_func(value, Window.partitionBy(*chunk_keys).orderBy(*self.order)),
        )
        if not self.has_chunks:
            return replace(self, chunked=windowed)
        carry_expr = window_func(
            col("_summary"), Window.partitionBy(*self.keys).orderBy("_chunk")
        )
        carries = (
            self.chunked.where(col("_chunk") != _UNCHUNKED)
            .groupBy(*chunk_keys)
            .agg(summary.alias("_summary"))
            .select(*chunk_keys, carry_expr.alias("_carry"))
        )
        joined = windowed.join(materialize(carries), chunk_keys, "left")
        return replace(
            self,
            chunked=joined.withColumn(name, combine(col(name), col("_carry"))).drop(
                "_carry"
            ),
        )
