"""Data skew handling: hot key detection, salting, and joins that scale to any input size."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, desc, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.functions.sql import identifier
from feedweir.session import override_scan_splits, override_shuffle_partitions
from feedweir.workspace import materialize

# Maximum number of rows for one key that a single task should process.
MAX_GROUP_ROWS = 200_000

# Target number of rows per task for an aggregation, sort or join.
ROWS_PER_TASK = 500_000

# A task that only scans and writes shuffle output can process this multiple of ROWS_PER_TASK.
_SCAN_FACTOR = 4

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Keys with at least this fraction of the rows are salted. At most 1 / HOT_SHARE keys can qualify.
HOT_SHARE = 0.001
_MAX_HOT_KEYS = round(1 / HOT_SHARE)
_MAX_SALTS = 4096

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLE_HITS = 100

# One input split sends a group's rows to at most this many tasks, which keeps shuffle blocks large.
_TASKS_PER_SPLIT = 16


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys with more than about ``max_rows`` rows and their ``_estimated_rows``, or None if there are none.

    Detection uses a sample, which affects only how a job distributes its work, never its results.
    """
    fraction = min(1.0, _SAMPLE_HITS / max_rows)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    estimate = (col("count") / fraction).alias("_estimated_rows")
    heavy_keys_df = counts_df.where(col("count") > max_rows * fraction).select(
        *keys, estimate
    )
    return None if heavy_keys_df.isEmpty() else materialize(heavy_keys_df)


def task_count(
    df: DataFrame, row_multiplier: float = 1, census: FrameStats | None = None
) -> int:
    """Return the number of tasks needed to shuffle ``row_multiplier`` times the rows of ``df``.

    Pass a materialized DataFrame, or its statistics as ``census``.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size. Readings
    compress so well that in either case a task would receive many millions of rows.
    """
    return _task_count_for_rows(
        df.sparkSession, (census.sizes.total if census else df.count()) * row_multiplier
    )


def split_count(df: DataFrame) -> int:
    """Return the number of splits for a scan that feeds a wide shuffle, where each task buffers its entire split."""
    return math.ceil(df.count() / (_SCAN_FACTOR * ROWS_PER_TASK))


@contextmanager
def bounded_groupings(spark: SparkSession, n_groups: int) -> Iterator[None]:
    """Temporarily set scan and shuffle parallelism so each task holds a bounded share of ``n_groups`` groups."""
    n_tasks = _task_count_for_rows(spark, n_groups)
    with override_scan_splits(spark, n_tasks), override_shuffle_partitions(
        spark, n_tasks
    ):
        yield


def reduce_by(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    sized_like: DataFrame,
    max_rows: int = MAX_GROUP_ROWS,
    n_tasks: int | None = None,
    census: FrameStats | None = None,
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size and apply ``reduce_fn``.

    Rows with heavy keys are pre-aggregated and materialized, with parallelism scaled to their count, so ``reduce_fn``
    must accept its own output.
    ``sized_like`` is the materialized source of ``df``. Results with equal ``n_tasks`` join without a shuffle.
    Passing its statistics for the same keys as ``census`` skips the count and, if no key is heavy, the sampling.
    """
    heavy_keys_df = (
        None
        if census and census.is_even
        else find_heavy_keys(sized_like, keys, max_rows)
    )
    if heavy_keys_df is not None:
        spark = df.sparkSession
        skewed_df = join_lookup(df, heavy_keys_df, keys, "semi")
        with override_shuffle_partitions(
            spark,
            _task_count_for_rows(
                spark, heavy_keys_df.agg(F.sum("_estimated_rows")).first()[0]
            ),
        ):
            reduced_df = materialize(reduce_fn(skewed_df))
        df = join_lookup(df, heavy_keys_df, keys, "anti").unionByName(reduced_df)
    return reduce_fn(
        df.repartition(n_tasks or task_count(sized_like, census=census), *keys)
    )


@dataclass(frozen=True)
class GroupSizes:
    """The ``total`` row count and the row counts of the largest groups, indexed by key hash."""

    keys: Sequence[str]
    by_hash: Mapping[int, int]
    total: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> GroupSizes:
        """Compute group sizes, collecting only the ``1 / HOT_SHARE`` largest, since no more than that can be hot.

        For pre-aggregated input, ``weight`` names the column that holds the row counts.
        """
        size = F.sum(weight) if weight else count("*")
        sizes_df = (
            df.groupBy(*keys)
            .agg(size.alias("count"))
            .selectExpr(_key_hash(keys), "count")
        )
        largest = dict(sizes_df.orderBy(desc("count")).take(_MAX_HOT_KEYS))
        return cls(
            keys,
            largest,
            (
                sum(largest.values())
                if len(largest) < _MAX_HOT_KEYS
                else df.agg(size).first()[0]
            ),
        )

    def __add__(self, other: GroupSizes) -> GroupSizes:
        return GroupSizes(
            self.keys,
            Counter(self.by_hash) + Counter(other.by_hash),
            self.total + other.total,
        )

    def deal_out(self, df: DataFrame, target_rows: int) -> DataFrame:
        """Repartition by group, salting groups larger than ``target_rows`` across dedicated partitions.

        Only groups that are small enough to sort share a partition with others.
        The salt is derived from a row's input split and content. This spreads even identical rows
        and, unlike a random salt, is deterministic across task retries.
        """
        range_entries = []
        n_dedicated = 0
        small_group_limit = min(target_rows, ROWS_PER_TASK)
        for key_hash, size in self.by_hash.items():
            if size > small_group_limit:
                range_entries.append(
                    f"{key_hash}L, struct({n_dedicated} AS first, {math.ceil(size / target_rows)} AS length)"
                )
                n_dedicated += math.ceil(size / target_rows)
        small_group_rows = self.total - sum(
            size for size in self.by_hash.values() if size > small_group_limit
        )
        n_shared = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(small_group_rows / small_group_limit),
        )

        partition_id = f"{n_dedicated} + pmod({_key_hash(self.keys)}, {n_shared})"
        if range_entries:
            partition_range = f"map({', '.join(range_entries)})[{_key_hash(self.keys)}]"
            salt = f"spark_partition_id() + pmod({_key_hash(df.columns)}, {_TASKS_PER_SPLIT})"
            partition_id = f"coalesce({partition_range}.first + ({salt}) % {partition_range}.length, {partition_id})"
        return (
            df.selectExpr("*", f"int({partition_id}) AS _task")
            .repartitionById(n_dedicated + n_shared, "_task")
            .drop("_task")
        )


@dataclass(frozen=True)
class FrameStats:
    """Precomputed statistics for planning a DataFrame's shuffles, joins and writes without rescanning it.

    ``is_even`` is true if no heavy key was detected. The statistics affect only work distribution, never results.
    """

    sizes: GroupSizes
    is_even: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_columns: Sequence[str],
        keys: Sequence[str],
        max_rows: int = MAX_GROUP_ROWS,
    ) -> FrameStats:
        """Count rows by ``group_columns`` and sample ``keys``, which must include those columns, in one pass."""
        fraction = min(1.0, _SAMPLE_HITS / max_rows)
        sampled_key = (
            f"IF(rand(0) < {fraction}, {_key_hash(keys)}, NULL) AS sampled_key"
        )
        is_heavy = col("sampled_key").isNotNull() & (col("count") > max_rows * fraction)
        largest = (
            df.selectExpr(f"{_key_hash(group_columns)} AS group_hash", sampled_key)
            .groupBy("group_hash", "sampled_key")
            .count()
            .groupBy("group_hash")
            .agg(F.sum("count").alias("size"), bool_or(is_heavy).alias("has_heavy_key"))
            .orderBy(desc("has_heavy_key"), desc("size"))
            .take(_MAX_HOT_KEYS)
        )
        by_hash = {group.group_hash: group.size for group in largest}
        total = sum(by_hash.values()) if len(largest) < _MAX_HOT_KEYS else df.count()
        return cls(
            GroupSizes(group_columns, by_hash, total),
            not any(group.has_heavy_key for group in largest),
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    fanout: float = 1,
    census: FrameStats | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    The lookup must have few rows per key. Its size is measured, and it is broadcast if small enough. Otherwise
    both sides are shuffled, with hot keys salted and their lookup rows replicated for each salt.
    Each lookup partition stays around the broadcast limit or below, so a shuffle hash join avoids sorting.
    Either side may be read several times, so both should be cheap to compute.
    ``fanout``, the average number of lookup matches per row, is used to bound each task's output as well.
    Passing statistics of ``df`` for the same keys as ``census`` saves a count and, if no key is heavy, the sampling.
    """
    lookup_bytes = _size_in_bytes(lookup_df)
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)

    n_tasks = max(
        task_count(df, fanout, census), math.ceil(lookup_bytes / MAX_BROADCAST_BYTES)
    )

    def shuffle_hash_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return left.repartition(n_tasks, *on).join(
            right.repartition(n_tasks, *on).hint("shuffle_hash"), list(on), how
        )

    hot_key_hashes = [] if census and census.is_even else _find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return shuffle_hash_join(df, lookup_df, *keys)
    is_hot = (
        f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    )
    n_salts = min(n_tasks, _MAX_SALTS)
    # Unlike a random salt, the partition ID gives each row the same salt when a task is retried.
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {n_salts}, 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS _salt"
    )
    return shuffle_hash_join(salted_df, replicated_df, *keys, "_salt").drop("_salt")


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the input and have a bounded number of rows per key.

    Without the hint, Spark may broadcast one side based on its size on disk, where readings take
    a fiftieth of their in-memory size.
    """
    return left.join(right.hint("merge"), list(keys), how)


def _task_count_for_rows(spark: SparkSession, row_count: float) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys estimated from a sample to exceed ``HOT_SHARE`` of the rows."""
    hot_threshold = max(df.count() * HOT_SHARE, 1)
    fraction = min(1.0, _SAMPLE_HITS / hot_threshold)
    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(expr(_key_hash(keys))).count()
    )
    hot_keys_df = counts_df.where(col("count") > hot_threshold * fraction).orderBy(
        desc("count")
    )
    return [key_hash for key_hash, _ in hot_keys_df.take(_MAX_HOT_KEYS)]


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size as eight bytes per row and per value, plus the text length of variable-width values."""
    fixed_width_types = (
        NumericType | BooleanType | DateType | TimestampType | TimestampNTZType
    )
    variable_columns = [
        identifier(field.name)
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    terms = [
        f"{8 * (len(df.columns) + 1)}L",
        *(f"coalesce(octet_length(string({name})), 0)" for name in variable_columns),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(terms)}), 0)").first()[0]
