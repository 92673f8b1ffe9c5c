"""Run vectorized functions in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from feedweir.llm import ragged
from feedweir.session import add_package_to_worker_path

# Vectorized code uses up to 100 bytes of memory per byte of text, so batches are split into chunks of this size.
CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 4096

# The model most recently loaded by this Python worker, stored under its ``ModelFile`` key.
_MODEL_CACHE: dict[str, Any] = {}


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of ``column``."""
    for batch in batches:
        for row_slice in ragged.bounded_slices(
            ragged.row_offsets(batch[column]), max_bytes, CHUNK_ROWS
        ):
            yield batch[row_slice]


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of a string, binary or array column. It must return one value per row."""

    def apply(values: pa.Array) -> pa.Array:
        slices = ragged.bounded_slices(
            ragged.row_offsets(values), max_bytes, CHUNK_ROWS
        )
        return pa.concat_arrays([function(values[row_slice]) for row_slice in slices])

    add_package_to_worker_path(SparkSession.active())
    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def map_tasks(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of a DataFrame with a ``text`` column to any number of output rows."""
    return map_tasks(
        df,
        lambda batches: map(function, iter_chunks(batches, "text", max_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but pass ``function`` chunks of complete groups along with the group offsets.

    Keys must be numeric and non-null, and the caller must bound the group size. Unlike ``applyInArrow``,
    this has no per-group overhead, which matters when most groups have only two rows.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for chunk in iter_chunks(batches, "text", max_bytes):
            rows = (
                chunk
                if pending_group is None
                else pa.concat_batches([pending_group, chunk])
            )
            offsets = ragged.run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
            if offsets[-1]:
                yield function(rows[: offsets[-1]], offsets)
            pending_group = rows[offsets[-1] :]
        if pending_group is not None:
            yield function(pending_group, np.array([0, len(pending_group)]))

    return map_tasks(df.repartition(*keys).sortWithinPartitions(*keys), apply, schema)


class ModelFile[T]:
    """A local vocabulary file that is broadcast once, then loaded and cached across tasks by each Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], T]
    ) -> None:
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._load = loader
        self._key = uuid.uuid4().hex

    @cached_property
    def loaded(self) -> T:
        if self._key not in _MODEL_CACHE:
            _MODEL_CACHE.clear()
            gc.collect()
            _MODEL_CACHE[self._key] = self._load(self._content.value)
        return _MODEL_CACHE[self._key]
