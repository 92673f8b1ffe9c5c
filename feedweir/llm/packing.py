"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence capacity."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedweir.llm import corpus, ragged
from feedweir.llm.batches import ModelFile, map_chunks
from feedweir.llm.packing_plan import plan_packing
from feedweir.llm.tokenizing import TOKENIZER_CHUNK_BYTES, DocumentEncoder
from feedweir.operators.skew import join_large
from feedweir.session import add_package_to_worker_path, shuffle_partitions
from feedweir.workspace import materialize


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Output rows contain ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and its
    ``ids`` as little-endian uint32; all other columns are dropped. Null text produces one piece containing only
    ``end_id``. Every input row produces its own pieces, including duplicates and rows with a null id.
    """
    encoder = ModelFile(docs.sparkSession, tokenizer_file, DocumentEncoder)
    return map_chunks(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            corpus.sanitized_text().alias("text"),
        ),
        partial(
            _tokenize_and_split_chunk, encoder=encoder, end_id=end_id, capacity=capacity
        ),
        "doc_id long, piece int, start long, length long, ids binary",
        TOKENIZER_CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, max_pieces: int = 12, n_classes: int = 384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled without gaps. Only the length histogram is collected to the driver. The
    resulting plan (see ``plan_packing`` for the other parameters) maps each piece's rank to a sequence.
    Pieces of equal length are interchangeable, so their assignment depends on the input partitioning.
    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    length = col("length").cast("long").alias("length")
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(corpus.wrap_rows(pieces, length, row_id))
    histogram = _length_histogram(materialized, capacity)
    plan = plan_packing(histogram, max_pieces, n_classes)
    rank_offsets = ragged.lengths_to_offsets(histogram)

    def lookup_sequence_ids(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array(
            plan.sequences_of(rank_offsets[lengths.to_numpy()] + ranks.to_numpy())
        )

    add_package_to_worker_path(pieces.sparkSession)
    assigned = _rank_within_length(materialized).withColumn(
        "sequence_id", arrow_udf(lookup_sequence_ids, "long")("length", "rank")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("length"), "serial")
    )
    return corpus.unwrap_rows(
        assigned,
        {
            "sequence_id": col("sequence_id"),
            "offset": cumulative_length - col("length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and collect the ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _tokenize_and_split_chunk(
    chunk: pa.RecordBatch,
    encoder: ModelFile[DocumentEncoder],
    end_id: int,
    capacity: int,
) -> pa.RecordBatch:
    token_ids, offsets = encoder.loaded.encode(chunk["text"], end_id)
    n_pieces = -(-np.diff(offsets) // capacity)
    row_indices = ragged.row_indices(ragged.lengths_to_offsets(n_pieces))
    piece_indices = ragged.concat_ranges(0, n_pieces)
    piece_offsets = np.append(
        offsets[row_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": ragged.binary_array(token_ids, piece_offsets),
        }
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for value, count in pieces.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the partition key to avoid skew from common lengths."""
    salted_keys = ["length", "lane"]
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("serial"), lit(shuffle_partitions(pieces.sparkSession)))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    salt_offsets = (
        salted.groupBy(*salted_keys)
        .count()
        .select(*salted_keys, (cumulative_count - col("count")).alias("first"))
    )
    rank_within_salt = (
        row_number().over(Window.partitionBy(*salted_keys).orderBy("serial")) - 1
    )
    return join_large(salted, salt_offsets, salted_keys).withColumn(
        "rank", col("first") + rank_within_salt
    )
