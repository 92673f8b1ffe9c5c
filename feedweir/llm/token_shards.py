"""Read and write a tokenized corpus as Simple-8b encoded binary shards, ordered by ``doc_id``.

Documents are never split across shards. All numbers are little-endian, and sections are stored without padding:

    header       "S8BSHRD1", then the document, block, word and escape counts            4 x int64
    doc_ids      0 for a null id                                                         documents x int64
    doc_offsets  token offset of each document within the shard, then the total          (documents + 1) x int64
    index        id, word and escape offsets of each block, then the totals              (blocks + 1) x 3 x int64
    words                                                                                words x uint64
    escapes                                                                              escapes x uint32
    has_id       0 for a null id, else 1                                                 documents x uint8

The Parquet table ``manifest`` in the same folder lists the shards in order. It is written last, and unlisted files,
such as orphan files from a lost executor, are not part of the corpus.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from feedweir import files
from feedweir.llm import corpus, ragged, simple8b
from feedweir.llm.batches import ModelFile, iter_chunks, map_tasks
from feedweir.llm.tokenizing import ID_TYPE, TOKENIZER_CHUNK_BYTES, DocumentEncoder
from feedweir.session import shuffle_partitions

_MAGIC = b"S8BSHRD1"
_HEADER = struct.Struct("<8s4q")

_WRITTEN_SHARDS_SCHEMA = (
    "task long, number long, file string, n_documents long, n_tokens long, n_bytes long"
)
_MANIFEST_SCHEMA = (
    "file string, start long, n_documents long, n_tokens long, n_bytes long"
)

# Number of token ids to encode or decode at a time.
_IDS_PER_BATCH = 512 * simple8b.IDS_PER_BLOCK


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write shards of about ``shard_bytes`` and return the manifest.

    A null text is encoded as just ``end_id``. Every row is written, including duplicates. Null document ids sort
    last, and ties are broken by text hash. No other columns are stored. The folder must not already contain a
    corpus, and must be on a filesystem that every executor can access through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    files.make_folder(spark, folder)
    write_fn = partial(
        _write_shards,
        folder=files.qualify_path(spark, folder),
        encoder=ModelFile(spark, tokenizer_file, DocumentEncoder),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    # The input partition id is the last sort key, so range partitioning can split up large sets of identical rows.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "split"]
    sorted_df = (
        docs.select(
            col("doc_id").cast("long"), corpus.sanitized_text(), spark_partition_id()
        )
        .toDF("doc_id", "text", "split")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # This unpartitioned window runs in a single task, but the manifest has only one row per file.
    cumulative_window = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias("start")
    shards_df = map_tasks(sorted_df.drop("split"), write_fn, _WRITTEN_SHARDS_SCHEMA)
    shards_df.select("file", start, "n_documents", "n_tokens", "n_bytes").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, where ``start`` is the shard's global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    shards_df = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    read_fn = partial(_read_shards, folder=files.qualify_path(spark, folder))
    return map_tasks(
        shards_df, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for an open shard. Only blocks containing the requested ids are read and decoded."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, n_documents, n_blocks, n_words, n_escapes = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        sizes = [
            8 * n_documents,
            8 * (n_documents + 1),
            24 * (n_blocks + 1),
            8 * n_words,
            4 * n_escapes,
            n_documents,
        ]
        section_offsets = (_HEADER.size + ragged.lengths_to_offsets(sizes)).tolist()
        (
            ids_at,
            offsets_at,
            index_at,
            self._words_at,
            self._escapes_at,
            flags_at,
            end,
        ) = section_offsets
        if magic != _MAGIC or end != file.size():
            raise ValueError("the file is no complete token shard")
        self._file = file
        is_null = self._read("u1", flags_at, 0, n_documents) == 0
        self.doc_ids = pa.array(self._read("<i8", ids_at, 0, n_documents), mask=is_null)
        self.doc_offsets = self._read("<i8", offsets_at, 0, n_documents + 1)
        self._index = self._read("<i8", index_at, 0, 3 * (n_blocks + 1)).reshape(-1, 3)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        block_offsets = self._index[:, 0]
        index = self._index[
            np.searchsorted(block_offsets, start, "right")
            - 1 : np.searchsorted(block_offsets, end)
            + 1
        ]
        (base_offset, word_start, escape_start), (_, word_end, escape_end) = index[
            [0, -1]
        ].tolist()
        words = self._read("<u8", self._words_at, word_start, word_end)
        escapes = self._read("<u4", self._escapes_at, escape_start, escape_end)
        return simple8b.decode(simple8b.EncodedBlocks(index, words, escapes))[
            start - base_offset : end - base_offset
        ]

    def _read(self, kind: str, section_offset: int, start: int, end: int) -> np.ndarray:
        itemsize = np.dtype(kind).itemsize
        return np.frombuffer(
            self._file.read_at(
                (end - start) * itemsize, section_offset + start * itemsize
            ),
            kind,
        )


class _EncodedDocuments(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedBlocks


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: ModelFile[DocumentEncoder],
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def iter_shards() -> Iterator[list[_EncodedDocuments]]:
        parts, buffered_bytes = [], 0
        for chunk in iter_chunks(
            batches, "text", min(TOKENIZER_CHUNK_BYTES, shard_bytes)
        ):
            ids, offsets = encoder.loaded.encode(chunk["text"], end_id)
            encoded_batches = [
                simple8b.encode(ids[start : start + _IDS_PER_BATCH])
                for start in range(0, len(ids), _IDS_PER_BATCH)
            ]
            # Copy the document ids so that the source batch, including its texts, can be freed.
            doc_ids = pa.concat_arrays([chunk["doc_id"]])
            parts.append(
                _EncodedDocuments(
                    doc_ids, np.diff(offsets), simple8b.concatenate(encoded_batches)
                )
            )
            buffered_bytes += (
                sum(array.nbytes for array in parts[-1].coded) + 2 * offsets.nbytes
            )
            if buffered_bytes >= shard_bytes:
                yield parts
                parts, buffered_bytes = [], 0
        if parts:
            yield parts

    partition_id = TaskContext.get().partitionId()
    for shard_index, parts in enumerate(iter_shards()):
        # Use unique filenames so that task attempts cannot overwrite each other's output.
        filename = f"shard-{partition_id:05d}-{shard_index:04d}-{uuid.uuid4().hex}.s8b"
        filesystem, path = _get_filesystem_and_path(f"{folder}/{filename}")
        with filesystem.open_output_stream(path) as file:
            stats = _write_shard(file, parts)
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "number": shard_index, "file": filename, **stats}]
        )


def _write_shard(file: pa.NativeFile, parts: list[_EncodedDocuments]) -> dict[str, int]:
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    offsets = ragged.lengths_to_offsets(
        np.concatenate([part.lengths for part in parts])
    )
    index, words, escapes = simple8b.concatenate([part.coded for part in parts])
    file.write(
        _HEADER.pack(_MAGIC, len(doc_ids), len(index) - 1, len(words), len(escapes))
    )
    arrays = [
        doc_ids.fill_null(0),
        offsets,
        index.ravel(),
        words,
        escapes,
        doc_ids.is_valid(),
    ]
    for array, dtype in zip(arrays, ["<i8", "<i8", "<i8", "<u8", "<u4", "u1"]):
        file.write(np.ascontiguousarray(array, dtype))
    return {
        "n_documents": len(doc_ids),
        "n_tokens": int(offsets[-1]),
        "n_bytes": file.tell(),
    }


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        filesystem, path = _get_filesystem_and_path(f"{folder}/{entry['file']}")
        with filesystem.open_input_file(path) as file:
            shard = ShardReader(file)
            for rows in ragged.bounded_slices(shard.doc_offsets, _IDS_PER_BATCH):
                offsets = shard.doc_offsets[rows.start : rows.stop + 1]
                ids = shard.ids(offsets[0], offsets[-1]).astype(ID_TYPE, copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[rows],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ragged.binary_array(ids, offsets - offsets[0]),
                    }
                )


def _get_filesystem_and_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else qualified_path)
