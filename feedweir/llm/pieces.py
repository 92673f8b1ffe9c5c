"""SentencePiece encoding and decoding built on Hugging Face tokenizers, validated against sentencepiece."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from feedweir.llm import corpus, ragged
from feedweir.llm.batches import ModelFile, map_column
from feedweir.llm.piece_model import METASPACE, PieceType, PieceModel
from feedweir.llm.tokenizing import (
    TOKENIZER_CHUNK_BYTES,
    WordCache,
    configure_tokenizer_threads,
)

_ENCODED_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "has_parity": pa.bool_()})
_RESULT_COLUMNS = ["ids", "has_parity", "is_lossless"]

_INVALID_UTF8_BYTE = b"\xff"

# Python's surrogateescape decodes each invalid UTF-8 byte to one of these surrogates; SentencePiece uses U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each text into ``ids``, without BOS or EOS tokens, and add two validation columns.

    ``has_parity`` is true if the sentencepiece library produces the same ids, compared per word if the model
    encodes words independently and per text otherwise. ``is_lossless`` is true if the ids decode back to the
    text. Null and empty texts produce an empty array. Rows are encoded independently. The number of threads per
    batch is set by ``spark.task.cpus``.
    """
    PieceModel.parse(Path(model_file).read_bytes())
    encoder = ModelFile(docs.sparkSession, model_file, PieceEncoder)
    encoded = map_column(
        corpus.sanitized_text(),
        lambda texts: encoder.loaded.encode(texts),
        "ids array<int>, has_parity boolean, is_lossless boolean",
        TOKENIZER_CHUNK_BYTES,
    )
    result_columns = {name: col("encoded")[name] for name in _RESULT_COLUMNS}
    return corpus.unwrap_rows(
        corpus.wrap_rows(docs, encoded.alias("encoded")), result_columns
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` text column.

    A null array decodes to an empty string. Null and out-of-vocabulary ids map to the unknown piece, control
    pieces produce no output, and each fallback byte that is not part of a valid character becomes U+FFFD.
    """
    decoder = PieceDecoder(PieceModel.parse(Path(model_file).read_bytes()))
    ids = coalesce(col("ids"), array()).cast("array<int>")
    return df.withColumn("decoded", map_column(ids, decoder.decode, "string"))


class PieceEncoder:
    """Encodes each distinct word with both the converted tokenizer and sentencepiece to check parity."""

    def __init__(self, serialized: bytes) -> None:
        configure_tokenizer_threads()
        model = PieceModel.parse(serialized)
        self._is_wordwise = model.is_wordwise
        self._rebuilt = model.encoder()
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._decoder = PieceDecoder(model)
        self._encode = WordCache(self._encode_twice)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.flat_bytes(texts)
        # Drop the space before each word, since the model adds it back as the dummy prefix.
        separators = (
            _find_word_separators(data, offsets)
            if self._is_wordwise
            else np.zeros(0, np.int64)
        )
        n_seps_before = np.searchsorted(separators, offsets)
        word_offsets = np.insert(
            separators - np.arange(len(separators)),
            n_seps_before,
            offsets - n_seps_before,
        )
        ids, has_parity = self._encode(
            ragged.binary_array(np.delete(data, separators), word_offsets)
        ).flatten()

        first_word_indices = n_seps_before + np.arange(len(offsets))
        cum_mismatches = ragged.lengths_to_offsets(
            ~has_parity.to_numpy(zero_copy_only=False)
        )[first_word_indices]
        ids_per_text = pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )
        is_lossless = pc.equal(self._decoder.decode(ids_per_text), texts)
        return pa.StructArray.from_arrays(
            [ids_per_text, np.diff(cum_mismatches) == 0, is_lossless], _RESULT_COLUMNS
        )

    def _encode_twice(self, words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        pairs = zip(self._rebuilt(texts), self._original.encode(texts, num_threads=1))
        return pa.array(
            [(ids, ids == expected) for ids, expected in pairs], _ENCODED_TYPE
        )


class PieceDecoder:
    """Vectorized decoder that maps token ids to bytes through a lookup table."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [model.surface(piece) for piece in model.pieces]
        has_prefix = model.dummy_prefix or model.squeeze_blanks
        unprefixed = [
            surface[1:] if has_prefix and piece.text.startswith(METASPACE) else surface
            for piece, surface in zip(model.pieces, surfaces)
        ]
        piece_types = np.array([piece.kind for piece in model.pieces])
        self._unknown_id = int(np.flatnonzero(piece_types == PieceType.UNKNOWN)[0])
        # The second half of the table is used at the start of a text, where the prefix is stripped.
        self._table = pa.array(
            [*surfaces, *unprefixed, _INVALID_UTF8_BYTE], pa.binary()
        )
        self._is_control = piece_types == PieceType.CONTROL
        self._continues_character = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self._leaves_start_open = np.array(
            [not text for text in (unprefixed if model.squeeze_blanks else surfaces)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._leaves_start_open)
        offsets = ragged.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)

        # A multi-byte character cannot span a control piece.
        after_control = np.flatnonzero(self._is_control[ids[:-1]]) + 1
        invalid_continuations = after_control[
            self._continues_character[ids[after_control]]
        ]

        starts, ends = offsets[:-1], offsets[1:]
        stops_stripping = np.append(~self._leaves_start_open[ids], True)
        while (is_active := starts < ends).any():
            starts, ends = starts[is_active], ends[is_active]
            ids[starts] += vocab_size
            starts = np.where(stops_stripping[starts], ends, starts + 1)
        ids[invalid_continuations] = len(self._table) - 1

        data, piece_offsets = ragged.flat_bytes(self._table.take(ids))
        texts = ragged.binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )


def _find_word_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that are not at either end of a text and do not follow a space or metaspace."""
    is_separator = np.append(data == ord(" "), False)
    is_separator[1:] &= (data != ord(" ")) & (data != METASPACE.encode()[-1])
    is_separator[offsets] = is_separator[offsets - 1] = False
    return np.flatnonzero(is_separator)
