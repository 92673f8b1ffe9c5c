"""Parse a SentencePiece model file and convert it to a Hugging Face tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from feedweir.llm.character_map import CharacterMap
from feedweir.llm.tokenizing import library_ids

# The marker that represents a space inside a piece.
METASPACE = "▁"

# Field numbers of the model's protobuf messages: ModelProto, its pieces, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5

_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width ones.
_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a unigram or BPE model. A piece's token id is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_blanks: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raise ``ValueError`` if it is invalid or uses unsupported settings."""
        fields = list(_fields(serialized))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if sum(piece.kind == PieceType.UNKNOWN for piece in pieces) != 1:
            raise ValueError(
                "a SentencePiece model has exactly one piece for unknown text"
            )
        if (model_type := trainer.get(_MODEL_TYPE, _UNIGRAM)) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_BLANKS, True
        ):
            raise ValueError(
                f"only models that write a blank as a leading {METASPACE} are supported"
            )
        if denormalizer.get(_CHARACTER_MAP):
            raise ValueError("models with denormalisation rules are not supported")
        return cls(
            pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_blanks=bool(normalizer.get(_SQUEEZE_BLANKS, True)),
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether a word encodes to the same token ids in isolation as after a space in any text."""
        has_multiword_pieces = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        return self.dummy_prefix and not (
            self.character_map or self.squeeze_blanks or has_multiword_pieces
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a function that encodes a batch of texts to token ids."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        normalizer = self._normalizer()
        if self.is_unigram and self.byte_fallback:
            # Prevent the tokenizers library from matching a literal "<0x41>" as a byte fallback piece.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        user_symbols = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        if not user_symbols and not self.character_map:
            tokenizer.normalizer = normalizer
            return partial(library_ids, tokenizer)

        # Normalize up front, or the library would add a prefix to every segment between added tokens.
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_symbols]
        )
        char_map = (
            CharacterMap(self.character_map, user_symbols)
            if self.character_map
            else None
        )
        bare_prefix = METASPACE if self.dummy_prefix and not self.squeeze_blanks else ""

        def normalize(text: str) -> str:
            return text and (
                normalizer.normalize_str(char_map.apply(text) if char_map else text)
                or bare_prefix
            )

        return lambda texts: library_ids(tokenizer, list(map(normalize, texts)))

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self.unknown_surface
            case PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
        return piece.text.replace(METASPACE, " ").encode()

    def _normalizer(self) -> normalizers.Normalizer:
        steps = []
        if self.squeeze_blanks:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {METASPACE}]+\z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", METASPACE)])

    def _unknown_id(self) -> int:
        return next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    def _unigram(self) -> models.Model:
        min_score = min(
            (piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL),
            default=0.0,
        )

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                return piece.text, piece.score
            # A leading space stops the library from matching a literal "<s>", since normalized text has no spaces.
            return (
                piece.text if piece.kind == PieceType.BYTE else f" {piece.text}"
            ), min_score

        return models.Unigram(
            [to_vocab_entry(piece) for piece in self.pieces],
            self._unknown_id(),
            self.byte_fallback,
        )

    def _bpe(self) -> models.Model:
        """Build a BPE model. The file stores no merges, so derive them from the pieces, highest score first."""
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # On tied scores (e.g. runs of spaces), SentencePiece extends the leftmost piece first.
        merges.sort(key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0])))
        vocabulary = {
            piece.text: token_id for token_id, piece in enumerate(self.pieces)
        }
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields.get(_TEXT, b"").decode(),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_WIRE_TYPE_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("the file is no protobuf message")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << (7 * (pos - start))
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("the file is no protobuf message")
