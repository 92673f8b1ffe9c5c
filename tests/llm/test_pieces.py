"""Tests for encoding and decoding parity between the converted tokenizer and SentencePiece."""

import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from feedweir.llm.piece_model import PieceType, PieceModel
from feedweir.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from feedweir.llm.queries import sentencepiece_ids
from feedweir.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import collect_results

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *"abc .\n\t1é\u0301▁日😀\x00",
    "  ",
    " " * 17,
    "the",
    "ab",
    "<s>",
    "</s>",
    "<unk>",
]
FRAGMENTS += [
    *"ａｂ①ﬁ…ｶﾞ\x01\u00a0\u200d\u3000",
    "\r\n",
    "\u1100\u1161\u11a8",
    "<mask>",
    "<m",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=8),
    min_size=1,
)

SYNTHETIC_MODEL_CONFIGS = {
    "unigram with bytes": {"byte_fallback": True},
    "squeezing unigram": {"squeeze_blanks": True},
    "unigram with NFKC": {
        "byte_fallback": True,
        "squeeze_blanks": True,
        "rules": "nmt_nfkc",
        "whole": ["<mask>"],
    },
    "case-folding unigram": {"byte_fallback": True, "rules": "nmt_nfkc_cf"},
    "BPE with own pieces": {
        "model_type": 2,
        "byte_fallback": True,
        "whole": ["<m", "<mask>", "ca"],
    },
    "BPE with pieces that NFKC would change": {
        "model_type": 2,
        "rules": "nmt_nfkc",
        "whole": ["ａｂ", "\n"],
    },
}


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_protobuf_message(**fields) -> bytes:
    """Serialize a protobuf message from keyword arguments named ``f<field number>``."""
    parts = []
    for name, value in fields.items():
        if isinstance(value, bytes):
            wire_type = 2
            payload = encode_varint(len(value)) + value
        else:
            wire_type, payload = (
                (5, struct.pack("<f", value))
                if isinstance(value, float)
                else (0, encode_varint(value))
            )
        parts += [encode_varint(int(name[1:]) * 8 + wire_type), payload]
    return b"".join(parts)


def build_synthetic_model(
    byte_fallback=False,
    squeeze_blanks=False,
    model_type=1,
    rules=None,
    whole=(),
    more=(),
) -> bytes:
    """Build a serialized SentencePiece model with a hand-written vocabulary and scores chosen to avoid ties."""
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "▁the",
        "t",
        "h",
        "e",
        "abc",
        "é",
        ".",
        *more,
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (text, -((n + 2) ** 0.53), PieceType.NORMAL) for n, text in enumerate(texts)
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, 0.0, PieceType.USER_DEFINED) for text in whole]
    entries = b"".join(
        encode_protobuf_message(
            f1=encode_protobuf_message(f1=text.encode(), f2=score, f3=kind)
        )
        for text, score, kind in pieces
    )
    normalizer = (
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        if rules
        else b""
    )
    normalizer += encode_protobuf_message(f3=True, f4=squeeze_blanks, f5=True)
    return entries + encode_protobuf_message(
        f2=encode_protobuf_message(f3=model_type, f35=byte_fallback), f3=normalizer
    )


@cache
def loaded(name):
    proto = (
        Path(tokenizer_path(name)).read_bytes()
        if name == MODEL
        else build_synthetic_model(**SYNTHETIC_MODEL_CONFIGS[name])
    )
    return (
        PieceEncoder(proto),
        PieceDecoder(PieceModel.parse(proto)),
        SentencePieceProcessor(model_proto=proto),
    )


@pytest.mark.parametrize("name", [MODEL, *SYNTHETIC_MODEL_CONFIGS])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=["ａ\u0301", "ｶﾞ", "a\r\nb", "\x01", "a<mask> ca", "ａｂａ", "<0x41>"])
def test_encode_matches_sentencepiece(name, texts):
    encoder, _, reference = loaded(name)
    expected = [
        {"ids": ids, "has_parity": True, "is_lossless": reference.decode(ids) == text}
        for text, ids in zip(texts, map(reference.encode, texts))
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [MODEL, *SYNTHETIC_MODEL_CONFIGS])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 8) | st.integers(0, 300) | st.just(28705), max_size=8),
        min_size=1,
    )
)
@example(lists=[[211, 1, 145], [211, 145]])
def test_decode_matches_sentencepiece(name, lists):
    _, decoder, reference = loaded(name)
    lists = [[token_id % reference.vocab_size() for token_id in ids] for ids in lists]
    assert decoder.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in lists
    ]


def test_reports_tokenizer_parity_mismatch():
    # The converted tokenizer splits byte-fallback token names after the opening bracket, so it misses the "<0" piece.
    encoder = PieceEncoder(build_synthetic_model(byte_fallback=True, more=["<0"]))
    assert encoder.encode(pa.array(["a b", "a <0x41> b", "b"])).field(
        "has_parity"
    ).to_pylist() == [True, False, True]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"{not a model}",
        build_synthetic_model()[:-3],
        build_synthetic_model(model_type=3),
    ],
)
def test_rejects_malformed_or_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_edge_cases_round_trip(docs, rows):
    reference = loaded(MODEL)[2]
    path = tokenizer_path(MODEL)
    actual = collect_results(
        decode_pieces(encode_pieces(docs, path), path),
        "doc_id",
        "ids",
        "has_parity",
        "decoded",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, reference.encode(text or ""), True, text or "")
            for doc_id, text in rows
        ],
    )


def test_decode_handles_null_and_out_of_vocabulary_ids(spark):
    df = create_df(spark, [(None,), ([1, 264, None, 99_999, 2],)], "ids ARRAY<INT>")
    assert collect_rows(decode_pieces(df, tokenizer_path(MODEL)).select("decoded")) == [
        ("",),
        ("a ⁇  ⁇ ",),
    ]


def test_empty_corpus_returns_no_rows(no_docs):
    assert (
        collect_results(
            decode_pieces(
                encode_pieces(no_docs, tokenizer_path(MODEL)), tokenizer_path(MODEL)
            )
        )
        == []
    )


def test_query_matches_sentencepiece_on_full_texts(spark, corpus_dir, sample_rows):
    encoded = [
        (doc_id, loaded(MODEL)[2].encode(text or "")) for doc_id, text in sample_rows
    ]
    assert_same_rows(
        sentencepiece_ids(spark, corpus_dir),
        [(n, len(ids), ids, True, True) for n, ids in encoded],
    )
