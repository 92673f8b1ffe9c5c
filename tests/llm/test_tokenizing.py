"""Tests that per-word encoding yields the same token IDs as full-text encoding with the tokenizers library."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedweir.llm.tokenizing import DocumentEncoder, WordCache, tokenizer_path

FRAGMENTS = [
    *"ab Z9.,'\n\t\r!-\x00\x1c",
    "  ",
    " the",
    " Éclair",
    " ß日",
    "'s",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += [*"é\u0301\u0085\u00a0\u1680\u2003\u3000Σİ日😀"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=8),
    max_size=8,
)


@cache
def loaded(name):
    return DocumentEncoder(
        Path(tokenizer_path(name)).read_bytes()
    ), Tokenizer.from_file(tokenizer_path(name))


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:], end_id=2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = loaded(name)
    assert encoder.is_wordwise
    assert_same_ids(encoder, tokenizer, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_same_ids(
        DocumentEncoder(config_json.encode()),
        Tokenizer.from_str(config_json),
        ["one, two.\nthree", ""],
    )


def test_full_cache_evicts_newer_words_and_returns_correct_results():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    word_cache = WordCache(compute_lengths, max_bytes=500)
    for size in range(1, 60):
        assert word_cache(pa.array([b"the", b"x" * size, b"the"])).to_pylist() == [
            3,
            size,
            3,
        ]
    word_cache(pa.array([b"x" * 40]))
    assert (cache_misses.count("the"), cache_misses.count("x" * 40)) == (1, 2)
