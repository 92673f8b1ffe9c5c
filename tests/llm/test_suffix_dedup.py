"""Tests that suffix array deduplication removes exactly the bytes in repeated windows, regardless of partitioning."""

import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm import ragged
from feedweir.llm.anchors import find_segments
from feedweir.llm.hashing import PrefixHashes
from feedweir.llm.queries import suffix_array_dedup
from feedweir.llm.suffix_dedup import remove_repeated_bytes
from feedweir.llm.suffix_sort import Suffixes
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    collect_results,
    flags_to_spans,
)

RESULT_COLUMNS = ["doc_id", "kept_bytes", "removed_spans"]


def reference_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(data[start : start + window])
        for data in texts
        for start in range(len(data) - window + 1)
    )
    for (doc_id, text), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                duplicate_mask[start : start + window] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, None if text is None else kept_bytes, flags_to_spans(
            duplicate_mask.tolist()
        )


def assert_suffix_array_sorted(groups):
    strings = [string for group in groups for string in group]
    data, offsets = ragged.flat_bytes(pa.array(strings, pa.binary()))
    suffix_array = Suffixes(data, offsets[:-1], np.diff(offsets)).sort(
        ragged.lengths_to_offsets([len(group) for group in groups])
    )
    assert [strings[index] for index in suffix_array.order] == [
        string for group in groups for string in sorted(group)
    ]
    expected_lcp = [
        [-1, *(len(commonprefix(pair)) for pair in pairwise(sorted(group)))]
        for group in groups
    ]
    assert suffix_array.common.tolist() == [
        *(n for group in expected_lcp for n in group),
        -1,
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("\0aÿ", max_size=9).map(str.encode), min_size=1, max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_suffixes_are_sorted_within_their_groups(groups):
    assert_suffix_array_sorted(groups)


def test_suffix_sort_handles_hash_collisions():
    # A Thue-Morse word and its complement collide for every odd base.
    word = bytes(97 + n.bit_count() % 2 for n in range(2048))
    complement = word.translate(bytes.maketrans(b"ab", b"ba"))
    hashes = PrefixHashes(np.frombuffer(word + complement, np.uint8))
    assert len(set(hashes.between(np.array([0, 2048]), np.array([2048, 4096])))) == 1
    assert_suffix_array_sorted([[complement + b"a", word + b"z", complement]])


def test_segment_count_is_bounded_and_each_window_is_covered_once_even_in_periodic_text():
    texts = [generate_text(1, 12_000), "x" * 400, "ab" * 40_000 + generate_text(2, 100)]
    segments = find_segments(*ragged.flat_bytes(pa.array(texts)), 400, 81)
    for row, text in enumerate(texts):
        row_mask = segments.rows == row
        window_ends = (segments.ends + segments.echoes)[row_mask]
        assert segments.starts[row_mask].tolist() == [
            0,
            *(window_ends[:-1] - 399),
        ] and window_ends[-1] == len(text.encode())
        assert row_mask.sum() <= len(text) / 100


def test_edge_case_rows_match_brute_force(spark, rows):
    # These 399 bytes only fill a 400-byte window when followed by the UTF-8 lead byte shared by é and è.
    near_match = "".join(random.Random(0).choices("abcdefgh", k=399))
    short_text = generate_text(41, 20)
    rows = [
        *rows,
        (40, f"<{near_match}é"),
        (41, f">{near_match}è"),
        (42, f"={near_match}="),
        (43, short_text),
        (44, short_text),
    ]
    actual = collect_results(
        remove_repeated_bytes(create_corpus_df(spark, rows)), *RESULT_COLUMNS, "text"
    )
    assert_same_rows([row[:3] for row in actual], reference_suffix_dedup(rows, 400))
    assert {
        (40, "<\ufffd"),
        (42, f"={near_match}="),
        (7, None),
        (11, ""),
        (17, ""),
    } <= {(row[0], row[3]) for row in actual}


@pytest.mark.parametrize("window, group_size", [(30, 8), (12, 1024)])
def test_frequent_anchors_are_split_without_losing_a_match(spark, window, group_size):
    rng = random.Random(window)
    passage = "the very same passage in many a text, again"

    def random_text(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    texts = [
        random_text(15)
        + passage[rng.randint(0, 9) : rng.randint(30, 43)]
        + random_text(15)
        for _ in range(120)
    ]
    texts += [random_text(60) for _ in range(40)] + [
        random_text(3) + random_text(5) * 12 + random_text(3) for _ in range(20)
    ]
    rows = list(enumerate(texts + [passage] * 30))
    deduped_df = remove_repeated_bytes(
        create_corpus_df(spark, rows), window, group_size
    )
    assert_same_rows(
        collect_results(deduped_df, *RESULT_COLUMNS),
        reference_suffix_dedup(rows, window),
    )


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(remove_repeated_bytes(no_docs)) == []


def test_query_matches_brute_force(spark, corpus_dir, sample_rows):
    rows = [(doc_id, text or "") for doc_id, text in sample_rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, spans) in zip(
            rows, reference_suffix_dedup(rows, 400)
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, corpus_dir), expected)
