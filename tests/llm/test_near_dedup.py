"""Tests for ProbMinHash signatures and near-duplicate classes against exact probability Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm import near_dedup
from feedweir.llm.hashing import GOLDEN_GAMMA, mix64
from feedweir.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from feedweir.llm.probminhash import ShingleSets
from feedweir.llm.queries import near_duplicate_classes
from feedweir.llm.shared_weight import shared_weights
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import create_corpus_df, rank, collect_results, words

RESULT_COLUMNS = ["doc_id", "class_id", "class_size", "is_representative"]


def compute_shingle_weights(text, n_words=5):
    tokens = (text or "").lower().encode().split()
    counts = Counter(
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    freqs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in freqs.items())
        for (a, b), n in freqs.items()
        if a and b
    )


def reference_near_dedup(rows):
    sets, classes = [compute_shingle_weights(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            not sets[a].keys().isdisjoint(sets[b].keys())
            and probability_jaccard(sets[a], sets[b]) >= 0.8 - 1e-9
        ):
            classes = [
                classes[a] if label == classes[b] else label for label in classes
            ]
    for (doc_id, _), doc_label in zip(rows, classes):
        members = [
            member_id
            for (member_id, _), label in zip(rows, classes)
            if label == doc_label
        ]
        yield doc_id, min(members, key=rank), len(members), doc_id == min(
            members, key=rank
        )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.text("abÉé \n", max_size=40), min_size=2, max_size=5))
def test_similarities_match_reference_and_respect_upper_bound(texts):
    sets = ShingleSets.of(pa.array(texts), 2)
    others = np.arange(1, len(texts))
    expected = [
        probability_jaccard(
            compute_shingle_weights(texts[0], 2), compute_shingle_weights(text, 2)
        )
        for text in texts[1:]
    ]
    assert sets.similarities(0, others) == pytest.approx(expected)
    odds = sets.private_odds()
    assert (1 / (1 + odds[0] + odds[others]) >= np.array(expected) - 1e-9).all()


def test_register_match_rate_estimates_weighted_similarity():
    texts = ["a " * 500 + "b c d", "a b c " + "d " * 500 + "e"]
    first, second = ShingleSets.of(pa.array(texts), 1).signatures(8192)
    expected = probability_jaccard(
        *(compute_shingle_weights(text, 1) for text in texts)
    )
    assert expected < 0.4
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)


def test_early_termination_does_not_change_signatures():
    sets = ShingleSets.of(
        pa.array([" ".join(words(1, 300)), "two words", "other text"]), 1
    )
    for i, signature in enumerate(sets.signatures(16)):
        shingle_set, arrivals = sets.part(i, i + 1), []
        for shingle, weight in zip(shingle_set.shingles, shingle_set.weights):
            bits = mix64(shingle + np.arange(1, 301, dtype=np.uint64) * GOLDEN_GAMMA)
            times = -np.log(((bits >> 24) + 0.5) / 2**40).cumsum() / weight
            arrivals += zip(
                times.tolist(), ((bits & 0xFFFFFF) >> 20).tolist(), [shingle] * 300
            )
        earliest_shingles = {
            register: shingle for _, register, shingle in sorted(arrivals, reverse=True)
        }
        assert signature.tolist() == [
            earliest_shingles[register] for register in range(16)
        ]


def test_shared_weight_counts_only_shingles_of_other_labels(spark):
    rows = [(n, n % 7, n % 3 > 0, " ".join(words(n % 25, 5 + n))) for n in range(40)]
    sets = [compute_shingle_weights(text, 1) for *_, text in rows]
    expected = []
    for (node, label, is_queried, _), weights in zip(rows, sets):
        other_shingles = set().union(
            *(
                other
                for (_, other_label, *_), other in zip(rows, sets)
                if other_label != label
            )
        )
        if is_queried and weights.keys() & other_shingles:
            expected.append(
                (
                    node,
                    sum(weights[s] for s in weights.keys() & other_shingles)
                    / sum(weights.values()),
                )
            )
    df = create_df(
        spark, rows, "node BIGINT, label BIGINT, is_asked BOOLEAN, text STRING"
    ).repartition(6)
    assert_same_rows(shared_weights(df, shingle_words=1, n_ranges=5), expected)


def test_edge_cases_match_brute_force(spark, rows):
    at_threshold = [
        (30, " ".join(words(30, 104))),
        (31, " ".join(words(30, 84)).replace("k", "K")),
    ]
    below_threshold = [(32, " ".join(words(32, 104))), (33, " ".join(words(32, 83)))]
    rows = [*rows, *at_threshold, *below_threshold]
    expected = list(reference_near_dedup(rows))
    assert_same_rows(
        collect_results(
            find_near_duplicates(create_corpus_df(spark, rows)), *RESULT_COLUMNS
        ),
        expected,
    )
    assert {
        (2, 1, 3, False),
        (31, 30, 2, False),
        (33, 33, 1, True),
        (None, 7, 4, False),
    } <= set(expected)


def test_finds_duplicates_across_blocks_of_large_group(spark):
    # With one register per LSH band, texts that only share a passage land in one bucket along with near-duplicate pairs.
    passage, rng = words(0, 60), random.Random(1)
    texts = [" ".join(passage + words(n // 2 + 1, 20) + [f"end{n}"]) for n in range(60)]
    texts += [" ".join(passage + words(n, rng.randint(4, 30))) for n in range(100, 130)]
    texts += [
        " ".join(words(999, 400)[start : start + 100]) for start in range(0, 64, 8)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    config = NearDedupSettings(n_bands=7, band_size=1, block_texts=6)
    assert_same_rows(
        collect_results(
            find_near_duplicates(create_corpus_df(spark, rows), config), *RESULT_COLUMNS
        ),
        reference_near_dedup(rows),
    )


def test_many_duplicates_and_shared_passages_skip_cross_block_comparison(
    spark, monkeypatch
):
    # Each replaced word changes five of the 196 shingles, so up to four edits give a near duplicate of the original.
    def make_variant(n):
        edit_positions = random.Random(n).sample(range(5, 195, 5), n % 8)
        return " ".join(
            f"edit{n}" if i in edit_positions else word
            for i, word in enumerate(words(0, 200))
        )

    rows = [(n, make_variant(n)) for n in range(1500)] + [
        (n, " ".join(words(1, 60) + words(n, 25))) for n in range(1500, 3000)
    ]
    monkeypatch.delattr(near_dedup, "_seats_across_blocks")
    actual = collect_results(
        find_near_duplicates(create_corpus_df(spark, rows)), "doc_id", "class_id"
    )
    assert_same_rows(
        actual, [(n, 0 if n < 1500 and n % 8 <= 4 else n) for n in range(3000)]
    )


def test_keeps_one_representative_per_class(docs, rows):
    representatives = {
        row
        for row, (*_, is_representative) in zip(rows, reference_near_dedup(rows))
        if is_representative
    }
    assert_same_rows(
        collect_results(drop_near_duplicates(docs), "doc_id", "text"), representatives
    )


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(find_near_duplicates(no_docs)) == []


def test_query_matches_brute_force(spark, corpus_dir, sample_rows):
    assert_same_rows(
        near_duplicate_classes(spark, corpus_dir), reference_near_dedup(sample_rows)
    )
