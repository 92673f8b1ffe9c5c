"""Tests for sequence packing: all pieces are packed without overlap into a near-minimal number of sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedweir.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from feedweir.llm.packing_plan import nonnegative_least_squares, plan_packing
from feedweir.llm.queries import packed_sequences
from feedweir.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows, create_df, collect_rows

TOKENIZER = "word_bpe_49k.json"


def tokenize_and_chunk(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(packed, capacity) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def compute_sequence_lengths(plan, histogram):
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    return np.bincount(
        plan.sequences_of(np.arange(len(lengths))), lengths, plan.n_sequences
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 30, (3, 50))
    values = rng.random((3, 50))
    target = rng.random(30)
    matrix, x = np.zeros((30, 50)), np.zeros(50)
    np.add.at(matrix, (rows, np.arange(50)), values)
    for column, weight in nonnegative_least_squares(rows, values, target).items():
        x[column] = weight
    neg_gradient = matrix.T @ (target - matrix @ x)
    assert (
        (x >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.abs(neg_gradient[x > 0]).max() < 1e-6
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 5, 300]), min_size=1, max_size=60),
    st.integers(1, 40),
)
def test_packing_respects_capacity_for_any_histogram(counts, n_classes):
    histogram = np.array([0, *counts])
    plan = plan_packing(histogram, n_classes=n_classes)
    lengths = compute_sequence_lengths(plan, histogram)
    assert (
        len(lengths) == plan.n_sequences
        and ((0 < lengths) & (lengths <= len(counts))).all()
    )


def test_pattern_packing_finds_optimum_missed_by_longest_first():
    histogram = np.bincount([51, 27, 26, 23], [600, 600, 600, 1200], 101).astype(int)
    plan = plan_packing(histogram)
    assert plan.n_sequences == plan.n_patterned == 900


@pytest.mark.parametrize("n_short, fewest", [(300, 300), (600, 400)])
def test_prefers_pairing_short_pieces_with_long_pieces(n_short, fewest):
    plan = plan_packing(np.bincount([55, 33], [300, n_short], 100).astype(int))
    assert plan.n_sequences == plan.n_patterned == fewest


@pytest.mark.parametrize("typical, min_patterned", [(15, 0), (250, 0.9), (700, 0.9)])
def test_padding_is_under_one_percent_for_skewed_lengths(typical, min_patterned):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 1, 200_000).astype(int)
        % 4096
        + 1
    )
    histogram = np.bincount(lengths, minlength=4097)
    plan = plan_packing(histogram)
    assert compute_sequence_lengths(plan, histogram).max() <= 4096
    assert (
        plan.n_sequences < 1.01 * lengths.sum() / 4096
        and plan.n_patterned >= min_patterned * plan.n_sequences
    )


def test_edge_cases_are_chunked_packed_and_assembled_losslessly(docs, rows):
    packed = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path(TOKENIZER), 1, 256), 256
    )
    packed_rows = collect_rows(packed)
    assert_same_rows([row[:5] for row in packed_rows], tokenize_and_chunk(rows, 256))
    assert (
        count_gapless_sequences(packed, 256)
        <= sum(row[3] for row in packed_rows) / 256 + 4
    )

    sequences = {
        sequence_id: rest
        for sequence_id, *rest in collect_rows(assemble_sequences(packed))
    }
    for doc_id, _, _, length, ids, sequence_id, offset in packed_rows:
        sequence_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            sequence_bytes[4 * offset : 4 * (offset + length)] == ids
            and doc_ids[offsets.index(offset)] == doc_id
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(create_df(spark, [(5,), (length,)], "length INT"), 10)


def test_empty_corpus_returns_no_sequences(no_docs):
    assert pack_pieces(
        tokenize_into_pieces(no_docs, tokenizer_path(TOKENIZER), 1, 256), 256
    ).isEmpty()


def test_query_matches_reference_tokenizer_and_packs_efficiently(
    spark, corpus_dir, sample_rows
):
    packed = packed_sequences(spark, corpus_dir)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in tokenize_and_chunk(sample_rows, 4096)
    ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed, 4096)
        <= 1.01 * sum(piece[3] for piece in expected) / 4096 + 1
    )
