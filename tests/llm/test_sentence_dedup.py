"""Tests that sentence deduplication keeps only the first occurrence of each repeated span."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm.queries import sentence_span_dedup
from feedweir.llm.sentence_dedup import remove_repeated_sentences
from feedweir.llm.sentence_spans import SentenceSpans
from feedweir.llm.sentences import sentence_ends
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    create_corpus_df,
    rank,
    collect_results,
    flags_to_spans,
    words,
)


def extract_spans(data):
    sentences = [
        (a, b) for a, b in pairwise([0, *sentence_ends(data)]) if data[a:b].strip()
    ]
    words_by_sentence = [
        [word.span() for word in re.compile(rb"\S+").finditer(data, a, b)]
        for a, b in sentences
    ]
    all_words, start_word = [
        word for sentence in words_by_sentence for word in sentence
    ], 0
    lengths = [end - start for start, end in all_words]
    for first, (start, _) in enumerate(sentences):
        end_word = start_word + len(words_by_sentence[first])
        windows = [range(n, n + 19) for n in range(start_word + 1, end_word - 18)]
        excerpt_starts = {
            start_word,
            *(max(window, key=lengths.__getitem__) for window in windows),
        }
        for last in range(first + 1, len(sentences)):
            span = data[start : sentences[last][1]].removesuffix(b"\n")
            if len(b"".join(span.split())) >= 100:
                yield start, start + len(span)
                if sum(map(len, words_by_sentence[first : last + 1])) <= 32:
                    excerpt_starts.remove(start_word)
                break
        yield from (
            (all_words[n][0], all_words[n + 31][1])
            for n in excerpt_starts
            if n + 32 <= len(all_words)
        )
        start_word = end_word


def reference_sentence_dedup(rows):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start, end in sorted(extract_spans(data)):
            if (key := b"".join(data[start:end].lower().split())) in seen:
                duplicate_mask[start:end] = [True] * (end - start)
            seen.add(key)
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        ).decode()
        cleaned[doc_id, text] = (
            doc_id,
            text and deduped_text,
            flags_to_spans(duplicate_mask),
        )
    return [cleaned[row] for row in rows]


@pytest.mark.parametrize(
    "sentences",
    [
        [],
        ["One. ", "Two?!  ", "Three"],
        ['"Go." ', "At 3.5 a.m.\r\n", "\n", " End."],
        ["晴れ。", "雨！\n"],
    ],
)
def test_sentence_boundaries_split_text_without_gaps(sentences):
    data = "".join(sentences).encode()
    assert [
        data[a:b].decode() for a, b in pairwise([0, *sentence_ends(data)])
    ] == sentences


def test_dedup_ignores_case_and_whitespace_and_keeps_short_spans(spark):
    rows = [
        (2, "Mine. ALPHA  one. Beta two.\nGamma three.\nAlso mine."),
        (1, "Alpha one. Beta two. Gamma three. A. B. C."),
        (3, "Alpha one. Beta two. Delta four. A. B. C."),
    ]
    deduped_df = remove_repeated_sentences(
        create_corpus_df(spark, rows), SentenceSpans(min_sentences=3, min_bytes=20)
    )
    assert sorted(collect_results(deduped_df, "doc_id", "text")) == [
        rows[1],
        (2, "Mine. \nAlso mine."),
        rows[2],
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([0, 0.02, 0.08, 0.5]),
    st.integers(1, 12),
)
def test_duplicate_passages_over_fifty_words_share_a_span_hash(
    rng, period_weight, max_word_length
):
    def random_text(n_words):
        separators = rng.choices(
            [" ", ". ", "\n"], [1, period_weight, period_weight / 3], k=n_words
        )
        return "".join(
            "".join(rng.choices("abcdefg", k=rng.randint(1, max_word_length))) + sep
            for sep in separators
        )

    passage = random_text(51).rstrip()
    texts = [
        f"{random_text(rng.randint(0, 40))}{passage}{sep}{random_text(rng.randint(0, 40))}"
        for sep in " \n"
    ]
    spans = (
        SentenceSpans()
        .hashed(pa.record_batch({"id": [0, 1], "tag": [0, 0], "text": texts}))
        .to_pylist()
    )
    assert set.intersection(
        *({span["high"] for span in spans if span["id"] == n} for n in (0, 1))
    )


def test_removes_mid_sentence_duplicates_unless_passage_matching_is_disabled(spark):
    passage = " ".join(words(0, 80))
    rows = [
        (1, f"One says that {passage} and so on."),
        (2, f"Another quotes {passage} as well."),
    ]
    docs = create_corpus_df(spark, rows)
    cleaned = dict(collect_results(remove_repeated_sentences(docs), "doc_id", "text"))
    assert cleaned[1] == rows[0][1]
    assert re.fullmatch(r"Another quotes( +\w+){0,37} +as well\.", cleaned[2])
    whole_sentences_df = remove_repeated_sentences(
        docs, SentenceSpans(passage_words=None)
    )
    assert sorted(collect_results(whole_sentences_df, "doc_id", "text")) == rows


@pytest.mark.parametrize(
    "wrong", [{"min_sentences": 0}, {"excerpt_words": 0}, {"passage_words": 32}]
)
def test_rejects_invalid_span_config(wrong):
    with pytest.raises(ValueError):
        SentenceSpans(**wrong)


def test_edge_case_rows_match_brute_force(docs, rows):
    expected = reference_sentence_dedup(rows)
    assert_same_rows(
        collect_results(
            remove_repeated_sentences(docs), "doc_id", "text", "removed_spans"
        ),
        expected,
    )
    assert {doc_id for doc_id, _, removed in expected if removed} == {
        2,
        3,
        5,
        6,
        18,
        2**40,
    }


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(remove_repeated_sentences(no_docs)) == []


def test_query_matches_brute_force(spark, corpus_dir, sample_rows):
    expected = [
        (
            doc_id,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            spans,
            text,
        )
        for doc_id, text, spans in reference_sentence_dedup(sample_rows)
    ]
    assert_same_rows(sentence_span_dedup(spark, corpus_dir), expected)
