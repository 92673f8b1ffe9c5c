"""Tests for language identification: parity with a reference naive Bayes model, and holdout accuracy."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from feedweir.llm.language_id import (
    NgramHasher,
    identify_languages,
    train_language_model,
)
from feedweir.llm.queries import predicted_languages
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import create_corpus_df, collect_results

LABELLED_SCHEMA = "lang STRING, text STRING"
TRAINING_ROWS = [
    ("en", "The cat"),
    ("en", "the hat"),
    ("en", "the hat"),
    ("de", "Die Tür"),
    ("fr", "le thé"),
    ("fr", ""),
]


def extract_ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def reference_predict_language(text):
    counts = {
        lang: Counter(
            g for label, t in TRAINING_ROWS if label == lang for g in extract_ngrams(t)
        )
        for lang, _ in TRAINING_ROWS
    }
    vocab = set().union(*counts.values())
    scores = {
        lang: sum(label == lang for label, _ in TRAINING_ROWS)
        * math.prod(
            (freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab))
            for g in extract_ngrams(text)
            if g in vocab
        )
        for lang, freqs in counts.items()
    }
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_match_posteriors_of_unhashed_ngrams(spark):
    labelled = create_df(
        spark, [*TRAINING_ROWS, (None, "no label"), ("it", None)], LABELLED_SCHEMA
    ).repartition(3)
    model = train_language_model(labelled, hasher=NgramHasher(bucket_bits=20))
    texts = ["t", "the", "TÜR", "é", "e t", "Ж"]
    predictions = identify_languages(
        create_corpus_df(spark, enumerate(texts), 1), model
    )
    actual = collect_results(predictions, "text", "lang_pred", "score")
    assert_same_rows(
        actual,
        [(text, *reference_predict_language(text)) for text in texts],
        tolerance=1e-4,
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, docs, rows
):
    model = train_language_model(
        create_df(spark, [("yy", "same"), ("xx", "same")], LABELLED_SCHEMA)
    )
    expected = [
        (n, *(("xx", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0.0)))
        for n, text in rows
    ]
    assert_same_rows(
        collect_results(
            identify_languages(docs, model), "doc_id", "lang_pred", "score"
        ),
        expected,
    )


def test_model_trained_on_empty_corpus_predicts_undetermined(docs, no_docs):
    model = train_language_model(no_docs.withColumn("lang", lit("en")))
    assert set(
        collect_results(identify_languages(docs, model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert collect_results(identify_languages(no_docs, model)) == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256 values"):
        train_language_model(
            spark.range(300).selectExpr("id AS lang", "'text' AS text")
        )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    holdout = {
        row["doc_id"]: row
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    predictions = collect_rows(predicted_languages(spark, corpus_dir))
    assert {
        doc_id for doc_id, held_out, _, _ in predictions if held_out
    } == holdout.keys()
    label_pairs = [
        (holdout[n]["lang"], lang)
        for n, held_out, lang, _ in predictions
        if held_out and lang != "und"
    ]
    assert sum(
        label in (predicted, None) for label, predicted in label_pairs
    ) >= 0.95 * len(label_pairs)

    relabelled = [
        {**row, "lang": "made up"} if row["doc_id"] in holdout else row
        for row in documents
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert_same_rows(predicted_languages(spark, str(tmp_path)), predictions)
