"""Tests that quality rules are ordered by rejections per unit cost and that order does not affect the result."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.llm.quality import (
    DEFAULT_RULES,
    TextMetrics,
    Rule,
    drop_rejected,
    profile_rules,
    apply_quality_rules,
)
from feedweir.llm.queries import quality_verdicts
from feedweir.llm.queries_sql import QUALITY_COUNTS_AND_VERDICTS
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import create_corpus_df, generate_text, collect_results, words

# Synthetic texts, each keyed by the single rule it fails.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": " ".join(words(1, 30) * 2),
    "repeated_lines": generate_text(1, 100) + f"\n{' '.join(words(2, 20))}" * 3,
    "symbols": generate_text(1, 100).replace(" ", "# ", 11),
    "word_length": " ".join(word * 3 for word in words(1, 100)),
    "few_letters": generate_text(1, 70) + "".join(f" {1000 + n}" for n in range(30)),
    "capitals": generate_text(1, 100).upper(),
    "bullet_lines": "•" + generate_text(1, 200).replace("\n", "\n•"),
    "cut_lines": generate_text(1, 200).replace(".\n", "…\n"),
}


def get_failed_rules(text):
    return [
        rule.name
        for rule in DEFAULT_RULES
        if rule.rejects(TextMetrics((text or "").encode()))
    ]


@pytest.mark.parametrize("rule", [rule.name for rule in DEFAULT_RULES])
def test_each_rule_rejects_only_its_target_text(rule):
    assert get_failed_rules(LOW_QUALITY_TEXTS[rule]) == [rule]
    assert get_failed_rules(generate_text(1, 100)) == []


def test_text_metrics_match_hand_computed_counts():
    metrics = TextMetrics(
        "a b c\x0bé\u00a0# a b c\n\n \nx x x x\n \nx x x x\nx x x x \n|".encode()
    )
    counts = (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    )
    assert counts == (20, 22, 2, 1, 18)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def with_cost(iterations, predicate):
        return lambda metrics: sum(range(iterations)) > 0 and predicate(metrics)

    rules = [
        Rule("useless", with_cost(10_000, lambda m: False)),
        Rule("strict but dear", with_cost(200_000, lambda m: True)),
        Rule("cheap", with_cost(10_000, lambda m: m.n_words % 2 == 0)),
    ]
    docs = create_corpus_df(spark, [(n, generate_text(n, n)) for n in range(1, 101)])
    actual = [
        (profile.rule.name, profile.n_sampled, profile.n_rejected)
        for profile in profile_rules(docs, rules)
    ]
    assert actual == [
        ("cheap", 100, 50),
        ("strict but dear", 100, 100),
        ("useless", 100, 0),
    ]


def test_rules_short_circuit_on_first_rejection(docs, rows):
    rules = [Rule("all", lambda m: True), Rule("never reached", lambda m: 1 / 0)]
    assert collect_results(
        apply_quality_rules(docs, rules, sample_size=0), "rejected_by"
    ) == [("all",)] * len(rows)


@pytest.mark.parametrize("sample_size", [3, 2000])
def test_sample_size_does_not_affect_filtered_rows(docs, rows, sample_size):
    filtered_df = drop_rejected(docs, sample_size=sample_size)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        collect_results(filtered_df, "doc_id", "text"),
        [row for row in rows if not get_failed_rules(row[1])],
    )


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(apply_quality_rules(no_docs)) == []


def test_query_matches_reference_sql(spark, sample_rows, rows, tmp_path):
    documents = pa.table(
        list(zip(*sample_rows, *rows, *enumerate(LOW_QUALITY_TEXTS.values()))),
        ["doc_id", "text"],
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert_same_rows(
        quality_verdicts(spark, str(tmp_path)),
        duckdb.sql(QUALITY_COUNTS_AND_VERDICTS).fetchall(),
    )


def test_verdicts_agree_with_labels_for_texts_meeting_min_word_count(spark, corpus_dir):
    labeled_df = quality_verdicts(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    ((agreement,),) = collect_rows(
        labeled_df.where("n_words >= 50").selectExpr("avg(int(int(kept) = quality))")
    )
    assert agreement > 0.97
