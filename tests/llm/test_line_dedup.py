"""Tests for cross-document line deduplication, which keeps a shared line only in its first document."""

from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.llm.line_dedup import remove_shared_lines
from feedweir.llm.queries import shared_line_dedup
from feedweir.llm.queries_sql import LINES_LOST_TO_EARLIER_DOCUMENTS
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import create_corpus_df, rank, collect_results


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    docs_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_key[normalize_line(line)].add((rank(doc_id), text or ""))

    def should_keep(doc_id, key):
        is_first = min(docs_by_key[key])[0] == rank(doc_id)
        return (
            len(key) < 10
            or len(docs_by_key[key]) < min_documents
            or (keep_first and is_first)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("min_documents, keep_first", [(2, True), (4, False)])
def test_edge_cases_match_brute_force(docs, rows, min_documents, keep_first):
    cleaned = remove_shared_lines(docs, min_documents, keep_first=keep_first)
    expected = reference_line_dedup(rows, min_documents, keep_first)
    assert_same_rows(
        collect_results(cleaned, "doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert "Python" not in get_executed_plan(cleaned)


def test_dedup_keys_count_code_points_and_normalize_only_ascii(spark):
    first = "ten chars!\nnine éééé\nÉcole normale\n\u00a0wide space\nten chars!"
    second = "\x0bTEN CHARS!\r\nnine éééé\nécole normale\nwide space\n"
    cleaned = remove_shared_lines(create_corpus_df(spark, [(1, first), (2, second)]))
    assert sorted(collect_results(cleaned, "doc_id", "text")) == [
        (1, first),
        (2, second.partition("\n")[2]),
    ]


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(remove_shared_lines(no_docs)) == []


def test_query_matches_reference_sql(spark, sample_rows, rows, tmp_path):
    documents = pa.table(list(zip(*sample_rows, *rows)), ["doc_id", "text"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert_same_rows(
        shared_line_dedup(spark, str(tmp_path)),
        duckdb.sql(LINES_LOST_TO_EARLIER_DOCUMENTS).fetchall(),
    )
