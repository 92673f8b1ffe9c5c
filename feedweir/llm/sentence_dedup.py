"""Deduplicate passages by hashing a sliding window of sentences, as in C4 (Raffel et al., 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count, struct

from feedweir.llm import corpus, spans
from feedweir.llm.batches import map_chunks
from feedweir.llm.corpus import DOCUMENT_KEY_COLUMNS
from feedweir.llm.sentence_spans import HASHED_SPANS_SCHEMA, SentenceSpans
from feedweir.operators.skew import join_large
from feedweir.workspace import StagingTables, materialize

_HASH_COLUMNS = ["high", "low"]


def remove_repeated_sentences(
    docs: DataFrame, settings: SentenceSpans = SentenceSpans()
) -> DataFrame:
    """Remove duplicate sentence spans within and across documents, keeping the first occurrence.

    Spans are compared ignoring whitespace and ASCII case. The first occurrence is the one with the smallest
    ``doc_id`` and offset.

    ``text`` is replaced with the remaining text, and ``removed_spans`` lists the byte ranges removed from the
    original. A line break at the end of a removed range is preserved. Null text stays null. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    texts_df = docs.select(
        *corpus.document_key(), corpus.sanitized_text().alias("text")
    )
    position = struct(*DOCUMENT_KEY_COLUMNS, "start")
    with StagingTables() as staging:
        occurrences_df = staging.store(
            map_chunks(texts_df, settings.hashed, HASHED_SPANS_SCHEMA)
        )
        duplicates_df = staging.store(
            occurrences_df.groupBy(*_HASH_COLUMNS)
            .agg(count("*").alias("n_rows"), F.min(position).alias("first"))
            .where("n_rows > 1")
        )
        removals_df = materialize(
            corpus.salted_join(occurrences_df, duplicates_df, _HASH_COLUMNS)
            .where(position != col("first"))
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(spans.merged(collect_set(struct("start", "end"))).alias("runs"))
        )
    joined_df = join_large(
        corpus.wrap_rows(docs, *corpus.document_key()),
        removals_df,
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    removed_spans = spans.empty_if_null(col("runs"))
    deduped_text = array_join(
        spans.remaining_parts(corpus.wrapped_text(), removed_spans), ""
    )
    return corpus.unwrap_rows(
        joined_df, {"text": deduped_text, "removed_spans": removed_spans}
    )
