"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, so any intermediate
result can be persisted and inspected. Stages that edit text keep every row, even if its text becomes empty.
Nulls, duplicate rows and empty tables are handled as documented by the operators in ``feedweir.llm``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedweir.llm import corpus
from feedweir.llm.line_dedup import remove_shared_lines
from feedweir.llm.near_dedup import drop_near_duplicates
from feedweir.llm.quality import drop_rejected
from feedweir.llm.queries import documents, sequence_layout
from feedweir.llm.sentence_dedup import remove_repeated_sentences
from feedweir.workspace import StagingTables, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_rejected(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it."""
    return _apply_text_edits(docs, remove_shared_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated sentence spans, keeping the first occurrence."""
    return _apply_text_edits(docs, remove_repeated_sentences)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's Parquet output."""
    docs = documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with StagingTables() as staging:
        previous_outputs = []
        for _, stage in cleaning_stages:
            docs = staging.store(stage(spark, docs, sf_dir))
            staging.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def _apply_text_edits(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the output of ``edit_fn`` and recompute ``n_chars`` if that column exists."""
    edited = edit_fn(
        corpus.wrap_rows(docs, col("doc_id"), col("text")).withColumn(
            "row", col("row").dropFields("text")
        )
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return edited.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
