"""Queries that run the corpus operators with production settings on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from feedweir.llm import spans
from feedweir.llm.corpus import sanitized_text
from feedweir.llm.language_id import identify_languages, train_language_model
from feedweir.llm.line_dedup import remove_shared_lines
from feedweir.llm.near_dedup import find_near_duplicates
from feedweir.llm.packing import tokenize_into_pieces, pack_pieces
from feedweir.llm.pieces import encode_pieces
from feedweir.llm.quality import apply_quality_rules
from feedweir.llm.sentence_dedup import remove_repeated_sentences
from feedweir.llm.suffix_dedup import remove_repeated_bytes
from feedweir.llm.token_shards import read_token_shards, write_token_shards
from feedweir.llm.tokenizing import tokenizer_path
from feedweir.sources.tables import read_table, repartition_if_underpartitioned
from feedweir.workspace import create_scratch_dir

SEQUENCE_TOKENS = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underpartitioned(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each cleaned text with its removed byte and span counts."""
    deduped_df = remove_repeated_sentences(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select("doc_id", *_removal_metrics(), "removed_spans", "text")


def shared_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in a document with a smaller id, and return line counts and a digest of the remaining text."""
    deduped_df = remove_shared_lines(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b shards, then read back each document's location, length and checksum."""
    shard_dir = create_scratch_dir(spark, "tokens")
    write_token_shards(
        documents(spark, data_dir),
        shard_dir,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return _replace_ids_with_checksum(read_token_shards(spark, shard_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(
        documents(spark, data_dir), measures=measures
    ).selectExpr(
        "doc_id",
        *measures,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using five-word shingles and a minimum similarity of 0.8."""
    clustered_df = find_near_duplicates(documents(spark, data_dir))
    return clustered_df.select("doc_id", "class_id", "class_size", "is_representative")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(documents(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack a corpus into sequences of 4096 tokens, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(_replace_ids_with_checksum(pieces_df), SEQUENCE_TOKENS)


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token ids, with flags for sentencepiece parity and a lossless round trip."""
    encoded_df = encode_pieces(
        documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model")
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "has_parity",
        "is_lossless",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings, and return removal metrics and a digest of the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        documents(spark, data_dir).select("doc_id", sanitized_text().alias("text"))
    )
    n_removed, n_spans = _removal_metrics()
    n_bytes = length("kept_bytes") + n_removed
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed,
        n_spans,
        digest.alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language. A quarter of the documents, flagged ``held_out``, are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def _removal_metrics() -> tuple[Column, Column]:
    removed_spans = col("removed_spans")
    return spans.covered_bytes(removed_spans).alias("n_removed"), size(
        removed_spans
    ).cast("long").alias("n_spans")


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
