"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from feedweir.functions.arrays import bind_once
from feedweir.llm import corpus
from feedweir.llm.corpus import DOCUMENT_KEY_COLUMNS
from feedweir.operators.skew import join_large
from feedweir.workspace import StagingTables, materialize

# Use two hashes per line key, since a single hash would produce collisions in a large corpus.
_HASH_COLUMNS = ["high", "low"]


def remove_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines whose key appears in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    Lines whose key has fewer than ``min_chars`` code points are always kept. With ``keep_first``, the document
    with the smallest ``doc_id`` containing a key keeps all its lines with that key.

    ``text`` is replaced with the remaining lines, unchanged and in order. ``n_lines`` is the original line count
    and ``n_dropped`` is the number removed. Null text counts as one empty line and stays null. Rows with the same
    id and text count as one document, and all rows tied for the smallest id keep the line.
    """
    with StagingTables() as staging:
        lines = staging.store(_hash_lines(docs, min_chars))
        shared_lines = staging.store(
            lines.groupBy(*_HASH_COLUMNS)
            .agg(
                count("*").alias("n_rows"),
                count_distinct(*DOCUMENT_KEY_COLUMNS).alias("n"),
                F.min("id").alias("first"),
            )
            .where(col("n") >= min_documents)
        )
        matched_lines = corpus.salted_join(lines, shared_lines, _HASH_COLUMNS)
        lines_to_drop = (
            matched_lines.where("id != first") if keep_first else matched_lines
        )
        drops_by_doc = materialize(
            lines_to_drop.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_set("position").alias("dropped")
            )
        )

    joined = join_large(
        corpus.wrap_rows(docs, *corpus.document_key()),
        drops_by_doc,
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    text = corpus.wrapped_text()
    drop_positions = col("dropped")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    output_columns = {
        "text": when(drop_positions.isNull(), text).otherwise(
            _remove_lines(text, drop_positions)
        ),
        "n_lines": zeroifnull(n_newlines).cast("long") + 1,
        "n_dropped": zeroifnull(array_size(drop_positions)).cast("long"),
    }
    return corpus.unwrap_rows(joined, output_columns)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lowercased = translate(corpus.sanitized_text(), ascii_uppercase, ascii_lowercase)
    keys = transform(
        split(lowercased, "\n"),
        lambda line: btrim(line, lit(corpus.WHITE_SPACE.decode())),
    )
    return (
        docs.select(*corpus.document_key(), keys.alias("keys"))
        # Use an outer explode: with an inner one, Spark recomputes the keys just to check that the array is non-empty.
        .select(
            *DOCUMENT_KEY_COLUMNS, posexplode_outer("keys").alias("position", "key")
        )
        .where(length("key") >= min_chars)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "position",
            *(xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
