"""Document keys and helpers for joining results back to their input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from feedweir.operators.skew import MAX_GROUP_ROWS, join_large

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# IDs may not be unique, so documents use a composite key of ID and text hash.
DOCUMENT_KEY_COLUMNS = ["id", "tag"]

_LARGEST_ID = 2**63 - 1

# Maximum number of salted keys per join. Any remaining key accounts for at most 1/10,000 of all rows.
_MAX_SALTED_KEYS = 10_000


def sanitized_text() -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_LARGEST_ID)).alias("id")


def document_key() -> list[Column]:
    """Return the non-null column expressions for ``DOCUMENT_KEY_COLUMNS``."""
    return [document_id(), xxhash64(sanitized_text()).alias("tag")]


def text_digest() -> Column:
    """Return the text's SHA-256 truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32)).alias("digest")


def wrap_rows(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs_df.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns and append the results, replacing any input column with the same name."""
    names = wrapped_df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    return wrapped_df.select(
        *(column.alias(name) for name, column in {**columns, **results}.items())
    )


def wrapped_text() -> Column:
    """Return the ``sanitized_text`` of a wrapped row, but preserve nulls."""
    return make_valid_utf8(col("row.text").cast("string"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Inner or left join to a materialized lookup table, salting skewed keys.

    ``lookup_df`` must have one row per key, with that key's row count in ``n_rows``. Keys with more than
    ``max_rows`` rows are salted by source partition ID. Only the list of skewed keys is broadcast, and its
    size is capped.
    """
    skewed_keys_df = broadcast(
        lookup_df.where(col("n_rows") > max_rows)
        .select(*join_keys, ceil(col("n_rows") / max_rows).cast("int").alias("n_salts"))
        .orderBy(desc("n_salts"), *join_keys)
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(skewed_keys_df, list(join_keys), "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    n_salts = coalesce("n_salts", lit(1))
    salted_df = add_salt(df, spark_partition_id() % n_salts)
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return join_large(salted_df, replicated_lookup_df, [*join_keys, "salt"], how).drop(
        "salt", "n_rows"
    )
