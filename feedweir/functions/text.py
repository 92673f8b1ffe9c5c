"""String column helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    replace,
    substring_index,
    translate,
    trim,
)

# Placeholder logged when a message is null.
MISSING_MESSAGE = "NOTHING"


def to_single_line(message: Column | str) -> Column:
    """Remove CR and LF from a message so that it occupies exactly one log line."""
    single_line = replace(replace(message, lit("\r")), lit("\n"))
    return coalesce(single_line, lit(MISSING_MESSAGE))


def normalize_key(key: Column | str) -> Column:
    """Trim surrounding spaces from a key and lowercase ASCII letters only."""
    return translate(trim(key), string.ascii_uppercase, string.ascii_lowercase)


def split_before_last(text: Column | str, delimiter: str) -> tuple[Column, Column]:
    """Split ``text`` just before the last occurrence of ``delimiter``, which must be present."""
    suffix = concat(lit(delimiter), substring_index(text, delimiter, -1))
    return left(text, length(text) - length(suffix)), suffix
