"""Parse a column of JSON lines without failing the job on malformed input."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedweir.functions import json_tokens
from feedweir.functions.sql import pushdown_barrier, quote

# SQL that fully reparses ``raw``, for the few rules and reports that need more than the requested keys.
ROOT_TOKEN = f"CAST({json_tokens.parse_token_tree('raw')} AS STRING)"
ROOT_MEMBERS = f"try_cast({json_tokens.parse_token_tree('raw')} AS MAP<STRING, STRING>)"

# Optional column that holds the token for the whole line.
WHOLE_LINE = "line_token"


def token_column(key: str) -> str:
    """Return the token column name for a top-level key. Keys are case-sensitive; column names are not."""
    return "json_" + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key)


def string_value(key: str) -> str:
    """Build SQL for a parsed key's string value, or NULL if the key is missing or has another type."""
    token = token_column(key)
    return f"IF({json_tokens.has_type(token, 'string')}, {json_tokens.unquote_token(token)}, NULL)"


def parse_lines(lines: DataFrame, keys: Iterable[str | None] = ()) -> DataFrame:
    """Parse ``raw`` and add a ``token_column`` for each of ``keys``, plus three columns describing the root.

    ``root_type`` is NULL for a malformed line. Objects have ``root_keys``, which costs an extra pass
    if read; any other root has a ``root_token``. Including None in ``keys`` adds ``WHOLE_LINE``.

    A line must start with one strict JSON value. Trailing text is ignored, and duplicate keys resolve
    to the last value. Flat objects take a fast path through one regular expression; the remaining
    lines fall back to the general parser.
    """
    json_tokens.allow_duplicate_keys(lines.sparkSession)
    requested_keys = dict.fromkeys(keys)
    keys = [key for key in requested_keys if key is not None]
    whole_line = (
        [f"{pushdown_barrier(ROOT_TOKEN)} AS {WHOLE_LINE}"]
        if None in requested_keys
        else []
    )
    tree = f"IF(_is_flat, NULL, {json_tokens.parse_token_tree('raw')})"
    members = "try_cast(_tree AS MAP<STRING, STRING>)"
    non_object_root = "IF(_members IS NULL, CAST(_tree AS STRING), NULL)"
    root_type = f"IF(_is_flat OR _members IS NOT NULL, 'object', {json_tokens.type_of('root_token')})"
    root_keys = (
        f"IF(_is_flat, {json_tokens.flat_object_keys('raw')}, map_keys(_members))"
    )
    tokens = {
        token_column(
            key
        ): f"IF(_is_flat, IF(octet_length(_flat[{i}]) > 0, _flat[{i}], NULL), _members[{quote(name)}])"
        for i, (key, name) in enumerate(
            zip(keys, map(json_tokens.stored_key, keys)), start=1
        )
    }
    return (
        lines.selectExpr(
            "*",
            f"{pushdown_barrier(json_tokens.flat_object_tokens('raw', keys))} AS _flat",
        )
        .selectExpr("*", "octet_length(_flat[0]) > 0 AS _is_flat")
        .selectExpr("*", f"{pushdown_barrier(tree)} AS _tree")
        .selectExpr("*", f"{pushdown_barrier(members)} AS _members")
        .selectExpr("*", f"{pushdown_barrier(non_object_root)} AS root_token")
        .selectExpr(
            "*",
            f"{pushdown_barrier(root_type)} AS root_type",
            *(f"{pushdown_barrier(sql)} AS {name}" for name, sql in tokens.items()),
        )
        .selectExpr("*", f"{pushdown_barrier(root_keys)} AS root_keys", *whole_line)
        .drop("_flat", "_is_flat", "_tree", "_members")
    )
