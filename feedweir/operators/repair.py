"""Repair invalid lines where the fix is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    map_filter,
    map_values,
    size,
    when,
)

from feedweir.functions import decimals
from feedweir.functions.json_tokens import has_type, is_quoted_number, unquote_token
from feedweir.functions.sql import pushdown_barrier
from feedweir.functions.text import normalize_key
from feedweir.operators.parse import ROOT_MEMBERS, token_column
from feedweir.operators.route import rejected, route, route_parsed
from feedweir.schemas import Feed, InputSchema


def repair_and_route(lines: DataFrame, feed: Feed) -> DataFrame:
    """Reroute the feed's rejected lines after applying three repairs to the invalid ones.

    1. Fill a missing key if exactly one key matches it, ignoring case and surrounding spaces.
    2. Where the schema expects a number, unquote strings that contain exactly one number.
    3. Where it expects an integer, convert whole numbers such as ``1971.0`` or ``2e3``.

    ``raw`` is unchanged; ``violations`` lists those that remain after repair.
    """
    schema = feed.input_schema
    if not schema.is_expression:
        raise ValueError(
            "repairs work on columns, so they need a schema that is evaluated as a Spark expression"
        )
    integer_keys = _keys_of_type(schema, "integer")
    number_keys = _keys_of_type(schema, "number")
    repaired = (
        rejected(route(lines, feed))
        .selectExpr(
            "*", f"{pushdown_barrier(f'IF(valid, NULL, {ROOT_MEMBERS})')} AS _members"
        )
        .withColumns(
            {token_column(key): _resolve_key_token(key) for key in schema.keys}
        )
        .withColumns(
            {
                token_column(key): _unquote_number(token_column(key))
                for key in integer_keys + number_keys
            }
        )
        .withColumns(
            {token_column(key): _as_integer(token_column(key)) for key in integer_keys}
        )
        .drop("_members", "valid", "status", "violations", "misfit", "record")
    )
    return route_parsed(repaired, feed)


def _keys_of_type(schema: InputSchema, type_name: str) -> list[str]:
    return [
        key
        for key, rules in schema.properties.items()
        if rules.get("type") == type_name
    ]


def _resolve_key_token(key: str) -> Column:
    matches = map_values(
        map_filter(
            "_members",
            lambda member_key, _: normalize_key(member_key) == normalize_key(lit(key)),
        )
    )
    return coalesce(token_column(key), when(size(matches) == 1, matches[0]))


def _unquote_number(token: str) -> Column:
    return expr(f"IF({is_quoted_number(token)}, {unquote_token(token)}, {token})")


def _as_integer(token: str) -> Column:
    is_float_literal = (
        f"{has_type(token, 'number')} AND NOT {has_type(token, 'integer')}"
    )
    is_integral = f"IF({is_float_literal}, {decimals.is_multiple(token, 1)}, false)"
    return expr(
        f"coalesce(IF({is_integral}, string({decimals.integer_part(token)}), NULL), {token})"
    )
