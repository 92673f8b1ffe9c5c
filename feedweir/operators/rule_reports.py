"""Reports that each cover one category of rules, regardless of a line's other violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, levenshtein, size

from feedweir.functions import decimals
from feedweir.functions.sql import any_of, pushdown_barrier, string_array
from feedweir.functions.text import normalize_key
from feedweir.operators.parse import ROOT_MEMBERS, parse_lines, string_value
from feedweir.operators.rules import ROOT
from feedweir.operators.validate import find_violations
from feedweir.schemas import InputSchema, patterns

_SHAPE_KEYWORDS = ("additionalProperties", "minProperties", "maxProperties")
_BOUND_HIT_TYPE = "STRUCT<pointer: STRING, keyword: STRING, exclusive_only: BOOLEAN>"


def incomplete_lines(lines: DataFrame, schema: InputSchema) -> DataFrame:
    """Return the objects that lack required keys, with those keys sorted in ``missing``."""
    has_missing_key = any_of(f"{ROOT.member(key)} IS NULL" for key in schema.required)
    return (
        parse_lines(lines, schema.required)
        .where(f"{ROOT.has_type('object')} AND {has_missing_key}")
        .selectExpr("*", f"{ROOT.missing_keys(schema.required)} AS missing")
    )


def likely_misspellings(
    lines: DataFrame, schema: InputSchema, max_distance: int = 2
) -> DataFrame:
    """Count the lines that lack a required key and have an unknown key within ``max_distance`` edits of it."""
    # Reparsing the few incomplete lines is cheaper than computing ``root_keys`` for every line.
    known_keys = (
        schema.keys if schema.is_expression else [*schema.properties, *schema.required]
    )
    unknown_keys = f"array_except(map_keys({ROOT_MEMBERS}), {string_array(known_keys)})"
    return (
        incomplete_lines(lines, schema)
        .selectExpr("missing", f"explode({unknown_keys}) AS found_key")
        .select(explode("missing").alias("missing_key"), "found_key")
        .withColumn(
            "distance",
            levenshtein(normalize_key("missing_key"), normalize_key("found_key")),
        )
        .where(col("distance") <= max_distance)
        .groupBy("missing_key", "found_key", "distance")
        .agg(count("*").alias("line_count"))
    )


def pattern_matches(lines: DataFrame, schema: InputSchema, key: str) -> DataFrame:
    """Return each distinct string value of ``key``, with flags for substring and full matches of its pattern."""
    pattern = patterns.to_java(schema.properties[key]["pattern"])
    text = col("text")
    return (
        parse_lines(lines, [key])
        .selectExpr(f"{string_value(key)} AS text")
        .where(text.isNotNull())
        .groupBy(text)
        .count()
        .select(
            text.alias(key),
            col("count").alias("line_count"),
            text.rlike(pattern).alias("contains_match"),
            text.rlike(rf"\A(?:{pattern})\z").alias("whole_match"),
        )
    )


def numbers_at_bounds(lines: DataFrame, schema: InputSchema) -> DataFrame:
    """Return one row per top-level number at or beyond a bound; ``exclusive_only`` is true if it equals the bound."""
    hit_exprs = []
    for key, rules in schema.properties.items():
        ref = ROOT.child(key)
        for keyword, operator in (("minimum", "<="), ("maximum", ">=")):
            if keyword in rules:
                reaches_bound, equals_bound = (
                    decimals.compare(ref.token, op, rules[keyword])
                    for op in (operator, "=")
                )
                hit = f"struct({ref.pointer}, '{keyword}', {equals_bound})"
                hit_exprs.append(
                    f"IF({ref.has_type('number')}, IF({reaches_bound}, {hit}, NULL), NULL)"
                )
    hits = f"array_compact(CAST(array({', '.join(hit_exprs)}) AS ARRAY<{_BOUND_HIT_TYPE}>))"
    return (
        parse_lines(lines, schema.keys)
        .selectExpr("*", f"{pushdown_barrier(hits)} AS hits")
        .selectExpr("*", "inline(hits)")
    )


def shape_violations(lines: DataFrame, schema: InputSchema) -> DataFrame:
    """Return violations of the rules on the root's key set, with ``key_count`` and the ``undeclared`` keys."""
    is_shape_violation = (col("pointer") == "") & col("keyword").isin(*_SHAPE_KEYWORDS)
    details = {
        "key_count": size(ROOT.keys()),
        "undeclared": expr(ROOT.undeclared_keys(schema.properties)),
    }
    return find_violations(lines, schema).where(is_shape_violation).withColumns(details)
