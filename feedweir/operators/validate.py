"""Validate parsed lines against an input schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.functions.sql import case_when, pushdown_barrier, quote, without_codegen
from feedweir.operators import rules
from feedweir.operators.parse import WHOLE_LINE, parse_lines
from feedweir.operators.rule_walker import interpreted_violations
from feedweir.schemas import InputSchema

# Keywords by error category; every other keyword falls under OTHER_CATEGORY.
CATEGORIES = {
    "TYPE_ERROR": ("type",),
    "FIELD_MISSING": ("required",),
    "VALUE_ERROR": ("pattern", "minimum", "maximum"),
}
OTHER_CATEGORY = "OTHER_VALIDATION"

# SQL that builds a short label for each of a line's violations, such as '/month:maximum'.
VIOLATION_LABELS = (
    "transform(violations, violation -> violation.pointer || ':' || violation.keyword)"
)


def category_of(keyword: str) -> str:
    """Return SQL that maps a keyword to its error category."""
    branches = [
        (f"{keyword} IN ({', '.join(map(quote, keywords))})", quote(name))
        for name, keywords in CATEGORIES.items()
    ]
    return case_when(branches, quote(OTHER_CATEGORY))


def is_valid_sql(schema: InputSchema) -> str:
    """Return SQL for whether a line parsed with the schema's ``keys`` is valid; NULL if it is malformed."""
    if not schema.is_expression:
        return pushdown_barrier(
            f"array_size({interpreted_violations(schema, WHOLE_LINE)}) = 0"
        )
    return pushdown_barrier(
        f"IF(root_type IS NULL, NULL, {rules.passes(schema.rules)})"
    )


def violations_sql(
    schema: InputSchema, valid_column: str = "valid", type_hides: bool = True
) -> str:
    """Return SQL for a line's violations when ``valid_column`` is false; NULL otherwise."""
    if not schema.is_expression:
        return pushdown_barrier(
            interpreted_violations(
                schema,
                f"IF(NOT {valid_column}, {WHOLE_LINE}, NULL)",
                type_hides=type_hides,
            )
        )
    return pushdown_barrier(
        f"IF(NOT {valid_column}, {without_codegen(rules.violations(schema.rules, type_hides=type_hides))}, NULL)"
    )


def validate(
    parsed_df: DataFrame, schema: InputSchema, type_hides: bool = True
) -> DataFrame:
    """Add ``valid`` and ``violations`` to lines that were parsed with the schema's ``keys``."""
    validated_df = parsed_df.selectExpr("*", f"{is_valid_sql(schema)} AS valid")
    return validated_df.selectExpr(
        "*", f"{violations_sql(schema, type_hides=type_hides)} AS violations"
    )


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Return one row per violation, with its ``rules.VIOLATION_FIELDS`` and ``category``."""
    return (
        validated_df.selectExpr("*", "inline(violations)")
        .selectExpr("*", f"{category_of('keyword')} AS category")
        .drop("violations")
    )


def find_violations(lines: DataFrame, schema: InputSchema) -> DataFrame:
    """Parse and validate ``raw``, returning one row per violation."""
    return explode_violations(validate(parse_lines(lines, schema.keys), schema))
