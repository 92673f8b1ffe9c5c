"""Validate already typed and stored rows against an input schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from feedweir.functions.sql import all_of, identifier, quote
from feedweir.operators.rule_walker import interpreted_violations
from feedweir.operators.rules import ValueRef, allowed_types, bounds, passes
from feedweir.schemas import InputSchema
from feedweir.schemas.input_schema import Rules


def with_failed_fields(
    df: DataFrame, schema: InputSchema, extra_failures: Mapping[str, Column]
) -> DataFrame:
    """Add ``failed_fields``, a comma-separated list of the columns that fail validation, in column order.

    ``extra_failures`` adds failure conditions that a schema cannot express, such as invalid calendar
    dates. A null fails if its key is required.
    """
    failed_names = []
    for field in df.schema:
        is_valid = _satisfies_schema(field, schema)
        fails = expr(
            f"IF({identifier(field.name)} IS NULL, {field.name in schema.required}, NOT {is_valid})"
        )
        failed_names.append(
            when(
                (
                    fails | extra_failures[field.name]
                    if field.name in extra_failures
                    else fails
                ),
                field.name,
            )
        )
    return df.withColumn("failed_fields", concat_ws(",", *failed_names))


def _satisfies_schema(field: StructField, schema: InputSchema) -> str:
    """Build a SQL predicate that checks ``type`` and bounds on the typed column, and other rules on its JSON token."""
    column = identifier(field.name)
    rules = schema.properties.get(field.name, Rules())
    token, conditions = f"string({column})", []
    if isinstance(field.dataType, StringType):
        json_types = {"string"}
        token = f"""concat('"', {column}, '"')"""
    elif isinstance(field.dataType, BooleanType):
        json_types = {"boolean"}
    elif isinstance(field.dataType, IntegralType):
        json_types = {"integer", "number"}
    elif isinstance(field.dataType, FractionalType):
        json_types = {"number"}
        conditions = [f"abs({column}) < double('Infinity')"]
    else:
        raise TypeError(
            f"column {field.name} has no JSON type: {field.dataType.simpleString()}"
        )

    if json_types.isdisjoint(allowed_types(rules)):
        return "false"
    if rules and not schema.is_expression:
        violations = interpreted_violations(
            schema, f"IF({all_of(conditions)}, {token}, NULL)", rules.location
        )
        return f"(array_size({violations}) <=> 0)"
    if "number" in json_types:
        conditions += [
            f"{column} {operator} double({quote(str(bound))})"
            for _, operator, bound in bounds(rules)
        ]
    remaining_rules = Rules(
        rule for rule in rules.items() if rule[0] not in ("type", "minimum", "maximum")
    )
    return all_of([*conditions, passes(remaining_rules, ValueRef(token, "''"))])
