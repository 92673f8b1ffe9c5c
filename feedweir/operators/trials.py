"""Evaluate multiple schemas against one feed, parsing the lines only once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedweir.functions.sql import any_of, quote
from feedweir.operators.conform import convert_fields, conforms_to_record
from feedweir.operators.parse import parse_lines, token_column
from feedweir.operators.validate import violations_sql, is_valid_sql
from feedweir.schemas import InputSchema, Record


def count_valid(lines: DataFrame, schemas: Mapping[str, InputSchema]) -> DataFrame:
    """Count ``valid_lines`` and ``invalid_lines`` per schema, excluding malformed lines. Requires at least one schema."""
    validated_df = _add_validity_flags(lines, list(schemas.values()))
    count_exprs = [
        f"{quote(name)}, count_if(valid{i}), count_if(NOT valid{i})"
        for i, name in enumerate(schemas)
    ]
    return validated_df.selectExpr(
        _stack(count_exprs, "schema_name, valid_lines, invalid_lines")
    )


def count_fitting(lines: DataFrame, records: Mapping[str, Record]) -> DataFrame:
    """Count the objects that conform, do not conform, and conform using a default, per record schema.

    Requires at least one record schema.
    """

    def uses_default(record: Record) -> str:
        return any_of(f"{token_column(name)} IS NULL" for name in record.names)

    indexed_records = list(enumerate(records.values()))
    count_exprs = [
        f"{quote(name)}, count_if(fits{i}), count_if(NOT fits{i}), count_if(fits{i} AND defaulted{i})"
        for i, name in enumerate(records)
    ]
    return (
        parse_lines(
            lines, [name for record in records.values() for name in record.names]
        )
        .where("root_type = 'object'")
        .selectExpr(
            "*",
            *(
                f"{convert_fields(record)} AS converted{i}"
                for i, record in indexed_records
            ),
        )
        .selectExpr(
            *(
                f"{conforms_to_record(record, f'converted{i}')} AS fits{i}"
                for i, record in indexed_records
            ),
            *(
                f"{uses_default(record)} AS defaulted{i}"
                for i, record in indexed_records
            ),
        )
        .selectExpr(
            _stack(
                count_exprs, "schema_name, fitting_lines, unfit_lines, defaulted_lines"
            )
        )
    )


def compare_schema_results(
    lines: DataFrame, current_schema: InputSchema, candidates: Mapping[str, InputSchema]
) -> DataFrame:
    """Return the lines whose validity changes under a candidate schema, with ``schema_name`` and ``effect``."""
    name_exprs = [
        f"IF(valid{i} != valid0, {quote(name)}, NULL)"
        for i, name in enumerate(candidates, start=1)
    ]
    differing_schemas = ", ".join(name_exprs) or "string(NULL)"
    return (
        _add_validity_flags(lines, [current_schema, *candidates.values()])
        .where(f"coalesce({differing_schemas}) IS NOT NULL")
        .selectExpr(
            "*", f"explode(array_compact(array({differing_schemas}))) AS schema_name"
        )
        .selectExpr(
            "schema_name",
            *lines.columns,
            "IF(valid0, 'rejected', 'admitted') AS effect",
        )
    )


def violations_by_schema(
    lines: DataFrame, schemas: Mapping[str, InputSchema]
) -> DataFrame:
    """Return one row per line and failed schema, with ``schema_name`` and ``violations``.

    Every keyword that a value fails is reported, even if the value also has the wrong type.
    """
    indexed_schemas = list(enumerate(schemas.items()))
    violation_exprs = [
        f"{violations_sql(schema, f'valid{i}', type_hides=False)} AS violations{i}"
        for i, (_, schema) in indexed_schemas
    ]
    structs = ", ".join(
        f"struct({quote(name)} AS schema_name, violations{i} AS violations)"
        for i, (name, _) in indexed_schemas
    )
    violations_df = _add_validity_flags(lines, list(schemas.values())).selectExpr(
        *lines.columns, *violation_exprs
    )
    return violations_df.selectExpr(*lines.columns, f"inline(array({structs}))").where(
        "violations IS NOT NULL"
    )


def count_by_rule(violations_df: DataFrame) -> DataFrame:
    """Aggregate ``violations_by_schema`` output into a violation count, line count and first line per schema and rule."""
    rule_columns = ["schema_name", "schema_pointer", "keyword"]
    return (
        violations_df.selectExpr("schema_name", "line_id", "inline(violations)")
        .groupBy(*rule_columns, "line_id")
        .count()
        .groupBy(*rule_columns)
        .agg(F.sum("count"), count("*"), F.min("line_id"))
        .toDF(*rule_columns, "violations", "line_count", "first_line_id")
    )


def _add_validity_flags(lines: DataFrame, schemas: list[InputSchema]) -> DataFrame:
    parsed_df = parse_lines(lines, [key for schema in schemas for key in schema.keys])
    return parsed_df.selectExpr(
        "*",
        *(f"{is_valid_sql(schema)} AS valid{i}" for i, schema in enumerate(schemas)),
    )


def _stack(rows: list[str], columns: str) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
