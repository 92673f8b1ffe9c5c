"""Conform parsed lines to an output record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

from feedweir.functions import decimals
from feedweir.functions.json_tokens import has_type, is_quoted_number, unquote_token
from feedweir.functions.sql import (
    any_of,
    case_when,
    let,
    pushdown_barrier,
    quote,
    without_codegen,
    struct,
)
from feedweir.operators.parse import token_column
from feedweir.schemas import Field, Record


def conform(parsed: DataFrame, record: Record) -> DataFrame:
    """Add ``record`` and ``misfit`` columns to lines that were parsed with the record's ``names``.

    ``misfit`` is NULL if the line is an object and every field converts or has a default. Otherwise
    it holds the first failing ``field`` (empty for the root) and a ``reason``, and ``record``
    must not be used. Conversions never overflow, clamp or guess:

    * string fields accept strings, and integers and booleans as their JSON text;
    * int and long fields accept numbers that are in range after truncation toward zero;
    * float and double fields accept numbers that remain finite;
    * booleans and strings containing exactly one number are treated as numbers;
    * boolean fields accept only booleans, and JSON null requires a nullable field.
    """
    return (
        parsed.selectExpr("*", f"{convert_fields(record)} AS converted")
        .selectExpr(
            "*",
            f"{conformance_error(record)} AS misfit",
            f"{record_struct(record)} AS record",
        )
        .drop("converted")
    )


def convert_fields(record: Record) -> str:
    """Build SQL for ``converted``, read by ``conforms_to_record``, ``conformance_error`` and ``record_struct``."""
    # Use positional names, since field names may differ only in case.
    return pushdown_barrier(
        struct(
            {f"f{i}": _convert_field(field) for i, field in enumerate(record.fields)}
        )
    )


def conforms_to_record(record: Record, converted: str = "converted") -> str:
    has_error = any_of(
        _is_nonconforming(field, value)
        for field, value in _field_values(record, converted)
    )
    return f"(root_type <=> 'object' AND NOT {has_error})"


def conformance_error(record: Record) -> str:
    non_object_case = (
        "NOT root_type <=> 'object'",
        struct({"field": "''", "reason": "'line is not an object'"}),
    )
    first_error = case_when(
        [
            non_object_case,
            *(
                (_is_nonconforming(field, value), _conform_error(field))
                for field, value in _field_values(record)
            ),
        ]
    )
    return f"IF({conforms_to_record(record)}, NULL, {without_codegen(first_error)})"


def record_struct(record: Record) -> str:
    return struct({field.name: value for field, value in _field_values(record)})


def _field_values(
    record: Record, converted: str = "converted"
) -> list[tuple[Field, str]]:
    return [(field, f"{converted}.f{i}") for i, field in enumerate(record.fields)]


def _convert_field(field: Field) -> str:
    """Build SQL that casts the field's token, yielding NULL or infinity if it cannot be converted."""
    token = token_column(field.name)
    sql_type = field.data_type.simpleString()
    if isinstance(field.data_type, StringType):
        is_int_or_bool = f"{has_type(token, 'integer')} OR {has_type(token, 'boolean')}"
        converted = case_when(
            [(has_type(token, "string"), unquote_token(token)), (is_int_or_bool, token)]
        )
    elif isinstance(field.data_type, BooleanType):
        converted = case_when([(has_type(token, "boolean"), f"{token} = 'true'")])
    elif isinstance(field.data_type, IntegralType):
        truncated = let(_as_number(token), decimals.integer_part)
        converted = f"IF({has_type(token, 'integer')}, try_cast({token} AS {sql_type}), try_cast({truncated} AS {sql_type}))"
    else:
        converted = f"CAST(double({_as_number(token)}) AS {sql_type})"
    return (
        f"IF({token} IS NULL, {field.default}, {converted})"
        if field.default
        else converted
    )


def _as_number(token: str) -> str:
    return case_when(
        [
            (has_type(token, "number"), token),
            (f"{token} = 'true'", "'1'"),
            (f"{token} = 'false'", "'0'"),
            (is_quoted_number(token), unquote_token(token)),
        ]
    )


def _is_nonconforming(field: Field, value: str) -> str:
    condition = f"{value} IS NULL"
    if field.nullable:
        condition += f" AND coalesce(NOT {has_type(token_column(field.name), 'null')}, {not field.default})"
    if isinstance(field.data_type, FractionalType):
        condition += f" OR abs({value}) <=> double('Infinity')"
    return f"({condition})"


def _conform_error(field: Field) -> str:
    type_mismatch = f"'value does not fit type {field.data_type.simpleString()}'"
    reason = f"IF({token_column(field.name)} IS NULL, 'key is absent and has no default', {type_mismatch})"
    return struct({"field": quote(field.name), "reason": reason})
