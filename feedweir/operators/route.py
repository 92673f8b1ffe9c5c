"""Assign exactly one status to every line in a single narrow stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.functions.sql import case_when, pushdown_barrier, quote
from feedweir.operators.conform import (
    convert_fields,
    conforms_to_record,
    conformance_error,
    record_struct,
)
from feedweir.operators.parse import parse_lines
from feedweir.operators.validate import violations_sql, is_valid_sql
from feedweir.schemas import Feed

PARSE_ERROR = "parse_error"
INVALID = "invalid"
CONFORM_ERROR = "conform_error"
OK = "ok"


def route(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse, validate and conform ``raw``, adding ``status``, ``violations``, ``misfit`` and ``record``."""
    return route_parsed(parse_lines(lines, feed.keys), feed)


def route_parsed(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Like ``route``, but for lines already parsed with the feed's ``keys``."""
    status = case_when(
        [
            ("root_type IS NULL", quote(PARSE_ERROR)),
            ("NOT valid", quote(INVALID)),
            (f"NOT {conforms_to_record(feed.record)}", quote(CONFORM_ERROR)),
        ],
        quote(OK),
    )
    # Combine the ``validate`` and ``conform`` projections so each row is copied twice instead of four times.
    validated_df = parsed_df.selectExpr(
        "*",
        f"{is_valid_sql(feed.input_schema)} AS valid",
        f"{convert_fields(feed.record)} AS converted",
    )
    return validated_df.selectExpr(
        "* EXCEPT (converted)",
        f"{pushdown_barrier(status)} AS status",
        f"{violations_sql(feed.input_schema)} AS violations",
        f"IF(valid, {conformance_error(feed.record)}, NULL) AS misfit",
        f"{record_struct(feed.record)} AS record",
    )


def filter_by_status(routed_df: DataFrame, status: str) -> DataFrame:
    return routed_df.where(f"status = {quote(status)}")


def accepted(routed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and the record fields for lines with status ``ok``."""
    return filter_by_status(routed_df, OK).select(*passthrough_columns, "record.*")


def rejected(routed_df: DataFrame) -> DataFrame:
    return routed_df.where(f"status != {quote(OK)}")


def select_outcomes(routed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, the status and the record, plus the raw text and errors of rejected lines."""
    rejected_text = f"IF(status = {quote(OK)}, NULL, raw) AS raw"
    return routed_df.selectExpr(
        *passthrough_columns, "status", "record", rejected_text, "violations", "misfit"
    )
