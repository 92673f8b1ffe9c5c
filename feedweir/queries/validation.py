"""Parsing, routing and schema validation reports for the daily and station feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators import counters, parse, rule_reports
from feedweir.operators.conform import conform
from feedweir.operators.validate import find_violations
from feedweir.queries import inputs


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily line parses as JSON, its root type and, for objects, its key count."""
    return parse.parse_lines(inputs.daily_lines(spark, data_dir)).selectExpr(
        "line_id",
        "root_type IS NOT NULL AS parsed",
        "root_type",
        "array_size(root_keys) AS key_count",
    )


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each daily line: 'parse_error', 'invalid', 'conform_error' or 'ok'."""
    return inputs.routed_daily_lines(spark, data_dir).select("line_id", "status")


def conform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily objects that are rejected even without validation, with their first nonconforming field."""
    record = inputs.daily_feed(spark).record
    objects = parse.parse_lines(
        inputs.daily_lines(spark, data_dir), record.names
    ).where("root_type = 'object'")
    return (
        conform(objects, record)
        .where("misfit IS NOT NULL")
        .select("line_id", "misfit.*")
    )


def list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of the daily schema, with its JSON pointer, keyword, category and message."""
    violations = find_violations(
        inputs.daily_lines(spark, data_dir), inputs.bundled_schema(spark, "daily")
    )
    return violations.select(
        "line_id", "pointer", "keyword", "category", "message", "expected", "found"
    )


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality counters that loading the daily feed would report."""
    return counters.quality_counters(inputs.routed_daily_lines(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lines that are missing required keys, listing all missing keys per line."""
    lines = rule_reports.incomplete_lines(
        inputs.daily_lines(spark, data_dir), inputs.bundled_schema(spark, "daily")
    )
    return lines.selectExpr(
        "line_id",
        "array_join(missing, ',') AS missing_keys",
        "size(missing) AS missing_count",
    )


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station id in the daily feed, showing which pass only because the pattern is unanchored."""
    lines = inputs.daily_lines(spark, data_dir)
    schema = inputs.bundled_schema(spark, "daily")
    return rule_reports.pattern_matches(lines, schema, "id")


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers in the daily feed that violate a bound, or would if it were exclusive."""
    matches = rule_reports.numbers_at_bounds(
        inputs.daily_lines(spark, data_dir), inputs.bundled_schema(spark, "daily")
    )
    return matches.select("line_id", "pointer", "keyword", "exclusive_only")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type mismatches in the root values and fields of station reports."""
    return _station_violations(spark, data_dir, "station_types").selectExpr(
        "line_id", "pointer", "found AS found_type"
    )


def check_scalar_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown networks, invalid name lengths and ``multipleOf`` violations in station reports."""
    return _station_violations(spark, data_dir, "station_scalars").select(
        "line_id", "pointer", "keyword"
    )


def check_object_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station reports with undeclared keys or a key count outside the allowed range."""
    schema = inputs.bundled_schema(spark, "station_shape")
    return rule_reports.shape_violations(
        inputs.station_lines(spark, data_dir), schema
    ).selectExpr(
        "line_id",
        "keyword",
        "key_count",
        "IF(keyword = 'additionalProperties', array_join(undeclared, ','), NULL) AS extra_keys",
    )


def check_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations nested in the location and sensors fields of station reports, with their JSON pointers."""
    return _station_violations(spark, data_dir, "station_nested").select(
        "line_id", "pointer", "keyword", "category"
    )


def check_combinators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station reports that fail cross-field consistency rules. Non-object lines are excluded."""
    violations = _station_violations(spark, data_dir, "station_consistency")
    return violations.where("root_type = 'object'").select("line_id", "keyword")


def _station_violations(
    spark: SparkSession, data_dir: str, schema_name: str
) -> DataFrame:
    return find_violations(
        inputs.station_lines(spark, data_dir), inputs.bundled_schema(spark, schema_name)
    )
