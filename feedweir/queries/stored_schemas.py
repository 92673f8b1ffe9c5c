"""Queries that evaluate user-submitted schemas against their target feeds and draft new schemas."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedweir.functions.sql import string_array
from feedweir.operators import trials
from feedweir.operators.route import INVALID
from feedweir.plans.drafts import write_draft
from feedweir.queries import inputs
from feedweir.schemas import InputSchema, Record, SchemaError
from feedweir.schemas.input_schema import ACCEPT_ALL_SCHEMA
from feedweir.sources.tables import read_table
from feedweir.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)

Schema = TypeVar("Schema", InputSchema, Record)

_FEEDS = {"daily": inputs.daily_lines, "station": inputs.station_lines}

_MIN_PASSING = {"daily": Fraction(95, 100), "station": Fraction(70, 100)}
_DRAFTED_RULES_SCHEMA = (
    "feed STRING, json_path STRING, json_types STRING, required BOOLEAN, minimum DOUBLE, maximum DOUBLE,"
    " slack INT, passing_lines BIGINT"
)


def validate_stored_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored input schema is usable, with valid and invalid line counts for its feed."""
    return _evaluate_stored_schemas(
        spark,
        data_dir,
        "input",
        InputSchema.parse,
        trials.count_valid,
        ["valid_lines", "invalid_lines"],
    )


def conform_stored_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored output schema is usable and how many objects conform, fail or need a default."""
    count_columns = ["fitting_lines", "unfit_lines", "defaulted_lines"]
    return _evaluate_stored_schemas(
        spark, data_dir, "output", Record.parse, trials.count_fitting, count_columns
    )


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily lines that each usable stored schema would newly reject or accept."""
    schemas_df = _read_stored_schemas(spark, data_dir, "input").where("feed = 'daily'")
    candidates = _collect_usable_schemas(schemas_df, InputSchema.parse).get("daily", {})
    lines_df = inputs.daily_lines(spark, data_dir)
    current_schema = inputs.bundled_schema(spark, "daily")
    return trials.compare_schema_results(lines_df, current_schema, candidates).select(
        "schema_name", "line_id", "effect"
    )


def locate_broken_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and lines that violate each rule of the usable stored schemas, by schema path.

    Also writes each violation to a validation log with its instance path and schema path.
    """
    usable_schemas = _collect_usable_schemas(
        _read_stored_schemas(spark, data_dir, "input"), InputSchema.parse
    )
    schemas = {
        feed: usable_schemas.get(feed, {"": ACCEPT_ALL_SCHEMA}) for feed in _FEEDS
    }
    per_feed_dfs = [
        trials.violations_by_schema(read(spark, data_dir), schemas[feed])
        for feed, read in _FEEDS.items()
    ]
    violations_df = materialize(
        reduce(DataFrame.union, per_feed_dfs).select(
            "schema_name", "line_id", "raw", "violations"
        )
    )
    inputs.new_output(spark).reject_logs.write_validation(
        violations_df.withColumn("status", lit(INVALID))
    )
    return trials.count_by_rule(violations_df)


def draft_input_schema(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Draft a schema per feed and return its rules, targeting pass rates of 95% (daily) and 70% (station)."""
    output_dir = output_path or create_scratch_dir(spark, "drafts")
    rows = []
    for feed, read in _FEEDS.items():
        rules, _, *draft_stats = write_draft(
            read(spark, data_dir), _MIN_PASSING[feed], f"{output_dir}/{feed}"
        )
        rows += [
            (feed, path, ",".join(types), *constraints, *draft_stats)
            for path, types, *constraints in rules
        ]
    return spark.createDataFrame(rows, _DRAFTED_RULES_SCHEMA)


def _read_stored_schemas(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_files").where(col("kind") == kind)


def _collect_usable_schemas(
    stored: DataFrame, parse: Callable[[str], Schema]
) -> dict[str, dict[str, Schema]]:
    """Return usable schemas by feed and name. Safe to collect: schemas are config and do not grow with the feeds."""
    usable_schemas: dict[str, dict[str, Schema]] = {}
    for row in stored.collect():
        try:
            schema = parse(row.body)
        except SchemaError as exc:
            log.warning("refused schema %s: %s", row.schema_name, exc)
        else:
            usable_schemas.setdefault(row.feed, {})[row.schema_name] = schema
    return usable_schemas


def _evaluate_stored_schemas(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    parse: Callable[[str], Schema],
    count: Callable[[DataFrame, Mapping[str, Schema]], DataFrame],
    count_columns: list[str],
) -> DataFrame:
    """Return line counts per schema: NULL for an unusable schema, 0 for a usable one whose feed does not exist."""
    schemas_df = _read_stored_schemas(spark, data_dir, kind)
    usable_schemas = _collect_usable_schemas(schemas_df, parse)
    usable_names_expr = string_array(
        name for schemas in usable_schemas.values() for name in schemas
    )
    default_counts_df = schemas_df.selectExpr(
        "schema_name",
        f"array_contains({usable_names_expr}, schema_name) AS usable",
        *(f"IF(usable, 0L, NULL) AS {name}" for name in count_columns),
    )
    per_feed_dfs = [
        count(read(spark, data_dir), usable_schemas[feed]).withColumn(
            "usable", lit(True)
        )
        for feed, read in _FEEDS.items()
        if feed in usable_schemas
    ]
    sum_exprs = (F.sum(name).alias(name) for name in count_columns)
    return (
        reduce(DataFrame.unionByName, per_feed_dfs, default_counts_df)
        .groupBy("schema_name", "usable")
        .agg(*sum_exprs)
    )
