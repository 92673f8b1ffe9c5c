"""Queries for logging, analyzing and recovering rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.text import to_single_line
from feedweir.operators import reject_reports, rule_reports
from feedweir.operators.profile import profile_paths
from feedweir.operators.validate import VIOLATION_LABELS
from feedweir.plans.recovery import load_repaired, replay_history
from feedweir.queries import inputs
from feedweir.schemas import Feed
from feedweir.sinks.reject_logs import RejectLogs
from feedweir.sources.reject_history import summarize_entries
from feedweir.sources.tables import read_table
from feedweir.workspace import create_scratch_dir


def validation_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed's validation log: one row per line and violation, with its JSON report."""
    logs = _new_logs(spark)
    logs.write_validation(inputs.routed_daily_lines(spark, data_dir))
    return logs.read_validation(spark).select("raw", "pointer", "keyword", "report")


def validation_reject_log_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grouped validation log: one row per invalid line, with its violations in order."""
    logs = _new_logs(spark, grouped=True)
    logs.write_validation(inputs.routed_daily_lines(spark, data_dir))
    labels_expr = f"array_join({VIOLATION_LABELS}, ',')"
    return logs.read_validation(spark).selectExpr(
        "raw", "size(violations) AS message_count", f"{labels_expr} AS faults"
    )


def parse_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed's parsing log, which keeps malformed lines verbatim for senders to fix."""
    logs = _new_logs(spark)
    logs.write_parsing(inputs.routed_daily_lines(spark, data_dir))
    return logs.read_parsing(spark)


def framework_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed's framework log: valid lines that fail the output schema, with field and reason."""
    logs = _new_logs(spark)
    logs.write_framework(inputs.routed_daily_lines(spark, data_dir))
    return logs.read_framework(spark).select("raw", "field", "reason")


def flatten_error_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each historical reject log entry to a single line of text."""
    return read_table(spark, data_dir, "reject_log").select(
        "entry_id", to_single_line("entry").alias("flat_text")
    )


def reject_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical reject log entries by run, channel, JSON pointer and schema keyword."""
    return summarize_entries(read_table(spark, data_dir, "reject_log"))


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical rejects with a schema that allows years from 1850 and return the recovered readings."""
    feed = Feed.load(spark, inputs.DAILY_RECORD, inputs.daily_schema_since(spark, 1850))
    recovered = replay_history(
        read_table(spark, data_dir, "reject_log"), feed, inputs.new_output(spark)
    )
    return recovered.read(spark).select(*feed.record.names, "first_rejected")


def repair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair keys and numbers in invalid daily lines and return the readings that then pass validation."""
    repaired = load_repaired(
        inputs.daily_lines(spark, data_dir),
        inputs.daily_feed(spark),
        inputs.new_output(spark),
    )
    return repaired.read(spark).drop("original_line")


def station_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reject rate and most common violation."""
    return reject_reports.reject_rates(inputs.routed_daily_lines(spark, data_dir), "id")


def approx_frequent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids that account for at least 1% of invalid lines, with approximate counts."""
    return reject_reports.frequent_reject_values(
        inputs.routed_daily_lines(spark, data_dir), "id"
    )


def reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive rejected lines in each source file."""
    return reject_reports.reject_bursts(inputs.routed_daily_lines(spark, data_dir))


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rejected lines per reason for manual review."""
    return reject_reports.sample_by_reason(inputs.routed_daily_lines(spark, data_dir))


def misspelt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown keys in the daily feed that are likely misspellings of a required key missing from the line."""
    return rule_reports.likely_misspellings(
        inputs.daily_lines(spark, data_dir), inputs.bundled_schema(spark, "daily")
    )


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in both feeds to detect schema drift before it causes rejects."""
    daily_df = inputs.daily_lines(spark, data_dir).selectExpr(
        "'daily' AS feed", "landed_at", "raw"
    )
    station_df = inputs.station_lines(spark, data_dir).selectExpr(
        "'station' AS feed", "landed_at", "raw"
    )
    return profile_paths(daily_df.union(station_df), ["feed"])


def _new_logs(spark: SparkSession, grouped: bool = False) -> RejectLogs:
    return RejectLogs(f"{create_scratch_dir(spark, 'output')}/errors", grouped)
