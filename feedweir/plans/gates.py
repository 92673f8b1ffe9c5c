"""Data quality gates that quarantine failing data and publish the rest."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from feedweir.operators.audit import with_failed_fields
from feedweir.operators.counters import count_lines, exceeds_reject_rate, status_counts
from feedweir.operators.route import accepted, select_outcomes, route
from feedweir.operators.skew import join_lookup
from feedweir.plans.output import Output, load_overwriting_logs
from feedweir.schemas import Feed
from feedweir.session import run_concurrently
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.workspace import materialize, staged


class GateResult(NamedTuple):
    published: Dataset
    quarantine: Dataset


def gate_files(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    max_reject_rate: Fraction = Fraction(1, 10),
    run_name: str | None = None,
) -> tuple[DataFrame, GateResult]:
    """Load each ``source_file`` within ``max_reject_rate`` and quarantine all lines of the other files.

    Returns per-file metrics (line counts by status, ``reject_rate`` and ``passed``) and the output datasets.
    The run's counters cover all files.
    """
    raw_df = lines_df.select("source_file", "raw")
    run_name = resolve_run_name("gate", run_name)
    result = GateResult(
        output.dataset(feed.record, lines_df.schema["source_file"]),
        output.quarantine(raw_df.schema),
    )

    with staged(select_outcomes(route(lines_df, feed), "source_file")) as routed_df:
        metrics_df = materialize(
            routed_df.groupBy("source_file")
            .agg(count("*").alias("line_count"), *status_counts())
            .selectExpr("*", "(line_count - accepted) / line_count AS reject_rate")
            .withColumn("passed", ~exceeds_reject_rate(max_reject_rate))
        )
        failed_files_df = metrics_df.where("NOT passed").select("source_file")
        passed_df = join_lookup(routed_df, failed_files_df, ["source_file"], "anti")
        counters, rows_written, *_ = run_concurrently(
            lines_df.sparkSession,
            lambda: count_lines(routed_df),
            accepted(passed_df).count,
            lambda: result.published.replace(
                accepted(passed_df, "source_file"), sized_like=accepted(routed_df)
            ),
            lambda: output.reject_logs.write(passed_df),
            lambda: result.quarantine.replace(
                join_lookup(raw_df, failed_files_df, ["source_file"], "semi")
            ),
        )
    output.history.record(lines_df.sparkSession, run_name, counters, rows_written)
    return metrics_df, result


def gate_unknown_keys(
    lines_df: DataFrame,
    feed: Feed,
    output: Output,
    lookup_df: DataFrame,
    key: str,
    run_name: str | None = None,
) -> GateResult:
    """Load accepted lines whose ``key`` exists in ``lookup_df``; quarantine unmatched ones with their lineage columns.

    Keys in ``lookup_df`` must be unique.
    """
    lineage = [field for field in lines_df.schema if field.name != "raw"]
    result = GateResult(
        output.dataset(feed.record),
        output.quarantine(output.dataset(feed.record, *lineage).schema),
    )

    def write_accepted(df: DataFrame) -> int:
        joined_df = join_lookup(
            df, lookup_df.select(key, lit(True).alias("_known")), [key], "left"
        )
        _publish_and_quarantine(
            joined_df, col("_known").isNull(), result, sized_like=df
        )
        return df.count() - result.quarantine.read(df.sparkSession).count()

    load_overwriting_logs(
        route(lines_df, feed),
        output,
        resolve_run_name("gate", run_name),
        write_accepted,
        *(field.name for field in lineage),
    )
    return result


def gate_stored_rows(
    df: DataFrame, feed: Feed, output: Output, extra_failures: Mapping[str, Column]
) -> GateResult:
    """Audit stored rows: quarantine those with ``failed_fields`` and write the others as a clean dataset."""
    audited_df = with_failed_fields(df, feed.input_schema, extra_failures)
    result = GateResult(
        output.dataset(feed.record), output.quarantine(audited_df.schema)
    )
    _publish_and_quarantine(
        audited_df, col("failed_fields") != "", result, sized_like=df
    )
    return result


def _publish_and_quarantine(
    df: DataFrame, is_quarantined: Column, targets: GateResult, sized_like: DataFrame
) -> None:
    run_concurrently(
        df.sparkSession,
        lambda: targets.published.replace(df.where(~is_quarantined), sized_like),
        lambda: targets.quarantine.replace(df.where(is_quarantined).hint("rebalance")),
    )
