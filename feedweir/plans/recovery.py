"""Jobs that recover readings from rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.operators.repair import repair_and_route
from feedweir.operators.route import route
from feedweir.plans.output import Output, load_overwriting_logs
from feedweir.schemas import Feed
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.history import resolve_run_name
from feedweir.sources.reject_history import distinct_rejected_lines


def replay_history(
    history_df: DataFrame, feed: Feed, output: Output, run_name: str | None = None
) -> Dataset:
    """Deduplicate the lines in historical validation logs and reprocess them against the current schemas."""
    routed_df = route(distinct_rejected_lines(history_df), feed)
    return _load_all(
        routed_df, feed, output, resolve_run_name("replay", run_name), "first_rejected"
    )


def load_repaired(
    lines_df: DataFrame, feed: Feed, output: Output, run_name: str | None = None
) -> Dataset:
    """Load rejected lines that pass validation after repair, each with its ``original_line``."""
    routed_df = repair_and_route(lines_df, feed).selectExpr("*", "raw AS original_line")
    return _load_all(
        routed_df,
        feed,
        output,
        resolve_run_name("repair", run_name),
        "line_id",
        "original_line",
    )


def _load_all(
    routed_df: DataFrame, feed: Feed, output: Output, run_name: str, *extra_cols: str
) -> Dataset:
    dataset = output.dataset(
        feed.record, *(routed_df.schema[name] for name in extra_cols)
    )
    load_overwriting_logs(routed_df, output, run_name, dataset.replace, *extra_cols)
    return dataset
