"""Infer an input schema from a feed's data.

At each frequent path, a draft schema rejects rare types, rarely missing keys and numeric outliers at either extreme.
*Rare* means a frequency of at most ``slack`` thousandths. Higher slack is stricter, so every value, and therefore
every line, has a minimum slack at which it fails. A single histogram of these thresholds gives the number of passing
lines for every slack.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_distinct, count_if, expr

from feedweir.functions import json_tokens
from feedweir.operators.ordered import OrderedGroups
from feedweir.operators.profile import explode_values
from feedweir.operators.skew import bounded_groupings, join_lookup
from feedweir.workspace import StagingTables

MAX_SLACK = 50
_UNREACHABLE_SLACK = MAX_SLACK + 1

_DETAIL_COLUMNS = {
    "number": f"IF({json_tokens.has_type('value.token', 'number')}, double(value.token), NULL)",
    "keys": f"map_keys({json_tokens.members('value.token')})",
}
_LIMITS_SCHEMA = "json_path STRING, types MAP<STRING, INT>, absences MAP<STRING, INT>, lows ARRAY<DOUBLE>, highs ARRAY<DOUBLE>"


class PathRules(NamedTuple):
    json_path: str
    json_types: list[str]
    required: bool
    minimum: float | None
    maximum: float | None


class SchemaDraft(NamedTuple):
    rules: list[PathRules]
    schema_text: str
    slack: int
    passing_lines: int


def draft_schema(
    lines: DataFrame, min_pass_rate: Fraction, min_presence: Fraction = Fraction(1, 100)
) -> SchemaDraft:
    """Infer the strictest schema that accepts at least ``min_pass_rate`` of the well-formed lines.

    Each line needs a unique ``line_id``. Only paths present in at least ``min_presence`` of the lines get rules. These
    are collected to the driver; the threshold limits their number to a multiple of the average values per line.
    """
    with StagingTables() as staging:
        values = staging.store(explode_values(lines, ["line_id"], _DETAIL_COLUMNS))
        n_lines = values.where("json_path = ''").count()
        path_stats = _collect_frequent_paths(
            values, n_lines, math.ceil(n_lines * min_presence)
        )
        _find_bounds(values, path_stats, staging)
        with bounded_groupings(lines.sparkSession, n_lines):
            fail_counts = _count_lines_by_failing_slack(values, path_stats)
    pass_counts = [
        sum(n for threshold, n in fail_counts.items() if threshold > slack)
        for slack in range(_UNREACHABLE_SLACK)
    ]
    slack = max(
        slack for slack, n in enumerate(pass_counts) if n >= n_lines * min_pass_rate
    )
    rules = [path_stats[path].rules(path, slack) for path in sorted(path_stats)]
    return SchemaDraft(
        rules, _to_json_schema(rules, path_stats), slack, pass_counts[slack]
    )


@dataclass
class _PathStats:
    """Statistics for one JSON path. ``lows`` and ``highs`` hold its numeric bounds, indexed by slack."""

    n_by_type: dict[str, int]
    n_star_keys: int
    absence_rare_from: int = _UNREACHABLE_SLACK
    lows: list[float] = field(default_factory=lambda: [math.inf] * _UNREACHABLE_SLACK)
    highs: list[float] = field(default_factory=lambda: [-math.inf] * _UNREACHABLE_SLACK)

    @property
    def type_rare_from(self) -> dict[str, int]:
        return {
            json_type: _min_slack_to_exclude(n, sum(self.n_by_type.values()))
            for json_type, n in self.n_by_type.items()
        }

    def rules(self, path: str, slack: int) -> PathRules:
        types = sorted(
            json_type
            for json_type, threshold in self.type_rare_from.items()
            if slack < threshold
        )
        bounds = (
            (self.lows[slack], self.highs[slack])
            if {"integer", "number"} & set(types)
            else (None, None)
        )
        return PathRules(path, types, slack >= self.absence_rare_from, *bounds)


def _min_slack_to_exclude(count: int, total: int) -> int:
    return (
        min(-(-1000 * count // total), _UNREACHABLE_SLACK)
        if total
        else _UNREACHABLE_SLACK
    )


def _split_parent_and_key(path: str) -> tuple[str, str]:
    parent, _, segment = path.rpartition("/")
    return parent, segment.replace("~1", "/").replace("~0", "~")


def _collect_frequent_paths(
    values: DataFrame, n_lines: int, min_lines: int
) -> dict[str, _PathStats]:
    type_counts = [
        count_if(col("json_type") == json_type) for json_type in json_tokens.TYPES
    ]
    path_counts = values.groupBy("json_path").agg(
        F.count("*").alias("n_values"),
        count_if(array_contains("keys", "*")),
        *type_counts,
    )
    candidates = path_counts.where(col("n_values") >= min_lines).collect()
    frequent_paths = _filter_paths_by_line_count(
        values, {row.json_path: row.n_values for row in candidates}, n_lines, min_lines
    )
    frequent_rows = [row for row in candidates if row.json_path in frequent_paths]
    path_stats = {
        path: _PathStats(dict(zip(json_tokens.TYPES, counts)), n_star_keys)
        for path, _, n_star_keys, *counts in frequent_rows
    }
    for path in path_stats.keys() - {""}:
        parent, key = _split_parent_and_key(path)
        # Array items have the same path as a literal * key, but only a key can be missing.
        n_present = (
            path_stats[parent].n_star_keys
            if key == "*"
            else sum(path_stats[path].n_by_type.values())
        )
        n_objects = path_stats[parent].n_by_type["object"]
        path_stats[path].absence_rare_from = _min_slack_to_exclude(
            n_objects - n_present, n_objects
        )
    return path_stats


def _filter_paths_by_line_count(
    values: DataFrame, value_counts: dict[str, int], n_lines: int, min_lines: int
) -> set[str]:
    """Return the paths in ``value_counts`` that occur with at least ``min_lines`` distinct line ids.

    If a path cannot repeat within a line, its distinct id count is at least its value count minus the number of
    duplicate or null ids. This lower bound resolves most paths, so only the rest need a distinct count.
    """
    spark = values.sparkSession
    n_ids = count_distinct("line_id")
    with bounded_groupings(spark, n_lines):
        n_duplicate_or_null = (
            n_lines - values.where("json_path = ''").agg(n_ids).first()[0]
        )
    frequent_paths = {
        path
        for path, n in value_counts.items()
        if not _may_repeat(path) and n - n_duplicate_or_null >= min_lines
    }
    if unresolved := sorted(value_counts.keys() - frequent_paths):
        with bounded_groupings(spark, sum(value_counts[path] for path in unresolved)):
            line_counts = (
                values.where(col("json_path").isin(unresolved))
                .groupBy("json_path")
                .agg(n_ids)
                .collect()
            )
        frequent_paths.update(path for path, n in line_counts if n >= min_lines)
    return frequent_paths


def _may_repeat(path: str) -> bool:
    """Return whether a path can occur more than once in a line.

    Array items share a path, as do keys that differ only in lone surrogates, which are read as question marks.
    """
    return "/*" in path or "?" in path


def _find_bounds(
    values: DataFrame, path_stats: dict[str, _PathStats], staging: StagingTables
) -> None:
    """Set each path's bounds, per slack, to the minimum and maximum left after trimming outliers.

    A number is an outlier if the values at or below it, or those at or above it, are rare.
    """
    numeric_counts = [
        (path, stats.n_by_type["integer"] + stats.n_by_type["number"])
        for path, stats in path_stats.items()
    ]
    totals = values.sparkSession.createDataFrame(
        numeric_counts, "json_path STRING, total BIGINT"
    )
    histogram = staging.store(
        values.where("number IS NOT NULL").groupBy("json_path", "number").count()
    )
    ranked = (
        OrderedGroups.of(histogram, ["json_path"], ["number"])
        .with_sum_before("below", col("count"))
        .rows
    )
    thresholds = [
        f"least((1000 * ({n}) + total - 1) DIV total, {_UNREACHABLE_SLACK})"
        for n in ("below + count", "total - below")
    ]
    groups = join_lookup(staging.store(ranked), totals, ["json_path"]).groupBy(
        "json_path", *map(expr, thresholds)
    )
    for path, low_threshold, high_threshold, minimum, maximum in groups.agg(
        F.min("number"), F.max("number")
    ).collect():
        stats = path_stats[path]
        stats.lows[:low_threshold] = [
            min(bound, minimum) for bound in stats.lows[:low_threshold]
        ]
        stats.highs[:high_threshold] = [
            max(bound, maximum) for bound in stats.highs[:high_threshold]
        ]


def _count_lines_by_failing_slack(
    values: DataFrame, path_stats: dict[str, _PathStats]
) -> dict[int, int]:
    absence_thresholds = {path: {} for path in path_stats}
    for path in path_stats.keys() - {""}:
        parent, key = _split_parent_and_key(path)
        absence_thresholds[parent][json_tokens.stored_key(key)] = path_stats[
            path
        ].absence_rare_from
    limits = []
    for path, stats in path_stats.items():
        type_thresholds = stats.type_rare_from
        type_thresholds["integer"] = max(
            type_thresholds["integer"], type_thresholds["number"]
        )
        limits.append(
            (path, type_thresholds, absence_thresholds[path], stats.lows, stats.highs)
        )

    min_failing_slack = """least(
        types[json_type],
        array_min(map_values(map_filter(absences, (key, slack) -> NOT array_contains(keys, key)))),
        IF(number < element_at(lows, -1), size(filter(lows, low -> low <= number)), NULL),
        IF(number > element_at(highs, -1), size(filter(highs, high -> high >= number)), NULL)
    )"""
    with_limits = join_lookup(
        values,
        values.sparkSession.createDataFrame(limits, _LIMITS_SCHEMA),
        ["json_path"],
    )
    line_thresholds = with_limits.groupBy("line_id").agg(
        F.min(expr(min_failing_slack)).alias("slack")
    )
    return dict(line_thresholds.groupBy("slack").count().collect())


def _to_json_schema(rules: list[PathRules], path_stats: dict[str, _PathStats]) -> str:
    """Serialize rules as JSON Schema draft 4. The rules must be sorted by path."""
    nodes = {"": {"$schema": "http://json-schema.org/draft-04/schema#"}}
    for path, types, required, *bounds in rules:
        node = nodes.setdefault(path, {})
        node["type"] = types
        for keyword, bound in zip(("minimum", "maximum"), bounds):
            if bound is not None and math.isfinite(bound):
                node[keyword] = bound
        if path:
            parent, key = _split_parent_and_key(path)
            if key == "*":
                nodes[parent]["items"] = node
            if key != "*" or path_stats[parent].n_star_keys:
                nodes[parent].setdefault("properties", {})[key] = node
            if required:
                nodes[parent].setdefault("required", []).append(key)
    return json.dumps(nodes[""], indent=2, ensure_ascii=False)
