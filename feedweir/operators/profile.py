"""Profile the JSON paths and types that occur in a feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedweir.functions import json_tokens
from feedweir.functions.sql import let, pushdown_barrier, struct
from feedweir.operators.parse import ROOT_TOKEN

_LEVEL_TYPE = "ARRAY<STRUCT<path: STRING, token: STRING>>"


def profile_paths(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count values and lines and find the earliest ``landed_at`` per ``group_cols``, ``json_path`` and ``json_type``.

    Paths are JSON pointers of any depth, with ``*`` for every array index. Most lines in a feed
    differ only in their values, so lines are first grouped by JSON skeleton. Each distinct skeleton
    is then traversed within its row, so deeper nesting adds no jobs or shuffles.
    """
    passthrough_cols = [*group_cols, "outline_id", "lines", "first_seen"]
    skeletons = (
        lines.groupBy(*group_cols, expr(json_tokens.json_skeleton("raw")).alias("raw"))
        .agg(count("*").alias("lines"), F.min("landed_at").alias("first_seen"))
        .selectExpr("*", "unhex(sha2(raw, 256)) AS outline_id")
    )
    return (
        explode_values(skeletons, passthrough_cols)
        .groupBy(*passthrough_cols, "json_path", "json_type")
        .agg(F.sum("lines").alias("occurrences"))
        .groupBy(*group_cols, "json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("lines").alias("line_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def explode_values(
    lines: DataFrame,
    passthrough_cols: Sequence[str],
    extra_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode each well-formed line into one row per value at any depth, with its ``json_path`` and ``json_type``.

    ``extra_cols`` maps additional column names to SQL expressions over ``value.token``. Values are collected
    breadth-first within the line's row, one nesting level per step.
    """
    json_tokens.allow_duplicate_keys(lines.sparkSession)
    escaped_key = "replace(replace(coalesce(overlong[member.key], member.key), '~', '~0'), '/', '~1')"
    children = f"""coalesce(
        transform(
            map_entries({json_tokens.members("value.token")}),
            member -> struct(value.path || '/' || {escaped_key} AS path, member.value AS token)
        ),
        transform({json_tokens.items("value.token")}, item -> struct(value.path || '/*' AS path, item AS token)),
        array()
    )"""
    row = struct(
        {
            "json_path": "value.path",
            "json_type": json_tokens.type_of("value.token"),
            **(extra_cols or {}),
        }
    )
    root = f"CAST(array(struct('', root)) AS {_LEVEL_TYPE})"
    initial = struct({"level": root, "found": f"transform({root}, value -> {row})"})
    step = let(
        f"flatten(transform(walk.level, value -> {children}))",
        lambda level: struct(
            {
                "level": level,
                "found": f"concat(walk.found, transform({level}, value -> {row}))",
            }
        ),
    )
    traversal = f"aggregate(array_repeat(0, {json_tokens.nesting_depth('raw')}), {initial}, (walk, deeper) -> {step})"
    return (
        lines.selectExpr(
            "*",
            f"{pushdown_barrier(ROOT_TOKEN)} AS root",
            f"{pushdown_barrier(json_tokens.overlong_key_map('raw'))} AS overlong",
        )
        .where("root IS NOT NULL")
        .selectExpr(*passthrough_cols, f"inline({traversal}.found)")
    )
