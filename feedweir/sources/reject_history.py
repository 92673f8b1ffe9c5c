"""Parse and summarize reject logs collected from previous runs, with one ``entry`` per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from feedweir.functions import json_tokens
from feedweir.functions.sql import pushdown_barrier, quote
from feedweir.functions.text import split_before_last

# A validation entry has the form "<line> -> <JSON report>", where the report's first key is "level".
_REPORT_SEPARATOR = " -> "
_REPORT_MARKER = _REPORT_SEPARATOR + '{"level"'


def read_entries(history_df: DataFrame) -> DataFrame:
    """Parse validation entries, adding ``raw``, ``pointer`` and ``keyword`` columns.

    All three are NULL for other channels and for truncated or malformed entries. The raw line
    may itself contain the report marker, so entries are split at its last occurrence.
    """
    json_tokens.allow_duplicate_keys(history_df.sparkSession)
    line, suffix = split_before_last("entry", _REPORT_MARKER)
    report = f"substr(_tail, {len(_REPORT_SEPARATOR) + 1})"
    has_report = f"channel = 'validation' AND contains(entry, {quote(_REPORT_MARKER)})"
    is_complete = f"{has_report} AND {json_tokens.is_single_json_value(report)}"
    has_required_fields = "schema_of_variant(_pointer) = 'STRING' AND schema_of_variant(_keyword) = 'STRING'"
    fields = "named_struct('raw', _line, 'pointer', string(_pointer), 'keyword', string(_keyword))"
    return (
        history_df.withColumns({"_line": line, "_tail": suffix})
        .selectExpr(
            "*", f"IF({is_complete}, try_parse_json({report}), NULL) AS _report"
        )
        .selectExpr(
            "*",
            "try_variant_get(_report, '$.instance.pointer') AS _pointer",
            "try_variant_get(_report, '$.keyword') AS _keyword",
        )
        .selectExpr(
            "*",
            f"{pushdown_barrier(f'IF({has_required_fields}, {fields}, NULL)')} AS _read",
        )
        .select(*history_df.columns, "_read.*")
    )


def summarize_entries(history_df: DataFrame) -> DataFrame:
    """Count entries and distinct raw lines by run date, channel, JSON pointer and validation keyword."""
    group_columns = ["run_date", "channel", "pointer", "keyword"]
    return (
        read_entries(history_df)
        .groupBy(*group_columns)
        .agg(count("*").alias("entries"), count_distinct("raw").alias("distinct_lines"))
    )


def distinct_rejected_lines(df: DataFrame) -> DataFrame:
    """Deduplicate logged lines across violations and runs, keeping the earliest run date as ``first_rejected``."""
    return (
        read_entries(df)
        .where("raw IS NOT NULL")
        .groupBy("raw")
        .agg(F.min("run_date").alias("first_rejected"))
    )
