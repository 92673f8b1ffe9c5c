"""Data-quality counters for routed lines."""

from __future__ import annotations

import json
from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedweir.functions.sql import quote
from feedweir.operators.route import CONFORM_ERROR, INVALID, OK, PARSE_ERROR
from feedweir.operators.validate import CATEGORIES, OTHER_CATEGORY

STATUS_COUNTERS = {
    "failed_parsing": PARSE_ERROR,
    "invalid": INVALID,
    "failed_conform": CONFORM_ERROR,
    "accepted": OK,
}


class Counters(NamedTuple):
    """Data-quality counts. The four error categories count violations (possibly several per line); the rest count lines."""

    total_processed: int = 0
    failed_parsing: int = 0
    type_error: int = 0
    field_missing: int = 0
    value_error: int = 0
    other_validation: int = 0
    accepted: int = 0
    invalid: int = 0
    failed_conform: int = 0

    def to_json(self) -> str:
        return json.dumps(self._asdict())


def status_counts() -> list[Column]:
    """Return aggregate expressions that count the lines with each status."""
    return [
        expr(f"count_if(status = {quote(status)})").alias(name)
        for name, status in STATUS_COUNTERS.items()
    ]


def exceeds_reject_rate(max_rate: Fraction) -> Column:
    """Check whether the fraction of ``line_count`` not ``accepted`` exceeds ``max_rate``, without rounding."""
    return expr(
        f"(line_count - accepted) * {max_rate.denominator} > line_count * {max_rate.numerator}"
    )


def quality_counters(routed: DataFrame) -> DataFrame:
    """Return one row with the ``Counters`` fields. Unlike accumulators, the counts stay exact when tasks are retried."""
    keywords = "violations.keyword"

    def count_violations(names: Iterable[str]) -> str:
        return " + ".join(
            f"size({keywords}) - size(array_remove({keywords}, {quote(name)}))"
            for name in names
        )

    per_line = {
        category: count_violations(names) for category, names in CATEGORIES.items()
    }
    per_line[OTHER_CATEGORY] = f"size({keywords}) - ({' + '.join(per_line.values())})"
    category_totals = [
        expr(f"coalesce(sum({count}) FILTER (WHERE {keywords} IS NOT NULL), 0)").alias(
            category.lower()
        )
        for category, count in per_line.items()
    ]
    return routed.agg(
        F.count("*").alias("total_processed"), *status_counts(), *category_totals
    ).select(*Counters._fields)


def count_lines(routed: DataFrame) -> Counters:
    return Counters(*quality_counters(routed).first())
