"""Job that infers a draft input schema from a feed."""

from __future__ import annotations

import json
import logging
from fractions import Fraction

from pyspark.sql import DataFrame

from feedweir import files
from feedweir.operators.drafting import SchemaDraft, draft_schema
from feedweir.operators.trials import count_valid
from feedweir.schemas import InputSchema

log = logging.getLogger(__name__)


def write_draft(
    lines_df: DataFrame, min_pass_rate: Fraction, folder: str
) -> SchemaDraft:
    """Write an inferred ``schema.json``, validate all lines against it, and write the results to ``report.json``."""
    spark = lines_df.sparkSession
    draft = draft_schema(lines_df, min_pass_rate)
    files.write_text_atomic(spark, f"{folder}/schema.json", draft.schema_text)
    saved_schema = InputSchema.parse(files.read_text(spark, f"{folder}/schema.json"))
    _, valid, invalid = count_valid(lines_df, {"draft": saved_schema}).first()
    rate = valid / (valid + invalid) if valid + invalid else None
    report = json.dumps(
        {
            "slack": draft.slack,
            "valid_lines": valid,
            "invalid_lines": invalid,
            "passing_share": rate,
        }
    )
    files.write_text_atomic(spark, f"{folder}/report.json", report)
    log.info("%s: %s", folder, report)
    return draft
