"""Persistent history of the rows read, rejected and written by each load."""

from __future__ import annotations

import json
import logging
import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from feedweir import files
from feedweir.operators.counters import Counters

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (*Counters._fields, "written")
_ENTRY_SCHEMA = ", ".join(
    [
        "run_name STRING",
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
        "ended_at TIMESTAMP",
    ]
)


def resolve_run_name(prefix: str, run_name: str | None = None) -> str:
    """Return ``run_name`` if it is a safe file name, or generate one if omitted. Retries must reuse the same name."""
    if run_name is None:
        return f"{prefix}_{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_name):
        raise ValueError(
            f"a run's name consists of letters, digits and _.- but is {run_name!r}"
        )
    return run_name


@dataclass(frozen=True)
class LoadHistory:
    """A directory with one JSON file per run. The entry is written last, so it doubles as a completion marker."""

    path: str

    def record(
        self, spark: SparkSession, run_name: str, counters: Counters, rows_written: int
    ) -> None:
        """Write a run's history entry. ``rows_written`` is the number of rows it added to the dataset."""
        entry = {
            "run_name": run_name,
            **dict(zip(_COUNT_COLUMNS, [*counters, rows_written])),
        }
        entry_json = json.dumps({**entry, "ended_at": datetime.now(UTC).isoformat()})
        files.write_text_atomic(spark, f"{self.path}/{run_name}.json", entry_json)
        log.info("%s", entry_json)

    def run_names(self, spark: SparkSession) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in files.list_names(spark, self.path)
            if name.endswith(".json")
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self.path)
        return spark.read.json(self.path, _ENTRY_SCHEMA)

    def totals(self, spark: SparkSession) -> Counters:
        """Sum the counters across all runs, for example to get a stream's running totals."""
        return Counters(
            *self.read(spark)
            .agg(*(zeroifnull(F.sum(name)) for name in Counters._fields))
            .first()
        )
