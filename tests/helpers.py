"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    *("daily_lines", "daily_archive", "station_lines", "schema_files"),
    *("reject_log", "stations", "reading_reviews", "ledger_readings"),
)
LINES_SCHEMA = "line_id BIGINT, source_file STRING, landed_at TIMESTAMP_NTZ, raw STRING"
READINGS_SCHEMA = "id STRING, year INT, month INT, day INT, value FLOAT"
DAILY_TEMPS_SCHEMA = "id STRING, obs_date DATE, temp DOUBLE"
STATION_ID = "XAW00001008"
NOON = datetime(2025, 1, 10, 12)


def make_reading_line(**overrides) -> str:
    """Build a daily reading JSON line from valid defaults and optional field overrides."""
    return json.dumps(
        {
            "id": STATION_ID,
            "year": 1971,
            "month": 3,
            "day": 9,
            "value": 4.5,
            **overrides,
        }
    )


def make_line_with_literals(**literals: str) -> str:
    """Build a daily reading line with field overrides given as raw JSON literals."""
    fields = {
        "id": f'"{STATION_ID}"',
        "year": "1971",
        "month": "3",
        "day": "9",
        "value": "4.5",
        **literals,
    }
    return "{" + ", ".join(f'"{key}": {text}' for key, text in fields.items()) + "}"


def create_df(spark, rows, schema: str):
    """Create a DataFrame directly in the JVM via Arrow, so that no task needs a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_lines_df(spark, raw_lines, source_file="a.jsonl", first_id=0):
    """Create a DataFrame of raw lines with sequential IDs and timestamps one second apart."""
    numbered = enumerate(raw_lines, first_id)
    return create_df(
        spark,
        [(n, source_file, NOON + timedelta(seconds=n), raw) for n, raw in numbered],
        LINES_SCHEMA,
    )


def write_file(path: Path, raw_lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{raw}\n" for raw in raw_lines), encoding="utf-8")
    return str(path)


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def list_data_files(folder) -> list[Path]:
    """List files recursively, skipping files and directories whose names start with ``.`` or ``_``."""
    root = Path(str(folder).removeprefix("file:"))
    visible = (
        path
        for path in root.rglob("*")
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    )
    return sorted(path for path in visible if path.is_file())


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_after(monkeypatch, target, method_name: str):
    """Inject a crash right after the given method returns, and assert that the block fails with it."""
    original = getattr(target, method_name)

    def call_then_crash(*args):
        original(*args)
        raise SimulatedCrash("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target, method_name, call_then_crash)
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    rows_fetched: int


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with ``StageMetrics`` for each Spark stage in the block."""
    sc, metrics = spark.sparkContext._jsc.sc(), []
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        counts = (
            stage.numCompleteTasks(),
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleReadRecords(),
        )
        metrics.append(StageMetrics(*counts))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal as multisets, comparing floats within a tolerance and treating NaNs as equal."""

    def exact_key(row):
        return tuple(
            "float" if isinstance(value, float) else repr(value) for value in row
        )

    def float_key(row):
        return [
            (math.isnan(value), 0.0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]

    actual = collect_rows(actual) if hasattr(actual, "toArrow") else list(actual)
    expected = list(expected)
    found = Counter(map(exact_key, actual))
    wanted = Counter(map(exact_key, expected))
    assert (
        not found - wanted and not wanted - found
    ), f"extra {[*found - wanted][:5]}, absent {[*wanted - found][:5]}"
    sorted_rows = (
        sorted(rows, key=lambda row: (exact_key(row), float_key(row)))
        for rows in (actual, expected)
    )
    for got, want in zip(*sorted_rows):
        for (got_nan, a), (want_nan, b) in zip(float_key(got), float_key(want)):
            assert got_nan == want_nan and math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance
            ), (got, want)
