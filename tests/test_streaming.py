"""Check that streaming jobs retry batches without data loss or duplicates and count late-arriving lines."""

from datetime import timedelta

import pytest

from feedweir.plans.output import Output
from feedweir.queries.inputs import STATION_DAY
from feedweir.session import temporary_settings
from feedweir.sinks.reject_logs import RejectLogs
from feedweir.sinks.summary_table import SummaryTable
from feedweir.sources.lines import LINE_SCHEMA, stream_lines, stream_text_lines
from feedweir.streaming import loads, monitors
from tests.helpers import (
    NOON,
    STATION_ID,
    assert_same_rows,
    list_data_files,
    create_df,
    make_reading_line,
    collect_rows,
    stop_after,
    write_file,
)


class LandingDirectory:
    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = str(folder)
        self._delivered = 0

    def deliver(self, *timed_lines):
        """Append one Parquet file from ``(hours, raw)`` pairs, where ``hours`` is the arrival offset from noon."""
        numbered_lines = enumerate(timed_lines, self._delivered)
        rows = [
            (line_id, "a.jsonl", hours_after_noon(hours), raw)
            for line_id, (hours, raw) in numbered_lines
        ]
        create_df(self._spark, rows, LINE_SCHEMA).coalesce(1).write.parquet(
            self._folder, mode="append"
        )
        self._delivered += len(rows)

    def stream(self):
        return stream_lines(self._spark, self._folder)


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return Output(f"{tmp_path}/out")


def test_retried_batch_overwrites_first_attempt(
    spark, feed, inbox, output, monkeypatch
):
    inbox.deliver((0, make_reading_line()), (0, make_reading_line()), (0, "["))
    with stop_after(monkeypatch, RejectLogs, "write"):
        loads.start_ingest(inbox.stream(), feed, output, ["line_id"]).finish()
    inbox.deliver((-999, make_reading_line(year=2000)))
    dataset = loads.start_ingest(inbox.stream(), feed, output, ["line_id"]).finish()

    assert_same_rows(
        dataset.read(spark).select("line_id", "year"), [(0, 1971), (1, 1971), (3, 2000)]
    )
    assert collect_rows(output.reject_logs.read_parsing(spark)) == [("[",)]
    counters = output.history.totals(spark)
    assert (counters.total_processed, counters.accepted) == (4, 3)


def test_deduplicates_readings_across_restart_but_keeps_all_rejects(
    spark, feed, inbox, output
):
    inbox.deliver((0, make_reading_line(value=0)), (0, "["), (0, "["))
    loads.start_distinct_ingest(inbox.stream(), feed, output).finish()
    inbox.deliver(
        (9999, make_reading_line(value=-0.0, note="again")),
        (1, make_reading_line(value=1)),
        (1, "["),
    )
    job = loads.start_distinct_ingest(inbox.stream(), feed, output)

    assert_same_rows(job.finish().read(spark).select("value"), [(0.0,), (1.0,)])
    assert output.reject_logs.read_parsing(spark).count() == 3
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    batches_df = output.history.read(spark).select(
        "total_processed", "accepted", "written"
    )
    assert_same_rows(batches_df, [(3, 1, 1), (3, 2, 1)])


def test_reading_in_retried_batch_is_not_dropped_as_duplicate(
    spark, feed, inbox, output, monkeypatch
):
    inbox.deliver((0, make_reading_line()), (1, make_reading_line()))
    with stop_after(monkeypatch, RejectLogs, "write"):
        loads.start_distinct_ingest(inbox.stream(), feed, output).finish()
    inbox.deliver((2, make_reading_line()))
    dataset = loads.start_distinct_ingest(inbox.stream(), feed, output).finish()
    assert collect_rows(dataset.read(spark).select("value")) == [(4.5,)]
    assert_same_rows(
        output.history.read(spark).select("run_name", "written"),
        [("batch_0", 1), ("batch_1", 0)],
    )


def test_upsert_counts_retried_batch_once_and_ignores_stale_values(
    spark, feed, inbox, output, monkeypatch
):
    inbox.deliver((5, make_reading_line(value=1)), (5, make_reading_line(value=2)))
    with stop_after(monkeypatch, SummaryTable, "add"):
        loads.start_upsert(inbox.stream(), feed, output, STATION_DAY).finish()
    inbox.deliver((4, make_reading_line(value=3)))
    table = loads.start_upsert(inbox.stream(), feed, output, STATION_DAY).finish()
    assert collect_rows(table.read(spark)) == [
        (STATION_ID, 1971, 3, 9, 2.0, hours_after_noon(5), 1, 3)
    ]


def test_files_are_not_rewritten_until_partition_needs_compaction(
    spark, feed, inbox, output
):
    inbox.deliver(
        *((0, make_reading_line(day=day)) for day in range(10)),
        (0, make_reading_line(year=2000)),
    )
    table = loads.start_upsert(inbox.stream(), feed, output, STATION_DAY).finish()
    initial_files = list_data_files(table.path)
    inbox.deliver(
        (1, make_reading_line(day=0, value=1)),
        (1, make_reading_line(year=2000, value=1)),
    )
    loads.start_upsert(inbox.stream(), feed, output, STATION_DAY).finish()
    assert set(initial_files) < set(list_data_files(table.path))

    rows_before = collect_rows(table.read(spark))
    low_growth_partition_files = list_data_files(f"{table.path}/year=1971")
    table.compact(spark, "by_hand")
    assert_same_rows(table.read(spark), rows_before)
    assert list_data_files(f"{table.path}/year=1971") == low_growth_partition_files
    assert collect_rows(
        table.parts.read(spark).where("year = 2000").select("value", "deliveries")
    ) == [(1.0, 2)]


def test_text_files_are_ingested_exactly_once_regardless_of_file_name(
    spark, feed, output, tmp_path, monkeypatch
):
    write_file(tmp_path / "in" / "[u] 12:30.jsonl", [make_reading_line(), "cut line"])
    write_file(
        tmp_path / "in" / "b.jsonl", [make_reading_line(), make_reading_line(month=13)]
    )
    with stop_after(monkeypatch, RejectLogs, "write"):
        loads.watch_inbox(spark, f"{tmp_path}/in", feed, output, "watched").finish()
    write_file(tmp_path / "in" / "c.jsonl", [make_reading_line(year=2000)])
    loads.watch_inbox(spark, f"{tmp_path}/in", feed, output, "watched").finish()

    expected = [("[u] 12:30.jsonl", 1971), ("b.jsonl", 1971), ("c.jsonl", 2000)]
    assert_same_rows(spark.table("watched").select("source_file", "year"), expected)
    logs = RejectLogs(output.reject_logs.path, with_file_names=True)
    assert collect_rows(logs.read_parsing(spark)) == [("[u] 12:30.jsonl", "cut line")]
    assert collect_rows(logs.read_validation(spark).select("source_file", "raw")) == [
        ("b.jsonl", make_reading_line(month=13))
    ]


def test_upsert_keeps_last_line_across_text_file_splits(spark, feed, output, tmp_path):
    write_file(
        tmp_path / "in" / "a.jsonl", [make_reading_line(value=-n) for n in range(200)]
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        table = loads.start_upsert(
            stream_text_lines(spark, f"{tmp_path}/in"), feed, output, STATION_DAY
        ).finish()
    assert collect_rows(table.read(spark).select("value", "deliveries")) == [
        (-199.0, 200)
    ]


def test_late_line_merges_sessions_exactly_one_day_away(spark, feed, inbox, output):
    inbox.deliver(
        (0, make_reading_line()),
        (48, make_reading_line()),
        (72.001, make_reading_line()),
        (24, "["),
    )
    table = monitors.start_session_monitor(inbox.stream(), feed, output, "id").finish()
    assert table.read(spark).count() == 3
    initial_files = list_data_files(table.path)
    inbox.deliver((24, make_reading_line()))
    monitors.start_session_monitor(inbox.stream(), feed, output, "id").finish()
    assert set(initial_files) < set(list_data_files(table.path))
    assert_same_rows(
        table.read(spark),
        [
            (STATION_ID, hours_after_noon(0), hours_after_noon(48), 3),
            (STATION_ID, hours_after_noon(72.001), hours_after_noon(72.001), 1),
        ],
    )


def test_hourly_windows_alert_above_ten_percent_rejects_in_any_session_time_zone(
    spark, feed, inbox, output
):
    inbox.deliver(
        *[(0.9, make_reading_line())] * 18,
        *[(0, "[")] * 2,
        *[(1, make_reading_line())] * 17,
        *[(1.9, "[")] * 3,
        (2, "["),
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        table = monitors.start_quality_monitor(inbox.stream(), feed, output).finish()
    windows_df = table.read(spark).select("window_start", "line_count", "alert")
    assert_same_rows(
        windows_df,
        [
            (hours_after_noon(0), 20, False),
            (hours_after_noon(1), 20, True),
            (hours_after_noon(2), 1, False),
        ],
    )
