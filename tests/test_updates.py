"""Tests that dataset updates rewrite only the affected data and recover from interruptions."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.types import DoubleType

from feedweir import cli, files
from feedweir.operators import skew
from feedweir.operators.route import route
from feedweir.operators.versions import count_resends_per_file
from feedweir.plans import updates
from feedweir.plans.compaction import compact_in_place
from feedweir.plans.gates import gate_files, gate_stored_rows, gate_unknown_keys
from feedweir.plans.incremental import load_new_files, loaded_files
from feedweir.plans.output import Output
from feedweir.plans.recovery import load_repaired, replay_history
from feedweir.queries import upkeep
from feedweir.queries.inputs import DAILY_RECORD, STATION_DAY
from feedweir.schemas import Feed, Record, bundled_path
from feedweir.schemas.record import Field
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.reject_logs import RejectLogs
from tests.helpers import (
    READINGS_SCHEMA,
    STATION_ID,
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    create_df,
    create_lines_df,
    get_executed_plan,
    make_reading_line,
    collect_rows,
    stages_run,
    stop_after,
    write_file,
)

EXISTING_ROWS = [
    (STATION_ID, 1971, 3, 9, 1.0),
    (STATION_ID, 1971, 3, 9, 2.0),
    (STATION_ID, 1971, 3, 10, 3.0),
    (STATION_ID, 1971, 3, 10, 3.0),
    ("b", 1980, 1, 1, 4.0),
]


@pytest.fixture
def output(tmp_path):
    return Output(f"{tmp_path}/out")


@pytest.fixture
def dataset(spark, feed, output):
    seeded_dataset = output.dataset(feed.record)
    seeded_dataset.replace(create_df(spark, EXISTING_ROWS, READINGS_SCHEMA))
    return seeded_dataset


def test_year_filter_prunes_partitions(spark, dataset):
    for path in list_data_files(f"{dataset.path}/year=1971"):
        path.write_text("made unreadable for this test")
    assert collect_rows(dataset.read(spark).where("year > 1975")) == EXISTING_ROWS[4:]


def test_merge_rewrites_only_affected_partitions_and_reports_outcomes_per_run(
    spark, feed, output, dataset
):
    unaffected_files = list_data_files(f"{dataset.path}/year=1980")
    lines_df = create_lines_df(
        spark,
        [
            make_reading_line(value=5),
            make_reading_line(value=6),
            make_reading_line(year=2000),
            make_reading_line(year=1980, month=13),
        ],
    )
    merge_result = updates.merge_lines(lines_df, feed, output, STATION_DAY)
    unchanged_rows = [(*row, "kept") for row in EXISTING_ROWS[2:]]
    updated_row = (STATION_ID, 1971, 3, 9, 6.0)
    inserted_row = (STATION_ID, 2000, 3, 9, 4.5)
    assert_same_rows(
        merge_result.read(spark),
        [*unchanged_rows, (*updated_row, "updated"), (*inserted_row, "inserted")],
    )
    assert list_data_files(f"{dataset.path}/year=1980") == unaffected_files

    merge_result = updates.merge_lines(
        create_lines_df(spark, [make_reading_line(year=2000)]),
        feed,
        output,
        STATION_DAY,
    )
    assert_same_rows(
        merge_result.read(spark),
        [*unchanged_rows, (*updated_row, "kept"), (*inserted_row, "updated")],
    )


def test_reading_merge_outcomes_does_not_rescan_replaced_partitions(
    spark, feed, output, dataset
):
    merge_result = updates.merge_lines(
        create_lines_df(spark, [make_reading_line(value=6), make_reading_line(day=11)]),
        feed,
        output,
        STATION_DAY,
    )
    (replaced_file,) = list_data_files(merge_result.replaced.path)
    replaced_file.write_text("made unreadable for this test")
    upserted_rows = [
        (STATION_ID, 1971, 3, 9, 6.0, "updated"),
        (STATION_ID, 1971, 3, 11, 4.5, "inserted"),
    ]
    assert_same_rows(
        merge_result.read(spark),
        [*upserted_rows, *((*row, "kept") for row in EXISTING_ROWS[2:])],
    )


def test_upserted_readings_are_read_back_without_a_shuffle_or_broadcast(
    spark, tmp_path
):
    rows_with_nulls = [
        (None, 1971, 3, 9, 1.0),
        (STATION_ID, 1971, None, 9, None),
        (STATION_ID, None, 3, 9, 1.0),
    ] * 2
    lines_df = create_lines_df(
        spark,
        [
            make_reading_line(value=5),
            make_reading_line(value=6),
            make_reading_line(day=11),
            None,
            "",
        ],
    )
    create_df(spark, EXISTING_ROWS + rows_with_nulls, READINGS_SCHEMA).coalesce(
        1
    ).write.parquet(f"{tmp_path}/daily_archive.parquet")
    lines_df.union(lines_df).coalesce(1).write.parquet(
        f"{tmp_path}/daily_lines.parquet"
    )
    result_df = upkeep.upsert_readings(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(result_df)
    upserted_rows = [
        (STATION_ID, 1971, 3, 9, 6.0, "updated"),
        (STATION_ID, 1971, 3, 11, 4.5, "inserted"),
    ]
    assert_same_rows(
        result_df,
        [
            *upserted_rows,
            *((*row, "kept") for row in EXISTING_ROWS[2:] + rows_with_nulls),
        ],
    )


def test_labelled_outcomes_survive_crash_later_merge_and_compaction(
    spark, feed, output, dataset, monkeypatch
):
    unchanged_rows = [(*row, "kept") for row in EXISTING_ROWS[2:]]
    updated_row = (STATION_ID, 1971, 3, 9, 6.0)
    inserted_row = (STATION_ID, 2000, 3, 9, 4.5)
    interrupt_merge(
        spark, feed, output, monkeypatch, run_name="first", label_files=True
    )
    first_merge = updates.merge_lines(
        create_lines_df(spark, [make_reading_line(value=6)]),
        feed,
        output,
        STATION_DAY,
        "first",
        True,
    )
    assert_same_rows(
        first_merge.read(spark), [*unchanged_rows, (*updated_row, "updated")]
    )

    second_merge = updates.merge_lines(
        create_lines_df(spark, [make_reading_line(year=2000)]),
        feed,
        output,
        STATION_DAY,
        label_files=True,
    )
    assert_same_rows(
        second_merge.read(spark),
        [*unchanged_rows, (*updated_row, "kept"), (*inserted_row, "inserted")],
    )
    compact_in_place(spark, dataset)
    assert_same_rows(
        second_merge.read(spark),
        [*unchanged_rows, (*updated_row, "kept"), (*inserted_row, "inserted")],
    )


def test_table_maintenance_does_not_rescan_for_each_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        skew, "_size_in_bytes", lambda lookup_df: skew.MAX_BROADCAST_BYTES + 1
    )
    archive_rows = [(STATION_ID, 1971, 3, n % 100, 1.0) for n in range(200)] + [
        (None, 1971, 3, 9, None),
        ("b", None, 1, 1, 2.0),
    ]
    initial_df = create_lines_df(spark, [make_reading_line(year=2000)] * 2 + [""])
    late_df = create_lines_df(
        spark,
        [make_reading_line(value=1), make_reading_line(year=2000, value=3), None],
        "late.jsonl",
        first_id=10**7,
    )
    create_df(spark, archive_rows, READINGS_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/daily_archive.parquet"
    )
    initial_df.union(late_df).union(late_df).coalesce(1).write.parquet(
        f"{tmp_path}/daily_lines.parquet"
    )
    with stages_run(spark) as stages:
        stats_df = upkeep.maintain_daily_table(spark, str(tmp_path))
    # Expected scans: two for the initial write, three for the merge, one for compaction, and four for statistics.
    assert sum(stage.rows_read >= 200 for stage in stages) == 10

    pre_merge_stats = [(None, 1, 1, 2.0), (1971, 201, 1, 1.0)]
    post_merge_stats = [(None, 1, 1, 2.0), (1971, 200, 1, 1.0), (2000, 1, 1, 3.0)]
    expected = {
        "stored": pre_merge_stats,
        "appended": [*pre_merge_stats, (2000, 2, 1, 4.5)],
        "merged": post_merge_stats,
        "compacted": post_merge_stats,
    }
    assert_same_rows(
        stats_df,
        [
            (stage, *row)
            for stage, yearly_stats in expected.items()
            for row in yearly_stats
        ],
    )


def test_merge_without_accepted_lines_is_a_noop(spark, feed, output, dataset):
    for label_files in (False, True):
        merge_result = updates.merge_lines(
            create_lines_df(spark, [""]),
            feed,
            output,
            STATION_DAY,
            label_files=label_files,
        )
        assert_same_rows(
            merge_result.read(spark), [(*row, "kept") for row in EXISTING_ROWS]
        )


def interrupt_merge(spark, feed, output, monkeypatch, **merge_options):
    """Crash a merge after it removes the existing year partition but before it moves the replacement into place."""

    def crash_on_partition_move(spark, source, target):
        if target.endswith("/partitions/year=1971"):
            raise SimulatedCrash
        original_move(spark, source, target)

    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", crash_on_partition_move)
        updates.merge_lines(
            create_lines_df(spark, [make_reading_line(value=6)]),
            feed,
            output,
            STATION_DAY,
            **merge_options,
        )
    assert not Path(output.path, "partitions", "year=1971").exists()


def test_merge_interrupted_during_partition_swap_loses_no_data(
    spark, feed, output, dataset, monkeypatch
):
    interrupt_merge(spark, feed, output, monkeypatch)
    updates.merge_lines(
        create_lines_df(spark, [make_reading_line(value=6)]), feed, output, STATION_DAY
    )
    assert_same_rows(
        dataset.read(spark), [*EXISTING_ROWS[2:], (STATION_ID, 1971, 3, 9, 6.0)]
    )


@pytest.mark.parametrize("reloads", [False, True])
def test_merge_retry_preserves_rows_and_rejects_from_intervening_job(
    spark, feed, output, dataset, monkeypatch, reloads
):
    interrupt_merge(spark, feed, output, monkeypatch)
    intervening_df = create_lines_df(spark, [make_reading_line(day=20), "from between"])
    if reloads:
        updates.reload_partitions(intervening_df, feed, output, [1971])
    else:
        updates.append_lines(intervening_df, feed, output)
    updates.merge_lines(
        create_lines_df(spark, [make_reading_line(value=6), "from the merge"]),
        feed,
        output,
        STATION_DAY,
    )
    unchanged_rows = EXISTING_ROWS[4:] if reloads else EXISTING_ROWS[2:]
    assert_same_rows(
        dataset.read(spark),
        [
            *unchanged_rows,
            (STATION_ID, 1971, 3, 9, 6.0),
            (STATION_ID, 1971, 3, 20, 4.5),
        ],
    )
    assert_same_rows(
        output.reject_logs.read_parsing(spark), [("from between",), ("from the merge",)]
    )


def test_merge_with_narrower_schema_preserves_existing_columns(
    spark, feed, output, dataset
):
    evolved_feed = Feed.load(spark, bundled_path("daily_flagged.avsc"))
    updates.append_lines(
        create_lines_df(spark, [make_reading_line(day=20, flag="E", estimated=True)]),
        evolved_feed,
        output,
    )
    updates.merge_lines(
        create_lines_df(spark, [make_reading_line()]), feed, output, STATION_DAY
    )
    stored_df = (
        output.dataset(evolved_feed.record)
        .read(spark)
        .where("year = 1971")
        .select("day", "flag", "estimated")
    )
    assert_same_rows(
        stored_df,
        [(9, None, False), (10, None, False), (10, None, False), (20, "E", True)],
    )
    (rewritten_file,) = list_data_files(f"{dataset.path}/year=1971")
    assert set(pq.read_schema(rewritten_file).names) == {
        "id",
        "month",
        "day",
        "value",
        "flag",
        "estimated",
    }


def test_append_rejects_column_type_change(spark, feed, output, dataset):
    double_type_feed = Feed(
        Record((*feed.record.fields[:-1], Field("value", DoubleType())))
    )
    with pytest.raises(ValueError, match="stores value as float"):
        updates.append_lines(
            create_lines_df(spark, [make_reading_line()]), double_type_feed, output
        )
    assert_same_rows(dataset.read(spark), EXISTING_ROWS)


def test_named_run_is_idempotent(spark, feed, output):
    for _ in range(2):
        updates.append_lines(
            create_lines_df(spark, [make_reading_line(), "["]),
            feed,
            output,
            run_name="nightly",
        )
    assert (
        output.dataset(feed.record).read(spark).count(),
        output.reject_logs.read_parsing(spark).count(),
    ) == (1, 1)
    assert collect_rows(
        output.history.read(spark).select("run_name", "total_processed", "written")
    ) == [("nightly", 2, 1)]


def test_merge_keys_must_include_the_partition_column(spark, feed, output):
    with pytest.raises(ValueError, match="merge keys"):
        updates.merge_lines(create_lines_df(spark, []), feed, output, ["id"])


def test_reload_overwrites_only_selected_partitions_and_clears_those_without_input(
    spark, feed, output, dataset
):
    unaffected_files = list_data_files(f"{dataset.path}/year=1980")
    lines_df = create_lines_df(
        spark, [make_reading_line(year=1980), make_reading_line(year=2024)]
    )
    updates.reload_partitions(lines_df, feed, output, [1971, 2024, 2025])
    assert_same_rows(
        dataset.read(spark), [EXISTING_ROWS[4], (STATION_ID, 2024, 3, 9, 4.5)]
    )
    assert list_data_files(f"{dataset.path}/year=1980") == unaffected_files


def test_new_field_default_applies_to_old_files_but_not_explicit_nulls(
    spark, feed, output, dataset
):
    flag_field = {"name": "flag", "type": ["string", "null"], "default": "it's old"}
    flag_schema = {"type": "record", "name": "r", "fields": [flag_field]}
    evolved_feed = Feed(
        Record(feed.record.fields + Record.parse(json.dumps(flag_schema)).fields)
    )
    old_files = list_data_files(dataset.path)
    updates.append_lines(
        create_lines_df(
            spark, [make_reading_line(flag=None), make_reading_line(flag="E")]
        ),
        evolved_feed,
        output,
    )
    assert_same_rows(
        output.dataset(evolved_feed.record).read(spark).select("flag"),
        [("it's old",)] * 5 + [(None,), ("E",)],
    )
    assert set(old_files) < set(list_data_files(dataset.path))


def test_task_retries_do_not_drop_or_duplicate_lines(spark, feed, output):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    lines_df = create_lines_df(
        spark, [make_reading_line(), "[", make_reading_line(month=13)] * 100
    )
    counters = updates.append_lines(
        lines_df.mapInArrow(fail_after_first_attempt, lines_df.schema), feed, output
    )
    assert (counters.total_processed, counters.accepted, counters.value_error) == (
        300,
        100,
        100,
    )
    assert output.dataset(feed.record).read(spark).count() == 100
    assert output.reject_logs.read_parsing(spark).count() == 100


def test_each_file_loads_exactly_once_despite_crash(
    spark, feed, output, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    write_file(input_dir / "a[1].jsonl", [make_reading_line()])
    write_file(input_dir / "only rejects", ["["])
    load_new_files(spark, str(input_dir), feed, output)

    write_file(input_dir / "b*{x}.jsonl", [make_reading_line(), "{"])
    with stop_after(monkeypatch, RejectLogs, "write"):
        load_new_files(spark, str(input_dir), feed, output)
    write_file(input_dir / "c.jsonl", [make_reading_line(year=2000)])
    assert (
        load_new_files(spark, str(input_dir), feed, output).counters.total_processed
        == 3
    )

    last_load = load_new_files(spark, str(input_dir), feed, output)
    assert last_load.counters.total_processed == 0
    assert_same_rows(
        last_load.dataset.read(spark).select("source_file"),
        [("a[1].jsonl",), ("b*{x}.jsonl",), ("c.jsonl",)],
    )
    assert_same_rows(output.reject_logs.read_parsing(spark), [("[",), ("{",)])
    assert loaded_files(spark, last_load.dataset).count() == 4
    runs_df = output.history.read(spark).select(
        "run_name", "total_processed", "written"
    )
    assert_same_rows(
        runs_df, [("append_1", 2, 1), ("append_2", 3, 2), ("append_3", 0, 0)]
    )


def test_interrupted_append_completes_when_another_dataset_reuses_its_run_name(
    spark, feed, tmp_path, monkeypatch
):
    interrupted_output, other_output = (
        Output(f"{tmp_path}/{name}", history_path=f"{tmp_path}/history")
        for name in "ab"
    )
    source = write_file(tmp_path / "in.jsonl", [make_reading_line()])
    with stop_after(monkeypatch, Dataset, "append"):
        load_new_files(spark, source, feed, interrupted_output)
    load_new_files(spark, source, feed, other_output)
    assert (
        load_new_files(spark, source, feed, interrupted_output)
        .dataset.read(spark)
        .count()
        == 1
    )


def test_appended_files_can_be_registered_merged_into_and_compacted(
    spark, feed, output, tmp_path, capsys
):
    for day, name in enumerate(["feed 12:30.jsonl", "b.jsonl", "c.jsonl"]):
        write_file(tmp_path / "in" / name, [make_reading_line(day=day)])
    dataset = load_new_files(
        spark, f"{tmp_path}/in", feed, output, files_per_batch=2
    ).dataset
    updates.merge_lines(
        create_lines_df(spark, [make_reading_line(day=2, value=1)]),
        feed,
        output,
        STATION_DAY,
    )
    cli.run(spark, cli.parse(["compact", output.path, DAILY_RECORD]))
    cli.run(spark, cli.parse(["register", "appended", output.path, DAILY_RECORD]))
    assert_same_rows(
        spark.table("appended").select("day", "value"), [(0, 4.5), (1, 4.5), (2, 1.0)]
    )
    assert_same_rows(
        dataset.read(spark).select("source_file"),
        [("feed 12:30.jsonl",), ("b.jsonl",), (None,)],
    )

    cli.run(spark, cli.parse(["history", output.path]))
    assert [
        json.loads(line)["written"] for line in capsys.readouterr().out.splitlines()
    ] == [3, 1]


def test_file_gate_quarantines_whole_files_and_logs_rejects_only_for_published_files(
    spark, feed, output
):
    at_threshold_df = create_lines_df(
        spark, [make_reading_line()] * 9 + ["cut"], "good"
    )
    over_threshold_lines = [make_reading_line(year=2000)] * 8 + [""]
    _, gate_result = gate_files(
        at_threshold_df.union(
            create_lines_df(spark, over_threshold_lines, "bad", first_id=10)
        ),
        feed,
        output,
    )
    assert (
        collect_rows(gate_result.published.read(spark).select("source_file", "year"))
        == [("good", 1971)] * 9
    )
    assert_same_rows(
        gate_result.quarantine.read(spark),
        [("bad", raw) for raw in over_threshold_lines],
    )
    assert collect_rows(output.reject_logs.read_parsing(spark)) == [("cut",)]
    assert collect_rows(
        output.history.read(spark).select("total_processed", "accepted", "written")
    ) == [(19, 17, 9)]


def test_key_gate_publishes_known_keys_and_quarantines_unknown_keys(
    spark, feed, output
):
    lines_df = create_lines_df(
        spark, [make_reading_line(), make_reading_line(id=f" {STATION_ID}")]
    )
    gate_result = gate_unknown_keys(
        lines_df, feed, output, create_df(spark, [(STATION_ID,)], "id STRING"), "id"
    )
    assert collect_rows(gate_result.published.read(spark).select("id")) == [
        (STATION_ID,)
    ]
    assert collect_rows(gate_result.quarantine.read(spark).select("line_id", "id")) == [
        (1, f" {STATION_ID}")
    ]


def test_repair_preserves_original_line_and_logs_remaining_violations(
    spark, feed, output
):
    repairable_line = make_reading_line(year="1971")
    unrepairable_line = make_reading_line(year="1971", month=13)
    repaired = load_repaired(
        create_lines_df(
            spark, [make_reading_line(), repairable_line, unrepairable_line]
        ),
        feed,
        output,
    )
    assert collect_rows(repaired.read(spark).select("original_line", "year")) == [
        (repairable_line, 1971)
    ]
    assert collect_rows(
        output.reject_logs.read_validation(spark).select("raw", "pointer")
    ) == [(unrepairable_line, "/month")]


def test_audit_publishes_valid_rows_and_quarantines_invalid_rows(spark, feed, output):
    gate_result = gate_stored_rows(
        create_df(spark, EXISTING_ROWS, READINGS_SCHEMA), feed, output, {}
    )
    assert_same_rows(gate_result.published.read(spark), EXISTING_ROWS[:4])
    assert collect_rows(gate_result.quarantine.read(spark)) == [
        (*EXISTING_ROWS[4], "id")
    ]


def test_replay_logs_lines_that_are_still_rejected(spark, feed, output):
    report = json.dumps(
        {"level": "error", "instance": {"pointer": "/month"}, "keyword": "maximum"}
    )
    raw_lines = [
        make_reading_line(),
        make_reading_line(month=13),
        make_reading_line(month=13),
        make_reading_line(day=2**31),
    ]
    entries = [
        (n, date(2024, 1, 1), "validation", f"{raw} -> {report}")
        for n, raw in enumerate(raw_lines)
    ]
    history_df = create_df(
        spark, entries, "entry_id BIGINT, run_date DATE, channel STRING, entry STRING"
    )
    assert replay_history(history_df, feed, output).read(spark).count() == 1
    rejects_df = output.reject_logs.read_validation(spark).select(
        "raw", "schema_pointer"
    )
    assert collect_rows(rejects_df) == [
        (make_reading_line(month=13), "/properties/month")
    ]
    assert collect_rows(output.reject_logs.read_framework(spark).select("field")) == [
        ("day",)
    ]


def test_only_duplicates_from_an_earlier_file_count_as_resends(spark, feed):
    lines_by_file = {
        "first": [make_reading_line()] * 10 + ["cut"],
        "again": [make_reading_line(note="x"), make_reading_line(day=1)],
        "rejects": ["cut"],
    }
    file_dfs = [
        create_lines_df(spark, raw_lines, name, 100 * n)
        for n, (name, raw_lines) in enumerate(lines_by_file.items())
    ]
    resend_counts_df = count_resends_per_file(
        route(file_dfs[2].union(file_dfs[1]).union(file_dfs[0]), feed)
    )
    assert_same_rows(
        resend_counts_df,
        [("first", 11, 0, 0.0), ("again", 2, 1, 0.5), ("rejects", 1, 1, 1.0)],
    )
