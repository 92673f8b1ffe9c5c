"""End-to-end tests for the ingest job. The corrupt lines are synthetic test data."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from feedweir import cli
from feedweir.operators.counters import Counters
from feedweir.operators.profile import profile_paths
from feedweir.plans.ingest import COUNTERS_FILE, run_ingest
from feedweir.plans.output import Output
from feedweir.queries.ingestion import ingest_and_publish_table
from feedweir.queries.inputs import DAILY_RECORD, DAILY_SCHEMA
from feedweir.schemas import SchemaError
from feedweir.session import temporary_settings
from feedweir.sinks.catalog import publish_table
from feedweir.sinks.dataset import Dataset
from feedweir.sinks.line_files import restore_files, write_lines
from feedweir.sources.lines import read_lines
from tests.helpers import (
    STATION_ID,
    assert_same_rows,
    list_data_files,
    create_lines_df,
    make_reading_line,
    collect_rows,
    write_file,
)

MALFORMED_LINES = ["", "  ", "{'id': 1}"]
TWO_VIOLATIONS_LINE = make_reading_line(month=13, value=-300, note=' -> {"pointer":')
INT_OVERFLOW_LINE = make_reading_line(day=2**31)
LINES = [
    make_reading_line(),
    make_reading_line(),
    make_reading_line(year=1940, day=99),
    *MALFORMED_LINES,
    TWO_VIOLATIONS_LINE,
    "{}",
    "null",
    INT_OVERFLOW_LINE,
]


def read_file_contents(folder):
    return {path: path.read_bytes() for path in list_data_files(folder)}


def read_log_lines(folder):
    return sorted(
        line
        for path in list_data_files(folder)
        for line in path.read_text().split("\n")[:-1]
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("ingest")
    write_file(root / "in" / "a.jsonl", LINES[:4])
    write_file(root / "in" / "b c.jsonl", LINES[4:])
    return root, run_ingest(
        spark, f"{root}/in", f"{root}/out", DAILY_RECORD, DAILY_SCHEMA, f"{root}/errors"
    )


def test_counters_count_lines_and_violations(spark, loaded):
    root, result = loaded
    assert result.counters == Counters(
        10, 3, 1, 1, 2, 0, accepted=3, invalid=3, failed_conform=1
    )
    assert (
        json.loads((root / "out" / "partitions" / COUNTERS_FILE).read_text())
        == result.counters._asdict()
    )
    assert Output(f"{root}/out").history.totals(spark) == result.counters


def test_dataset_is_snappy_parquet_partitioned_by_year(spark, loaded):
    _, result = loaded
    data_files = list_data_files(result.dataset.path)
    assert [path.parent.name for path in data_files] == ["year=1940", "year=1971"]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in data_files
    } == {"SNAPPY"}
    assert_same_rows(
        result.dataset.read(spark),
        [(STATION_ID, 1971, 3, 9, 4.5)] * 2 + [(STATION_ID, 1940, 3, 99, 4.5)],
    )


def test_row_groups_can_exceed_default_128_mib(spark, tmp_path):
    incompressible_df = spark.range(0, 2_300_000, 1, 1).selectExpr(
        *(f"xxhash64(id, {n}) AS c{n}" for n in range(8))
    )
    Dataset(str(tmp_path), incompressible_df.schema).replace(incompressible_df)
    (path,) = list_data_files(tmp_path)
    assert (
        path.stat().st_size > 135 * 2**20 and pq.read_metadata(path).num_row_groups == 1
    )


def test_builtin_query_does_not_overwrite_user_table(spark, data_dir, loaded):
    publish_table(spark, "daily_readings", loaded[1].dataset)
    ingest_and_publish_table(spark, data_dir)
    assert spark.table("daily_readings").count() == 3


def test_line_with_leading_bom_round_trips_through_files_and_logs(spark, tmp_path):
    bom_line = "\ufeff" + make_reading_line()
    lines_df = create_lines_df(spark, [bom_line, bom_line]).coalesce(1)
    write_lines(lines_df, f"{tmp_path}/in")
    restore_files(
        lines_df.union(create_lines_df(spark, ["{}"], "b.jsonl")), f"{tmp_path}/in"
    )
    assert_same_rows(
        read_lines(spark, f"{tmp_path}/in").select("raw"), [(bom_line,)] * 4 + [("{}",)]
    )

    write_file(tmp_path / "in" / "from an editor.jsonl", [bom_line])
    result = run_ingest(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", DAILY_RECORD, DAILY_SCHEMA
    )
    assert (
        result.counters.accepted,
        collect_rows(result.reject_logs.read_parsing(spark)),
    ) == (1, [(bom_line,)] * 4)


def test_profiling_handles_deep_nesting_and_long_keys_without_extra_jobs(spark):
    tracker = spark.sparkContext.statusTracker()
    long_key = "k/" * 30_000

    def profile_and_count_jobs(raw_lines):
        last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        rows = collect_rows(
            profile_paths(create_lines_df(spark, raw_lines)).select(
                "json_path", "json_type"
            )
        )
        return rows, max(tracker.getJobIdsForGroup()) - last_job_id

    _, baseline_job_count = profile_and_count_jobs(["[1]", "{}"])
    paths, job_count = profile_and_count_jobs(
        ["[" * 1100 + "1" + "]" * 1100, json.dumps({long_key: []})]
    )
    expected = [("/*" * depth, "array") for depth in range(1100)] + [
        ("/*" * 1100, "integer")
    ]
    assert_same_rows(
        paths, [*expected, ("", "object"), ("/" + long_key.replace("/", "~1"), "array")]
    )
    assert job_count == baseline_job_count


def test_each_rejected_line_is_routed_to_one_plain_text_log(spark, loaded):
    root, result = loaded
    assert read_log_lines(root / "errors" / "parsing") == sorted(MALFORMED_LINES)
    assert (
        sum(
            line.startswith(f"{TWO_VIOLATIONS_LINE} -> {{")
            for line in read_log_lines(root / "errors" / "validation")
        )
        == 2
    )
    assert_same_rows(
        result.reject_logs.read_validation(spark).select(
            "raw", "pointer", "keyword", "found"
        ),
        [
            (TWO_VIOLATIONS_LINE, "/month", "maximum", "13"),
            (TWO_VIOLATIONS_LINE, "/value", "minimum", "-300"),
            ("{}", "", "required", 'missing ["day","id","month","value","year"]'),
            ("null", "", "type", "null"),
        ],
    )
    assert collect_rows(
        result.reject_logs.read_framework(spark).select("raw", "field")
    ) == [(INT_OVERFLOW_LINE, "day")]


def test_startup_failure_leaves_output_unchanged(spark, loaded):
    root, _ = loaded
    truncated_schema = write_file(root / "cut.json", ['{"type": '])
    before = read_file_contents(root)
    source, target = f"{root}/in", f"{root}/out"
    with pytest.raises(SchemaError):
        run_ingest(spark, source, target, DAILY_RECORD, truncated_schema)
    with pytest.raises(SchemaError):
        run_ingest(spark, source, target, truncated_schema, DAILY_SCHEMA)
    with pytest.raises(FileNotFoundError):
        run_ingest(spark, source, target, f"{root}/absent.avsc")
    with pytest.raises(ValueError, match="partition columns"):
        run_ingest(spark, source, target, DAILY_RECORD, partition_by=["decade"])
    with pytest.raises(AnalysisException):
        run_ingest(spark, f"{root}/absent", target, DAILY_RECORD)
    assert read_file_contents(root) == before


@pytest.mark.parametrize(
    ("source", "target", "errors"),
    [
        ("in", "in", "e"),
        ("out/in", "out", "e"),
        ("x/../out/partitions", "out", "e"),
        ("o*/partitions", "out", "e"),
        ("in", "in/out", "e"),
        ("e/parsing", "out", "e"),
        ("link/partitions", "out", "e"),
    ],
)
def test_input_and_output_must_not_overlap(spark, tmp_path, source, target, errors):
    (tmp_path / "link").symlink_to(tmp_path / "out")
    source, target, errors = (f"{tmp_path}/{path}" for path in (source, target, errors))
    with pytest.raises(ValueError, match="contain each other"):
        run_ingest(spark, source, f"file:{target}", DAILY_RECORD, None, errors)


def test_rerun_removes_stale_files_even_with_empty_input(spark, tmp_path):
    for stale_file in (
        "partitions/year=1900/part-0",
        "partitions/_temporary/0/task_1/part-1",
        "errors/parsing/part-0",
    ):
        write_file(tmp_path / "out" / stale_file, ["left by a stopped run"])
    source = write_file(tmp_path / "empty.jsonl", [])
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        result = run_ingest(
            spark, source, f"{tmp_path}/out", DAILY_RECORD, DAILY_SCHEMA
        )
    assert result.counters == Counters()
    assert collect_rows(result.dataset.read(spark)) == []
    assert not any(
        b"stopped" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_json_lines_output_round_trips(spark, tmp_path):
    lines = [
        make_reading_line(id=f' {STATION_ID}"\\\nö😀', value=value)
        for value in (-273.15, 100, 1e-7, 0.1)
    ]
    source = write_file(tmp_path / "in.jsonl", lines)
    first_run = run_ingest(
        spark,
        source,
        f"{tmp_path}/a",
        DAILY_RECORD,
        DAILY_SCHEMA,
        partition_by=(),
        file_format="json",
    )
    second_run = run_ingest(
        spark, first_run.dataset.path, f"{tmp_path}/b", DAILY_RECORD, DAILY_SCHEMA
    )
    assert second_run.counters == Counters(total_processed=4, accepted=4)
    assert_same_rows(
        second_run.dataset.read(spark),
        collect_rows(first_run.dataset.read(spark)),
        tolerance=0,
    )


def test_cli_ingests_registers_and_previews(spark, tmp_path, capsys):
    source = write_file(tmp_path / "in.jsonl", LINES)
    target = f"{tmp_path}/out"
    cli.run(
        spark,
        cli.parse(
            [
                "ingest",
                source,
                target,
                DAILY_RECORD,
                DAILY_SCHEMA,
                f"{tmp_path}/e",
                "--grouped-log",
            ]
        ),
    )
    assert json.loads(capsys.readouterr().out)["accepted"] == 3
    (log,) = list_data_files(Path(tmp_path, "e", "validation"))
    (log_entry,) = (
        text.split("\n")
        for text in log.read_text().split("\n\n")
        if text.startswith(TWO_VIOLATIONS_LINE)
    )
    assert [json.loads(message)["pointer"] for message in log_entry[1:]] == [
        "/month",
        "/value",
    ]

    cli.run(spark, cli.parse(["register", "from_command_line", target, DAILY_RECORD]))
    assert spark.table("from_command_line").count() == 3
    cli.run(
        spark,
        cli.parse(
            ["preview", target, DAILY_RECORD, "--where", "year = 1971", "--limit", "1"]
        ),
    )
    assert capsys.readouterr().out.count(STATION_ID) == 1


def test_cli_saves_builtin_query_result(spark, data_dir, duck, tmp_path):
    cli.run(
        spark,
        cli.parse(
            ["query", "flatten_error_text", data_dir, "--save", f"{tmp_path}/flat"]
        ),
    )
    assert pq.read_table(tmp_path / "flat").num_rows == len(
        duck.table("reject_log").fetchall()
    )


def test_cli_fails_on_missing_arguments():
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["ingest", "only-an-input"])
    assert exc_info.value.code != 0
