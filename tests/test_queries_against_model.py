"""Check line and file queries against a brute-force model when results are approximate or not expressible in SQL."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest

from feedweir.operators.reject_reports import frequent_reject_values, sample_by_reason
from feedweir.operators.route import route
from feedweir.queries import (
    ingestion,
    inputs,
    rejects,
    stored_schemas,
    upkeep,
    validation,
)
from feedweir.queries.inputs_sql import ROUTED_DAILY_LINES
from feedweir.schemas import bundled_path
from tests import model
from tests.helpers import assert_same_rows, collect_rows

UNUSABLE_SCHEMAS = {
    *(
        "daily_cut_short",
        "daily_key_patterns",
        "station_tree",
        "station_linked",
        "root_is_array",
        "bad_pattern",
    ),
    *("daily_record_bytes", "station_record_nested", "station_record_empty"),
}
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
ERROR_CATEGORIES = defaultdict(
    lambda: "OTHER_VALIDATION",
    dict.fromkeys(["pattern", "minimum", "maximum"], "VALUE_ERROR"),
    type="TYPE_ERROR",
    required="FIELD_MISSING",
)


parse_schema_cached = cache(model.parse)


def load_bundled_schema(name):
    return model.parse(Path(bundled_path(name).removeprefix("file:")).read_text())


@pytest.fixture(scope="module")
def documents(duck):
    """Return ``(line_id, landed_at, value)`` for every parseable line, grouped by feed."""
    docs_by_feed = defaultdict(list)
    for name in ("daily", "station"):
        lines = duck.sql(f"SELECT line_id, landed_at, raw FROM {name}_lines").fetchall()
        docs_by_feed[name] = [
            (line_id, landed_at, value)
            for line_id, landed_at, raw in lines
            if (value := model.parse(raw)) is not model.MALFORMED
        ]
    return docs_by_feed


@pytest.fixture(scope="module")
def routed(duck):
    return lambda select_sql: duck.sql(f"{ROUTED_DAILY_LINES} {select_sql}").fetchall()


def fetch_stored_schemas(duck, kind):
    return duck.sql(
        f"SELECT schema_name, feed, body FROM schema_files WHERE kind = '{kind}'"
    ).fetchall()


def test_list_violations(spark, data_dir, routed):
    rows = collect_rows(validation.list_violations(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [(*row, ERROR_CATEGORIES[row[2]]) for row in routed("FROM violations")],
    )
    assert all(None not in row for row in rows)


def test_validation_reject_log(spark, data_dir, routed):
    rows = collect_rows(rejects.validation_reject_log(spark, data_dir))
    expected = routed(
        "SELECT raw, pointer, keyword FROM violations JOIN routed USING (line_id)"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    fields = {tuple(json.loads(row[3])) for row in rows}
    assert fields == {
        ("pointer", "keyword", "message", "expected", "found", "schema_pointer")
    }


def test_framework_reject_log(spark, data_dir, routed):
    rows = collect_rows(rejects.framework_reject_log(spark, data_dir))
    expected = routed(
        "SELECT raw, IF(year IS NULL, 'year', 'day') FROM routed WHERE status = 'conform_error'"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(reason for _, _, reason in rows)


@pytest.mark.parametrize(
    ("query", "schema_name"),
    [
        (validation.check_scalar_keywords, "station_scalars"),
        (validation.check_nested_values, "station_nested"),
    ],
)
def test_station_checks(spark, data_dir, documents, query, schema_name):
    schema = load_bundled_schema(f"{schema_name}.schema.json")
    result_df = query(spark, data_dir)
    expected = [
        (line_id, pointer, keyword, ERROR_CATEGORIES[keyword])[: len(result_df.columns)]
        for line_id, _, value in documents["station"]
        for pointer, keyword in model.violations(schema, value)
    ]
    assert_same_rows(result_df, expected)


def test_station_ingest(spark, data_dir, documents):
    schema = load_bundled_schema("station.schema.json")
    fields = load_bundled_schema("station.avsc")["fields"]
    valid_docs = [
        value
        for _, _, value in documents["station"]
        if not model.violations(schema, value)
    ]
    records = [
        tuple(model.convert_avro_field(field, value) for field in fields)
        for value in valid_docs
    ]
    assert_same_rows(
        ingestion.station_ingest(spark, data_dir),
        [row for row in records if model.UNCONVERTIBLE not in row],
    )


def test_validate_stored_schemas(spark, data_dir, duck, documents, caplog):
    def summarize_validation(feed, schema):
        validity_counts = Counter(
            not model.violations(schema, value) for _, _, value in documents[feed]
        )
        return True, validity_counts[True], validity_counts[False]

    expected = [
        (
            name,
            *(
                (False, None, None)
                if name in UNUSABLE_SCHEMAS
                else summarize_validation(feed, model.parse(body))
            ),
        )
        for name, feed, body in fetch_stored_schemas(duck, "input")
    ]
    assert_same_rows(stored_schemas.validate_stored_schemas(spark, data_dir), expected)
    assert "station_tree: #/definitions/node: $ref is recursive" in caplog.text


def test_locate_broken_rules(spark, data_dir, duck, documents):
    line_ids_by_rule = defaultdict(list)
    for name, feed, body in fetch_stored_schemas(duck, "input"):
        for line_id, _, value in (
            documents[feed] if name not in UNUSABLE_SCHEMAS else []
        ):
            for rule in model.find_failed_rules(parse_schema_cached(body), value):
                line_ids_by_rule[name, *rule].append(line_id)
    expected = [
        (*rule, len(ids), len(set(ids)), min(ids))
        for rule, ids in line_ids_by_rule.items()
    ]
    assert_same_rows(stored_schemas.locate_broken_rules(spark, data_dir), expected)


def test_conform_stored_schemas(spark, data_dir, duck, documents):
    def summarize_conformance(feed, fields):
        objects = [value for _, _, value in documents[feed] if isinstance(value, dict)]
        conforming = [
            value
            for value in objects
            if model.UNCONVERTIBLE
            not in [model.convert_avro_field(field, value) for field in fields]
        ]
        defaulted = [
            value
            for value in conforming
            if any(field["name"] not in value for field in fields)
        ]
        return True, len(conforming), len(objects) - len(conforming), len(defaulted)

    expected = [
        (
            name,
            *(
                (False, None, None, None)
                if name in UNUSABLE_SCHEMAS
                else summarize_conformance(feed, json.loads(body)["fields"])
            ),
        )
        for name, feed, body in fetch_stored_schemas(duck, "output")
    ]
    assert_same_rows(stored_schemas.conform_stored_schemas(spark, data_dir), expected)


def test_schema_change_impact(spark, data_dir, duck, documents):
    def get_valid_line_ids(schema):
        return {
            line_id
            for line_id, _, value in documents["daily"]
            if not model.violations(schema, value)
        }

    baseline_ids = get_valid_line_ids(load_bundled_schema("daily.schema.json"))
    expected = []
    for name, feed, body in fetch_stored_schemas(duck, "input"):
        if feed == "daily" and name not in UNUSABLE_SCHEMAS:
            changed_ids = baseline_ids ^ get_valid_line_ids(model.parse(body))
            expected += [
                (name, line_id, "rejected" if line_id in baseline_ids else "admitted")
                for line_id in changed_ids
            ]
    assert_same_rows(stored_schemas.schema_change_impact(spark, data_dir), expected)


def test_profile_json_paths(spark, data_dir, documents):
    def walk(value, path=""):
        yield path, model.get_json_type(value)
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk(member, f"{path}/{model.escape_pointer_token(key)}")
        elif isinstance(value, list):
            for item in value:
                yield from walk(item, f"{path}/*")

    occurrences = defaultdict(list)
    for feed in ("daily", "station"):
        for _, landed_at, value in documents[feed]:
            for path_and_type, count in Counter(walk(value)).items():
                occurrences[feed, *path_and_type].append((landed_at, count))
    expected = [
        (*key, sum(count for _, count in lines), len(lines), min(lines)[0])
        for key, lines in occurrences.items()
    ]
    assert_same_rows(rejects.profile_json_paths(spark, data_dir), expected)


def test_sample_rejects_is_complete_unbiased_and_deterministic(
    spark, data_dir, routed, feed
):
    population = defaultdict(dict)
    for reason, line_id, raw in routed(
        "SELECT coalesce(pointer || ':' || keyword, status), line_id, raw"
        " FROM routed LEFT JOIN violations USING (line_id) WHERE status != 'ok' ORDER BY line_id"
    ):
        population[reason][line_id] = raw

    rows = collect_rows(rejects.sample_rejects(spark, data_dir))
    assert Counter(row[0] for row in set(rows)) == {
        reason: min(20, len(lines)) for reason, lines in population.items()
    }
    for reason, line_id, raw, size in rows:
        assert (raw, size) == (population[reason][line_id], len(population[reason]))
    ranks = [
        (list(population[reason]).index(line_id) + 0.5) / size
        for reason, line_id, _, size in rows
    ]
    assert 0.4 <= sum(ranks) / len(ranks) <= 0.6
    assert_same_rows(
        sample_by_reason(
            route(inputs.daily_lines(spark, data_dir).repartition(3, "raw"), feed)
        ),
        rows,
    )


def test_approx_frequent_rejects(spark, data_dir, routed):
    counts = dict(
        routed(
            "SELECT text, count(*) FROM routed JOIN members USING (line_id)"
            " WHERE status = 'invalid' AND key = 'id' AND kind = 'string' GROUP BY text"
        )
    )
    total = sum(counts.values())
    estimates = dict(collect_rows(rejects.approx_frequent_rejects(spark, data_dir)))
    assert {
        station_id for station_id, count in counts.items() if count >= total / 100
    } <= estimates.keys()
    assert all(
        abs(estimate - counts[station_id]) <= total / 200 <= counts[station_id]
        for station_id, estimate in estimates.items()
    )


def test_frequent_reject_values_when_cardinality_exceeds_sketch_capacity(spark):
    station_id_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    json_id_expr = f"""'"' || {station_id_expr} || '"' AS json_id"""
    lines_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'invalid' AS status", json_id_expr
    )
    ((station_id, estimate),) = collect_rows(frequent_reject_values(lines_df, "id"))
    assert station_id == "" and abs(estimate - 2000) <= 200
    assert (
        collect_rows(frequent_reject_values(lines_df.where("json_id = 'none'"), "id"))
        == []
    )


def test_approx_value_quantiles(spark, data_dir, routed):
    values = dict(
        routed("SELECT month, list(value ORDER BY value) FROM accepted GROUP BY month")
    )
    rows = collect_rows(upkeep.approx_value_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(month, pct) for month in values for pct in PERCENTILES],
    )
    for month, pct, count, estimate in rows:
        min_rank = bisect_left(values[month], estimate) + 1
        max_rank = bisect_right(values[month], estimate)
        tolerance = 1 + count / 500
        assert count == len(values[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_station_counts(spark, data_dir, duck):
    count_exprs = "count(*), count(DISTINCT id), count(DISTINCT (id, year, month, day))"
    by_year = duck.sql(
        f"SELECT year, {count_exprs} FROM daily_archive GROUP BY ROLLUP (year)"
    ).fetchall()
    exact_counts = {year: counts for year, *counts in by_year}
    rows = collect_rows(upkeep.approx_station_counts(spark, data_dir))
    assert Counter(row[0] for row in rows) == Counter(exact_counts.keys())
    for year, reading_count, *estimates in rows:
        assert reading_count == exact_counts[year][0]
        assert estimates == pytest.approx(exact_counts[year][1:], rel=0.05, abs=2)


def test_rebalance_year_files(spark, data_dir, duck):
    counts_by_year = dict(
        duck.sql("SELECT year, count(*) FROM daily_archive GROUP BY year").fetchall()
    )
    max_rows_per_file = math.ceil(sum(counts_by_year.values()) / 50)
    rows = collect_rows(upkeep.rebalance_year_files(spark, data_dir))
    assert {year: reading_count for year, reading_count, _, _ in rows} == counts_by_year
    for _, reading_count, file_count, largest_file_rows in rows:
        assert largest_file_rows <= max_rows_per_file and file_count <= 2 * math.ceil(
            reading_count / max_rows_per_file
        )


def test_preview_dataset(spark, data_dir, duck):
    rows = collect_rows(upkeep.preview_dataset(spark, data_dir))
    assert len(rows) == 5
    assert Counter(map(repr, rows)) <= Counter(
        map(repr, duck.sql("FROM daily_archive").fetchall())
    )
