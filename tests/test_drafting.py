"""Test schema inference against a brute-force reference that evaluates each slack value on every line."""

import json
from collections import Counter, defaultdict
from fractions import Fraction

from feedweir.operators import skew
from feedweir.operators.drafting import draft_schema
from feedweir.queries import stored_schemas
from tests import model
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_lines_df,
    make_reading_line,
    stages_run,
)


def walk_json(value, path=""):
    json_type = model.get_json_type(value)
    yield path, json_type, float(value) if json_type in ("integer", "number") else value
    if json_type in ("object", "array"):
        for key, child in (
            value.items() if json_type == "object" else (("*", item) for item in value)
        ):
            yield from walk_json(child, f"{path}/{model.escape_pointer_token(key)}")


def reference_draft_rules(raw_lines, min_pass_rate):
    documents = [
        value for value in map(model.parse, raw_lines) if value is not model.MALFORMED
    ]
    values_by_path = defaultdict(list)
    for line_id, document in enumerate(documents):
        for path, *value in walk_json(document):
            values_by_path[path].append((line_id, *value))
    common_paths = [
        path
        for path, values in values_by_path.items()
        if 100 * len({line_id for line_id, *_ in values}) >= len(documents)
    ]

    for slack in range(50, -1, -1):
        rules, failed_ids = [], set()
        for path in common_paths:
            values, (parent, _, segment) = values_by_path[path], path.rpartition("/")
            types = sorted(
                json_type
                for json_type, n in Counter(v[1] for v in values).items()
                if 1000 * n > slack * len(values)
            )
            allowed_types = {*types, *(["integer"] if "number" in types else [])}
            failed_ids |= {
                line_id
                for line_id, json_type, _ in values
                if json_type not in allowed_types
            }

            objects = [
                (line_id, value)
                for line_id, json_type, value in values_by_path[parent]
                if path and json_type == "object"
            ]
            ids_missing_key = [
                line_id
                for line_id, value in objects
                if segment.replace("~1", "/").replace("~0", "~") not in value
            ]
            if required := bool(objects) and 1000 * len(ids_missing_key) <= slack * len(
                objects
            ):
                failed_ids.update(ids_missing_key)

            low = high = None
            if "integer" in allowed_types:
                numbers = sorted(
                    (value, line_id)
                    for line_id, json_type, value in values
                    if json_type in ("integer", "number")
                )
                low, high = (
                    numbers[slack * len(numbers) // 1000][0],
                    numbers[~(slack * len(numbers) // 1000)][0],
                )
                failed_ids |= {
                    line_id for value, line_id in numbers if not low <= value <= high
                }
            rules.append((path, ",".join(types), required, low, high))
        if len(documents) - len(failed_ids) >= min_pass_rate * len(documents):
            return [(*rule, slack, len(documents) - len(failed_ids)) for rule in rules]


def test_draft_schemas_match_reference_for_both_feeds(spark, data_dir, duck, tmp_path):
    expected = [
        (feed, *rule)
        for feed, min_pass_rate in (
            ("daily", Fraction(95, 100)),
            ("station", Fraction(70, 100)),
        )
        for rule in reference_draft_rules(
            [raw for (raw,) in duck.sql(f"SELECT raw FROM {feed}_lines").fetchall()],
            min_pass_rate,
        )
    ]
    assert_same_rows(
        stored_schemas.draft_input_schema(spark, data_dir, str(tmp_path)), expected
    )
    for feed, *_, passing_lines in expected:
        assert (
            json.loads((tmp_path / feed / "report.json").read_text())["valid_lines"]
            == passing_lines
        )


def test_draft_schema_matches_hand_computed_example(spark):
    raw_lines = [json.dumps({"n": n, "tags": ["a"]}) for n in range(198)] + [
        '{"n": "x", "tags": []}',
        '{"rare": 1}',
        "[",
    ]
    draft = draft_schema(create_lines_df(spark, raw_lines), Fraction(98, 100))
    assert (draft.slack, draft.passing_lines) == (10, 196)
    assert json.loads(draft.schema_text)["required"] == ["n", "tags"]
    assert json.loads(draft.schema_text)["properties"] == {
        "n": {"type": ["integer"], "minimum": 1, "maximum": 196},
        "tags": {"type": ["array"], "items": {"type": ["string"]}},
    }


def test_feed_with_only_malformed_lines_produces_no_rules(spark):
    assert draft_schema(create_lines_df(spark, ["["]), Fraction(1)).rules == []


def test_shuffles_one_row_per_line_and_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    with stages_run(spark) as stages:
        assert (
            draft_schema(
                create_lines_df(spark, [make_reading_line()] * 2000).coalesce(2),
                Fraction(1),
            ).passing_lines
            == 2000
        )
    assert max(stage.rows_shuffled for stage in stages) == 2000
    assert min(stage.tasks for stage in stages if stage.rows_fetched == 2000) >= 20


def test_path_presence_counts_distinct_line_ids(spark):
    # Synthetic lines covering duplicate and null IDs, and keys that are unpaired surrogates.
    rows = [(n, '{"usual": 1, "list": []}') for n in range(3)] + [
        (n, '{"tags": [1, 2]}') for n in range(3, 6)
    ]
    rows += [
        (6, '{"list": [1, 2, 3]}'),
        (7, r'{"\ud800": 1, "\ud801": 2, "?": 3}'),
        (8, None),
        (9, ""),
    ]
    duplicate_or_null_id_rows = [(10, '{"resent": 1}'), (None, '{"unnumbered": 1}')] * 3
    for extra_rows in ([], duplicate_or_null_id_rows):
        lines_df = create_df(
            spark, rows + extra_rows, "line_id BIGINT, raw STRING"
        ).coalesce(2)
        draft = draft_schema(
            lines_df, Fraction(0), min_presence=Fraction(3, 8 + len(extra_rows))
        )
        assert [rule.json_path for rule in draft.rules] == [
            "",
            "/list",
            "/tags",
            "/tags/*",
            "/usual",
        ]
