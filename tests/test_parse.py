"""Test JSON parsing against a strict pure-Python reference parser. The corrupt lines are synthetic test data."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedweir.functions import json_tokens
from feedweir.operators.parse import parse_lines, string_value, token_column
from tests import model
from tests.helpers import create_lines_df, make_reading_line, collect_rows
from tests.odd_tables import EDGE_CASE_DAILY_LINES, EDGE_CASE_STATION_LINES

KEYS = ["id", "year", "value", "ID", "", "a.b", 'q"\\E', "${x}", "ö'"]
FRAGMENTS = [
    *"{}[]:,\"'\\ \t-+.eE019\x01é",
    "true",
    "null",
    '"id"',
    '"year":',
    "\\u0061",
    "\\n",
    "1e5",
    "/*",
]


def generate_corrupted_lines(count):
    rng = random.Random(1)
    valid_lines = [
        make_reading_line(),
        make_reading_line(a={"b": [1.5, None, "x\\"]}),
        '{"id":-0,"":1E+2}',
        "[[],{}]",
        "12",
        '"s"',
        "false",
    ]
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(["", *FRAGMENTS])
                + line[start + rng.choice([0, 0, 1, 3]) :]
            )
        yield line


def assert_parse_matches_model(spark, raw_lines):
    token_columns = [token_column(key) for key in KEYS]
    parsed_df = parse_lines(create_lines_df(spark, raw_lines), KEYS).selectExpr(
        "raw",
        "root_type",
        "sort_array(root_keys)",
        f"array({', '.join(map(json_tokens.type_of, token_columns))})",
        f"array({', '.join(token_columns)})",
    )
    for raw, root_type, root_keys, types, tokens in collect_rows(parsed_df):
        document = model.parse(raw)
        members = document if isinstance(document, dict) else {}
        assert root_type == model.get_json_type(document), raw
        assert root_keys == (sorted(members) if root_type == "object" else None), raw
        assert types == [
            model.get_json_type(members.get(key, model.MALFORMED)) for key in KEYS
        ], raw
        for key, json_type, token in zip(KEYS, types, tokens):
            if json_type == "string":
                assert token[1:-1] == members[key], raw
            elif json_type not in (None, "object", "array"):
                assert model.same(model.parse(token), members[key]), raw


def test_edge_case_lines(spark):
    assert_parse_matches_model(
        spark, [*EDGE_CASE_DAILY_LINES, *EDGE_CASE_STATION_LINES]
    )


def test_randomly_corrupted_lines(spark):
    assert_parse_matches_model(spark, list(generate_corrupted_lines(20_000)))


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(st.sampled_from(KEYS), VALUES), min_size=20, max_size=20)
)
def test_parses_arbitrary_objects_with_and_without_unicode_escapes(spark, documents):
    raw_lines = [
        json.dumps(document, ensure_ascii=escape)
        for document in documents
        for escape in (True, False)
    ]
    assert_parse_matches_model(spark, raw_lines)


def test_json_skeleton_preserves_types_and_validity(spark):
    def get_type_tree(value):
        if isinstance(value, dict):
            return {key: get_type_tree(member) for key, member in value.items()}
        return (
            list(map(get_type_tree, value))
            if isinstance(value, list)
            else model.get_json_type(value)
        )

    lines_df = create_lines_df(
        spark, [*EDGE_CASE_DAILY_LINES, *generate_corrupted_lines(10_000)]
    )
    for raw, skeleton in collect_rows(
        lines_df.selectExpr("raw", json_tokens.json_skeleton("raw"))
    ):
        assert get_type_tree(model.parse(skeleton)) == get_type_tree(
            model.parse(raw)
        ), (raw, skeleton)


def test_long_lines_are_fully_parsed(spark):
    escapes = '\\"' * 200_000
    many_fields = ", ".join(f'"k{n}": {n}' for n in range(20_000))
    raw_lines = [
        f'{{"note": "{escapes}", "id": "escapes"}}',
        f'{{{many_fields}, "id": "wide"}}',
        f'{{"list": [{"1, " * 50_000}1], "id": "list"}}',
        f'{{"deep": {"[" * 200}{"]" * 200}, "id": "deep"}}',
        f'{{"number": [{"9" * 5000}], "id": "digits"}}',
        f'{{"number": {"9" * 5000}, "id": "flat"}}',
        f'{{"id": "cut", "note": "{escapes}',
    ]
    parsed_df = parse_lines(create_lines_df(spark, raw_lines), ["id"]).selectExpr(
        string_value("id"), "array_size(root_keys)"
    )
    expected_ids = ["escapes", "wide", "list", "deep", "digits", "flat", None]
    assert collect_rows(parsed_df) == list(
        zip(expected_ids, [2, 20_001, 2, 2, 2, 2, None])
    )


def test_nesting_depth_and_key_length_beyond_spark_parser_limits(spark):
    def make_nested_json(depth, inner="1"):
        return '{"a": [' * (depth // 2) + inner + "]}" * (depth // 2)

    long_key = "k" * 60_000
    valid_values = [
        make_nested_json(1002),
        make_nested_json(6000, '"]\\\\\\""'),
        f"[{make_nested_json(1500)}, {make_nested_json(998)}]",
    ]
    valid_values += [f'{{"{long_key}": [1], "{long_key}x": 2}}']
    malformed_values = [
        make_nested_json(1500, "01"),
        make_nested_json(1500, "1,"),
        make_nested_json(1500)[:-1],
        f'{{"{long_key}\\x": [1]}}',
    ]
    malformed_values += [
        make_nested_json(498, f"{{{make_nested_json(1000)}: 1}}"),
        make_nested_json(1500).replace("]}", "}]", 1),
    ]
    raw_lines = [
        f'{{"id": "first", "x": {text}, "year": 1971, "id": "last"}} and [ a tail'
        for text in valid_values + malformed_values
    ]
    assert [model.parse(raw) is model.MALFORMED for raw in raw_lines] == [False] * len(
        valid_values
    ) + [True] * len(malformed_values)
    assert_parse_matches_model(spark, raw_lines)

    key_limit_lines = [
        f'{{"{long_key[:50_000]}": [], "{long_key[:50_001]}": [], "\\u006b{long_key[:50_000]}": 7}}'
    ]
    parsed_df = parse_lines(
        create_lines_df(spark, key_limit_lines), [long_key[:50_001]]
    )
    assert collect_rows(
        parsed_df.selectExpr("size(root_keys)", token_column(long_key[:50_001]))
    ) == [(2, "7")]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["{}", ' {"a": 1, "a": 2} ', "7"], True),
        (["", "{} x", "{}]", "{}}", "{}, 1", '{}, "b": 1', "{", "{}{}"], False),
    ],
)
def test_is_single_json_value_rejects_trailing_text(spark, texts, expected):
    json_tokens.allow_duplicate_keys(spark)
    assert set(
        collect_rows(
            create_lines_df(spark, texts).selectExpr(
                json_tokens.is_single_json_value("raw")
            )
        )
    ) == {(expected,)}
