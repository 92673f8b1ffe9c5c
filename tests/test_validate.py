"""Tests that validation and conversion match the pure Python reference model on fixed and random inputs."""

import json
import random
from dataclasses import replace

import pytest

from feedweir.operators.audit import with_failed_fields
from feedweir.operators.conform import conform
from feedweir.operators.parse import parse_lines
from feedweir.operators.route import route
from feedweir.operators.trials import count_valid
from feedweir.operators.validate import find_violations, validate
from feedweir.schemas import Feed, InputSchema, Record
from tests import model
from tests.helpers import (
    create_df,
    create_lines_df,
    make_reading_line,
    collect_rows,
    make_line_with_literals,
)

KEYS = ["a", "A", "b/~"]
NUMBERS = ["0", "-0.0", "1", "2", "2.0", "20e-1", "2.5", "1e300"]
SCALARS = [*NUMBERS, '""', '"2"', '"ab"', '"\\u0061b"', '"😀"', "true", "null"]


def random_value(rng, depth=3) -> str:
    kind = rng.choice(["scalar", "object", "object", "array"] if depth else ["scalar"])
    size = 0 if kind == "scalar" else rng.randrange(4)
    children = [random_value(rng, rng.randrange(depth)) for _ in range(size)]
    if kind == "object":
        return (
            "{"
            + ", ".join(f'"{rng.choice(KEYS)}": {value}' for value in children)
            + "}"
        )
    return f"[{','.join(children)}]" if kind == "array" else rng.choice(SCALARS)


def random_schema(rng, depth=2) -> dict:
    simple_constraints = [
        {
            "type": rng.sample(
                ["object", "array", "string", "integer", "number", "boolean", "null"], 5
            )
        },
        {"enum": [2, "ab", True, None, [], [2], {"a": 2}, {}]},
        {"enum": ["2", True]},
        {"minimum": rng.choice([0, 2]), "exclusiveMinimum": rng.random() < 0.5},
        {"maximum": rng.choice([1, 2.5]), "exclusiveMaximum": rng.random() < 0.5},
        {"multipleOf": rng.choice([2, 0.5])},
        {"pattern": "^a", "minLength": 2},
        {"maxLength": 1},
        {"required": rng.sample(KEYS, 1)},
        {"additionalProperties": False},
        {"minProperties": 1, "maxProperties": 2},
        {"minItems": 1, "maxItems": 2},
        {"uniqueItems": True},
    ]
    schema = {
        keyword: rule
        for rules in rng.sample(simple_constraints, 3)
        for keyword, rule in rules.items()
    }
    if depth:
        schema["properties"] = {
            key: random_schema(rng, depth - 1) for key in rng.sample(KEYS, 2)
        }
        schema["items"] = random_schema(rng, depth - 1)
        keyword = rng.choice(["allOf", "anyOf", "anyOf", "oneOf", "not", None])
        if keyword:
            subschemas = [random_schema(rng, 0), random_schema(rng, 0)]
            schema[keyword] = {"not": subschemas[0]} if keyword == "not" else subschemas
    return schema


@pytest.mark.parametrize("seed", range(8))
def test_validation_matches_reference_model_on_random_schemas_and_documents(
    spark, seed
):
    rng = random.Random(seed)
    schema_json = json.dumps(random_schema(rng, 1 + seed % 2))
    schema = InputSchema.parse(schema_json)
    lines_df = create_lines_df(spark, [random_value(rng) for _ in range(1500)])
    validated_df = validate(parse_lines(lines_df, schema.keys), schema)
    for raw, valid, violations in collect_rows(
        validated_df.select("raw", "valid", "violations")
    ):
        expected = model.violations(model.parse(schema_json), model.parse(raw))
        assert valid == (not expected), (raw, schema_json)
        assert sorted((v["pointer"], v["keyword"]) for v in violations or []) == sorted(
            expected
        ), (raw, schema_json)
        assert all(
            value is not None
            for violation in violations or []
            for value in violation.values()
        )


@pytest.mark.parametrize("seed", range(4))
def test_interpreted_validation_matches_expression_validation(spark, seed):
    rng = random.Random(seed)
    schema = InputSchema.parse(json.dumps(random_schema(rng, 1)))
    lines_df = create_lines_df(
        spark, [random_value(rng) for _ in range(1500)]
    ).coalesce(1)
    expression_rows, interpreted_rows = (
        collect_rows(
            validate(
                parse_lines(lines_df, schema_variant.keys),
                schema_variant,
                seed % 2 == 0,
            ).select("raw", "valid", "violations")
        )
        for schema_variant in (schema, replace(schema, is_expression=False))
    )
    assert interpreted_rows == expression_rows


def test_count_valid_handles_large_deep_and_high_precision_schemas(spark):
    exponential_definitions = {
        str(n): {"allOf": [{"$ref": f"#/definitions/{n + 1}"}] * 2} for n in range(60)
    }
    exponential_definitions["60"] = {"maxLength": 1}
    divisor = 10**40 + 1
    cases = {
        "wide": (
            json.dumps(
                {
                    "properties": {
                        **{f"k{n}": {} for n in range(5000)},
                        "last": {"type": "null"},
                    }
                }
            ),
            '{"last": 1}',
        ),
        "deep": (
            '{"items": ' * 1200 + '{"maximum": 1}' + "}" * 1200,
            "[" * 1200 + "2" + "]" * 1200,
        ),
        "doubling": (
            json.dumps(
                {"definitions": exponential_definitions, "$ref": "#/definitions/0"}
            ),
            '"ab"',
        ),
        "precise": (json.dumps({"multipleOf": divisor}), str(3 * divisor + 1)),
    }
    valid_lines = [
        "{}",
        "[" * 1200 + "1" + "]" * 1200,
        f"{3 * divisor}.0e99999999999999999999",
        '"a"',
    ]
    lines_df = create_lines_df(
        spark,
        [*valid_lines, *(invalid_line for _, invalid_line in cases.values()), "["],
    ).coalesce(1)
    counts_df = count_valid(
        lines_df,
        {
            name: InputSchema.parse(schema_json)
            for name, (schema_json, _) in cases.items()
        },
    )
    assert collect_rows(counts_df) == [(name, 7, 1) for name in cases]


def test_regex_with_repeated_group_handles_very_long_strings(spark, feed):
    schema = InputSchema.parse(
        json.dumps({"properties": {"notes": {"pattern": r"^(\w|\s)*$"}}})
    )
    notes = ["word " * 15_000, "word " * 15_000 + "!"]
    routed_df = route(
        create_lines_df(
            spark, [*(make_reading_line(notes=text) for text in notes), "{"]
        ),
        Feed(feed.record, schema),
    )
    assert collect_rows(routed_df.select("status", "violations.keyword")) == [
        ("ok", None),
        ("invalid", ["pattern"]),
        ("parse_error", None),
    ]
    audited_df = with_failed_fields(
        create_df(spark, zip(notes), "notes STRING"), schema, {}
    )
    assert collect_rows(audited_df.select("failed_fields")) == [("",), ("notes",)]


def test_keys_and_strings_that_look_like_numbers_stay_distinct(spark):
    unique_arrays = [
        '[{"2": 0}, {"2.0": 0}]',
        '[["2"], ["2.0"], [2]]',
        '[{"1\\",": 1}, {"1.0\\",": 1}]',
    ]
    arrays_with_duplicates = [
        '[{"2": 0, "a": [1]}, {"a": [1e0], "2": -0.0}]',
        '[{"1\\",": 1}, {"1\\",": 1.0}]',
    ]
    violations_df = find_violations(
        create_lines_df(spark, unique_arrays + arrays_with_duplicates),
        InputSchema.parse('{"uniqueItems": true}'),
    )
    assert [
        raw for (raw,) in collect_rows(violations_df.select("raw"))
    ] == arrays_with_duplicates


def test_daily_schema_reports_expected_violations(spark, feed):
    cases = {
        make_reading_line(id="XYZ00012345", day=99, note="x"): [],
        make_reading_line(value=-273.15): [],
        make_line_with_literals(value="100.00000000000000000001"): [
            ("/value", "maximum", "VALUE_ERROR")
        ],
        make_line_with_literals(year="1971.0"): [("/year", "type", "TYPE_ERROR")],
        make_reading_line(year="1800"): [("/year", "type", "TYPE_ERROR")],
        make_reading_line(value=None): [("/value", "type", "TYPE_ERROR")],
        make_reading_line(value=315.2, month=14): [
            ("/month", "maximum", "VALUE_ERROR"),
            ("/value", "maximum", "VALUE_ERROR"),
        ],
        '{"id": 1, "year": 1}': [("", "required", "FIELD_MISSING")],
        "[]": [("", "type", "TYPE_ERROR")],
        "[": [],
    }
    actual = {raw: [] for raw in cases}
    violations_df = find_violations(create_lines_df(spark, cases), feed.input_schema)
    for raw, *violation in collect_rows(
        violations_df.select("raw", "pointer", "keyword", "category")
    ):
        actual[raw].append(tuple(violation))
    assert actual == cases


def test_routes_feed_with_more_than_100_fields(spark):
    field_names = [f"k{n}" for n in range(120)]
    json_schema = {
        "required": field_names,
        "properties": dict.fromkeys(field_names, {"type": "integer", "maximum": 119}),
    }
    avro_schema = {
        "type": "record",
        "name": "wide",
        "fields": [{"name": name, "type": "int"} for name in field_names],
    }
    wide_feed = Feed(
        Record.parse(json.dumps(avro_schema)),
        InputSchema.parse(json.dumps(json_schema)),
    )
    valid_record = {name: n for n, name in enumerate(field_names)}
    lines_df = create_lines_df(
        spark,
        map(
            json.dumps,
            [
                valid_record,
                {**valid_record, "nested": []},
                {**valid_record, "k110": 120},
            ],
        ),
    ).coalesce(1)
    routed_df = route(lines_df, wide_feed).select(
        "status", "record", "violations.pointer"
    )
    assert collect_rows(routed_df) == [("ok", valid_record, None)] * 2 + [
        ("invalid", {**valid_record, "k110": 120}, ["/k110"])
    ]


LITERALS = [
    *SCALARS,
    *(
        "false",
        "-2.9",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "0.99999999999999999999",
        "3.4028235e38",
        "3.5e38",
        "1e400",
        "1e-400",
        "-0",
        "1" * 50,
        "[]",
        "{}",
    ),
    *(
        '"-2.9"',
        '"1e3"',
        '" 1"',
        '"1\\n"',
        '"01"',
        '"NaN"',
        '"true"',
        '"null"',
        '"1d"',
        '"\\u0031"',
    ),
]


@pytest.mark.parametrize(
    "field",
    [
        {"type": "string", "default": "it's ${none}\\"},
        {"type": "int"},
        {"type": ["null", "long"], "default": None},
        {"type": "float", "default": 1.5},
        {"type": ["double", "null"]},
        {"type": "boolean", "default": False},
    ],
    ids=str,
)
def test_field_conversion_matches_reference_model(spark, field):
    field = {"name": "a", **field}
    record = Record.parse(
        json.dumps({"type": "record", "name": "r", "fields": [field]})
    )
    lines_df = create_lines_df(
        spark, ["{}", "[]", "{", *(f'{{"a": {literal}}}' for literal in LITERALS)]
    )
    conformed_df = conform(parse_lines(lines_df, record.names), record)
    for raw, value, failed_field in collect_rows(
        conformed_df.select("raw", "record.a", "misfit.field")
    ):
        document = model.parse(raw)
        if not isinstance(document, dict):
            assert failed_field == "", raw
        elif (
            expected := model.convert_avro_field(field, document)
        ) is model.UNCONVERTIBLE:
            assert failed_field == "a", raw
        else:
            assert (value, failed_field) == (expected, None), raw
