"""Check that invalid or unsupported schemas are rejected with a reason before any input is read."""

import json

import pytest

from feedweir.functions.sql import quote
from feedweir.schemas import InputSchema, Record, SchemaError, patterns

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("", "well-formed"),
        ("{} {}", "well-formed"),
        ('{"minimum": NaN}', "well-formed"),
        ("true", "JSON object"),
        ('{"properties": {"a": true}}', "#/properties/a"),
        ('{"format": "date"}', "'format' is not supported"),
        ('{"definitions": {"unused": {"const": 1}}}', "'const' is not supported"),
        ('{"type": "any"}', "type must be"),
        ('{"type": ["null", "null"]}', "type must be"),
        ('{"type": [["null"]]}', "type must be"),
        ('{"required": []}', "required must be"),
        ('{"required": true}', "required must be"),
        ('{"enum": [1, 1.0]}', "enum must be"),
        ('{"minimum": true}', "minimum must be"),
        ('{"minimum": 1, "exclusiveMinimum": 1}', "exclusiveMinimum must be"),
        ('{"exclusiveMaximum": true}', "needs maximum"),
        ('{"multipleOf": 0}', "multipleOf must be"),
        ('{"minLength": 1.0}', "minLength must be"),
        ('{"maxItems": -1}', "maxItems must be"),
        ('{"pattern": "[a"}', "pattern must be"),
        ('{"items": [{}]}', "single schema"),
        ('{"additionalProperties": {}}', "true or false"),
        ('{"anyOf": []}', "anyOf must be"),
        ('{"$ref": "other.json#/a"}', "local"),
        ('{"$ref": "#/definitions/absent"}', "points at nothing"),
        ('{"items": {"$ref": "#"}}', "recursive"),
        (
            '{"definitions": {"a": {"$ref": "#/definitions/b"}, "b": {"not": {"$ref": "#/definitions/a"}}}}',
            "recursive",
        ),
    ],
)
def test_rejects_invalid_input_schema(text, reason):
    with pytest.raises(SchemaError, match=reason):
        InputSchema.parse(text)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        *(
            (pattern, True)
            for pattern in [
                r"^(\w|\s)*$",
                "(?:a+,)+?",
                "(a|b){2,}",
                "((a|b){20}c){20}",
                ".{0,50000}",
            ]
        ),
        *(
            (pattern, False)
            for pattern in [
                "[A-Z]{2,2}[0-9]{4,9}",
                "(a|b)?c*",
                r"\)*[)]+",
                "(a|b){1,3}",
            ]
        ),
    ],
)
def test_detects_patterns_that_may_overflow_stack(pattern, expected):
    assert patterns.may_overflow_stack(pattern) == expected


def test_property_names_and_values_are_not_parsed_as_keywords():
    text = '{"properties": {"format": {"enum": [1, true, {"$ref": "x"}], "default": {"const": 1}}, "$ref": {}}}'
    assert InputSchema.parse(text).keys == ["format", "$ref"]


def test_refs_resolve_escaped_pointers_and_ignore_sibling_keywords():
    schema = {
        "definitions": {"a/b c~": {"anyOf": [{"minimum": 1}]}},
        "properties": {"x": {"$ref": "#/definitions/a~1b%20c~0/anyOf/0", "maximum": 0}},
    }
    assert InputSchema.parse(json.dumps(schema)).properties == {"x": {"minimum": 1}}


def make_record_schema(*fields):
    return Record.parse(json.dumps({"type": "record", "name": "a.b", "fields": fields}))


@pytest.mark.parametrize(
    ("fields", "reason"),
    [
        ([{"name": "a", "type": "bytes"}], "not supported"),
        ([{"name": "a", "type": "null"}], "not supported"),
        ([{"name": "a", "type": ["int", "string"]}], "not supported"),
        ([{"name": "a", "type": ["null", "null", "int"]}], "not supported"),
        ([{"name": "a", "type": {"type": "map", "values": "int"}}], "not supported"),
        (
            [{"name": "a", "type": {"type": "int", "logicalType": "date"}}],
            "not supported",
        ),
        ([{"name": "a"}], "not supported"),
        ([{"name": "a b", "type": "int"}], "Avro name"),
        ([{"name": "a", "type": "int"}] * 2, "distinct"),
        ([{"name": "a", "type": "int", "default": None}], "default"),
        ([{"name": "a", "type": "int", "default": 2**31}], "default"),
        (["a"], "JSON object"),
    ],
)
def test_rejects_invalid_record_schema(fields, reason):
    with pytest.raises(SchemaError, match=reason):
        make_record_schema(*fields)


def test_record_converts_to_spark_schema():
    record = make_record_schema(
        {"name": "a", "type": {"type": "long"}},
        {"name": "b", "type": ["double", "null"]},
    )
    assert record.struct.simpleString() == "struct<a:bigint,b:double>"
    assert [field.nullable for field in record.struct] == [False, True]


def test_patterns_follow_ecma_262(spark):
    cases = [
        ("^a$", "a\n", False),
        ("a[$]", "a$", True),
        (r"a\$", "a$", True),
        ("^.$", "\u0085", True),
        ("^.$", "\u2028", False),
        (r"^\s$", "\u00a0", True),
        (r"^[^\s]$", "\u00a0", False),
        ("^[a[b]$", "[", True),
        ("^[a&&b]$", "&", True),
        ("^[^]$", "\n", True),
        ("[]", "a", False),
        (r"a\b", "aö", True),
        (r"\d", "１", False),
    ]
    match_exprs = [
        f"{quote(text)} RLIKE {quote(patterns.to_java(pattern))}"
        for pattern, text, _ in cases
    ]
    assert list(spark.range(1).selectExpr(*match_exprs).first()) == [
        expected for _, _, expected in cases
    ]
    assert all(
        bool(patterns.without_recursion(pattern).search(text)) == expected
        for pattern, text, expected in cases
    )
