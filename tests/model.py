"""Plain Python reference implementation of per-value parsing, validation and conversion, for verifying Spark output."""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction
from functools import reduce

import numpy as np

MALFORMED = object()
UNCONVERTIBLE = object()
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")


class IntegerLiteral(int):
    """An integer that preserves its source text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(
    parse_int=IntegerLiteral, parse_float=Fraction, parse_constant=_reject_constant
)
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    IntegerLiteral: "integer",
    Fraction: "number",
    bool: "boolean",
}


def parse(raw: str):
    text = raw.lstrip(" \t\r\n")
    try:
        value, end = _DECODER.raw_decode(text)
    except ValueError:
        return MALFORMED
    return value if text[0] in '{["' or text[end : end + 1] in " \t" else MALFORMED


def get_json_type(value) -> str | None:
    return None if value is MALFORMED else _JSON_TYPE_NAMES.get(type(value), "null")


def same(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def violations(
    schema: dict, value, pointer: str = "", root: dict | None = None
) -> list[tuple[str, str]]:
    """Return a ``(pointer, keyword)`` pair for each schema violation. The schema must come from ``parse``."""
    root = root or schema
    if "$ref" in schema:
        target = root
        for token in schema["$ref"].split("/")[1:]:
            target = target[token]
        return violations(target, value, pointer, root)

    json_type = get_json_type(value)
    allowed_types = schema.get("type", json_type)
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if json_type not in allowed_types and not (
        json_type == "integer" and "number" in allowed_types
    ):
        return [(pointer, "type")]
    if direct_violations := [
        (pointer, keyword)
        for keyword in schema
        if _violates_keyword(schema, keyword, value, root)
    ]:
        return direct_violations

    nested_violations = []
    if json_type == "object":
        for key in sorted(schema.get("properties", {}).keys() & value.keys()):
            nested_violations += violations(
                schema["properties"][key],
                value[key],
                f"{pointer}/{escape_pointer_token(key)}",
                root,
            )
    if json_type == "array" and "items" in schema:
        for index, item in enumerate(value):
            nested_violations += violations(
                schema["items"], item, f"{pointer}/{index}", root
            )
    return nested_violations


def find_failed_rules(
    schema: dict, value, schema_path: str = "", root: dict | None = None
) -> list[tuple[str, str]]:
    """Return the schema path and keyword of each violation. A type mismatch does not suppress other keywords."""
    root = root or schema
    if "$ref" in schema:
        target = reduce(dict.get, schema["$ref"].split("/")[1:], root)
        return find_failed_rules(target, value, schema["$ref"][1:], root)
    type_mismatch = "type" in schema and violations({"type": schema["type"]}, value)
    if failed_keywords := [
        name
        for name in schema
        if (type_mismatch and name == "type")
        or _violates_keyword(schema, name, value, root)
    ]:
        return [(schema_path, name) for name in failed_keywords]
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        children = [
            (properties[key], value[key], f"/properties/{escape_pointer_token(key)}")
            for key in properties.keys() & value.keys()
        ]
    else:
        children = (
            [(schema.get("items", {}), item, "/items") for item in value]
            if isinstance(value, list)
            else []
        )
    return [
        rule
        for subschema, child, subpath in children
        for rule in find_failed_rules(subschema, child, schema_path + subpath, root)
    ]


def escape_pointer_token(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _violates_keyword(schema, keyword, value, root) -> bool:
    rule = schema[keyword]
    if keyword in ("allOf", "anyOf", "oneOf", "not"):
        matches = [
            not violations(branch, value, "", root)
            for branch in ([rule] if keyword == "not" else rule)
        ]
        return not {
            "allOf": all(matches),
            "anyOf": any(matches),
            "oneOf": sum(matches) == 1,
            "not": not any(matches),
        }[keyword]
    match get_json_type(value), keyword:
        case _, "enum":
            return not any(same(value, option) for option in rule)
        case "integer" | "number", "minimum":
            return value < rule or (
                value == rule and schema.get("exclusiveMinimum", False)
            )
        case "integer" | "number", "maximum":
            return value > rule or (
                value == rule and schema.get("exclusiveMaximum", False)
            )
        case "integer" | "number", "multipleOf":
            return value % rule != 0
        case "string", "pattern":
            return not re.search(re.sub(r"\$$", r"\\Z", rule), value, re.ASCII)
        case (
            ("string", "minLength")
            | ("array", "minItems")
            | ("object", "minProperties")
        ):
            return len(value) < rule
        case (
            ("string", "maxLength")
            | ("array", "maxItems")
            | ("object", "maxProperties")
        ):
            return len(value) > rule
        case "array", "uniqueItems":
            return rule and any(
                same(a, b) for index, a in enumerate(value) for b in value[:index]
            )
        case "object", "required":
            return not set(rule) <= value.keys()
        case "object", "additionalProperties":
            return not rule and not value.keys() <= schema.get("properties", {}).keys()
    return False


def convert_avro_field(field: dict, document: dict):
    """Convert one field of a JSON object to its Avro type, or return ``UNCONVERTIBLE``."""
    branches = field["type"] if isinstance(field["type"], list) else [field["type"]]
    if field["name"] not in document:
        return field.get("default", UNCONVERTIBLE)
    value = document[field["name"]]
    if value is None:
        return None if "null" in branches else UNCONVERTIBLE
    (target_type,) = set(branches) - {"null"}
    if target_type == "boolean":
        return value if isinstance(value, bool) else UNCONVERTIBLE
    if target_type == "string":
        formatters = {
            "string": str,
            "integer": lambda number: number.text,
            "boolean": json.dumps,
        }
        return (
            formatters[get_json_type(value)](value)
            if get_json_type(value) in formatters
            else UNCONVERTIBLE
        )

    if isinstance(value, str) and NUMBER_PATTERN.fullmatch(value):
        value = Fraction(value)
    if not isinstance(value, int | Fraction):
        return UNCONVERTIBLE
    if target_type in ("int", "long"):
        limit = 2 ** (31 if target_type == "int" else 63)
        return int(value) if -limit <= int(value) < limit else UNCONVERTIBLE
    with np.errstate(over="ignore"):
        try:
            narrowed = (
                float(np.float32(float(value)))
                if target_type == "float"
                else float(value)
            )
        except OverflowError:
            return UNCONVERTIBLE
    return narrowed if math.isfinite(narrowed) else UNCONVERTIBLE
