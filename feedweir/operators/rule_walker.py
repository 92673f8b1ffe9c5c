"""Python fallback for ``operators.rules``, for the few schemas that cannot compile to a single Spark expression.

These schemas are very large or deeply nested once their ``$ref`` targets are inlined, have a ``multipleOf`` that
Spark's decimals cannot represent, or have a pattern that could overflow the JVM stack. Their rules are interpreted
on Arrow batches of the tokens produced by Spark's parser. Each subschema is evaluated once per value, without
recursion. Both implementations report the same violations.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Generator, Iterator
from decimal import Decimal
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from feedweir.functions import decimals, json_tokens
from feedweir.operators.rules import (
    VIOLATION_FIELDS,
    VIOLATION_TYPE,
    allowed_types,
    bounds,
    describe_violation,
)
from feedweir.schemas import InputSchema, patterns
from feedweir.schemas.documents import load_object
from feedweir.schemas.input_schema import (
    Rules,
    branches_of,
    link_subschemas,
    pointer_step,
)
from feedweir.session import add_package_to_worker_path

# A token, or an object or array of values.
_Value = str | dict | list
_Violations = list[tuple[str, ...]]

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_SIZE_SUFFIXES = {"string": "Length", "object": "Properties", "array": "Items"}


def interpreted_violations(
    schema: InputSchema, token: str, location: str = "", type_hides: bool = True
) -> str:
    """Register a UDF and return SQL for a token's violations of the subschema at ``location``; NULL for a NULL token."""
    spark = SparkSession.active()
    schema_text = schema.text
    result_type = pa.list_(pa.struct(dict.fromkeys(VIOLATION_FIELDS, pa.string())))

    def validate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = link_subschemas(load_object(schema_text))[location]
        for tokens in batches:
            yield pa.array(
                [
                    value and _walk(rules, value, type_hides)
                    for value in tokens.to_pylist()
                ],
                result_type,
            )

    udf_name = (
        "feedweir_violations_"
        + sha256(json.dumps([schema_text, location, type_hides]).encode()).hexdigest()[
            :16
        ]
    )
    add_package_to_worker_path(spark)
    spark.udf.register(
        udf_name, arrow_udf(validate_batches, f"ARRAY<{VIOLATION_TYPE}>")
    )
    return f"{udf_name}({token})"


def _walk(rules: Rules, token: str, type_hides: bool) -> _Violations:
    """Run the ``_evaluate_rules`` generators on an explicit stack, memoizing results by subschema and value."""
    parse_cache: dict[str, _Value] = {}
    result_cache: dict[tuple[int, int], _Violations] = {}
    stack, request, result = [], (rules, token), None
    while request or stack:
        if request:
            rules, value = request
            if isinstance(value, str):
                value = (
                    parse_cache[value]
                    if value in parse_cache
                    else parse_cache.setdefault(value, _parse_container(value))
                )
            cache_key = id(rules), id(value)
            if (result := result_cache.get(cache_key)) is None:
                stack.append((cache_key, _evaluate_rules(rules, value, type_hides)))
        try:
            request = stack[-1][1].send(result)
        except StopIteration as stop:
            request, result = None, result_cache.setdefault(stack.pop()[0], stop.value)
    return result


def _evaluate_rules(
    rules: Rules, value: _Value, type_hides: bool
) -> Generator[tuple[Rules, _Value], _Violations, _Violations]:
    """Yield (subschema, value) pairs for the caller to evaluate, then return this value's violations."""
    json_type = _type_of(value)
    expected_types = allowed_types(rules)
    failures = {}
    if json_type not in expected_types and not (
        json_type == "integer" and "number" in expected_types
    ):
        failures["type"] = json_type
    if not (failures and type_hides):
        failures.update(_value_failures(rules, value, json_type))
        for keyword, branches in branches_of(rules):
            n_passed = 0
            for branch in branches:
                n_passed += not (yield branch, value)
            expected_counts = {
                "allOf": len(branches),
                "anyOf": max(n_passed, 1),
                "oneOf": 1,
                "not": 0,
            }
            if n_passed != expected_counts[keyword]:
                failures[keyword] = n_passed
    if failures:
        return [
            ("", name, *describe_violation(name, rules), str(found), rules.location)
            for name, found in failures.items()
        ]

    children = []
    if json_type == "object":
        properties = rules.get("properties", {})
        children = [
            (pointer_step(key), properties[key], value[key])
            for key in sorted(value)
            if key in properties
        ]
    elif json_type == "array" and "items" in rules:
        children = [
            (f"/{index}", rules["items"], item) for index, item in enumerate(value)
        ]
    violations = []
    for prefix, *request in children:
        violations += [
            (prefix + pointer, *rest) for pointer, *rest in (yield tuple(request))
        ]
    return violations


def _value_failures(
    rules: Rules, value: _Value, json_type: str
) -> Iterator[tuple[str, object]]:
    """Yield (keyword, found) for each failing keyword that needs no subschema evaluation."""
    if json_type in ("integer", "number"):
        number = decimals.parse_decimal(value)
        yield from (
            (name, value)
            for name, op, bound in bounds(rules)
            if not _COMPARISONS[op](number, bound)
        )
        if "multipleOf" in rules and not decimals.divides(rules["multipleOf"], number):
            yield "multipleOf", value
    elif json_type == "string":
        if "pattern" in rules and not patterns.without_recursion(
            rules["pattern"]
        ).search(value[1:-1]):
            yield "pattern", value[1:-1]
    elif json_type == "object":
        if missing := set(rules.get("required", ())) - value.keys():
            yield "required", f"missing {_format_keys(missing)}"
        if rules.get("additionalProperties") is False and (
            extra := value.keys() - rules.get("properties", {}).keys()
        ):
            yield "additionalProperties", _format_keys(extra)

    if suffix := _SIZE_SUFFIXES.get(json_type):
        size = len(value) - 2 if json_type == "string" else len(value)
        if size < rules.get(f"min{suffix}", size):
            yield f"min{suffix}", size
        if size > rules.get(f"max{suffix}", size):
            yield f"max{suffix}", size
    if (
        json_type == "array"
        and rules.get("uniqueItems")
        and (n_duplicates := len(value) - len(set(map(_canonicalize, value))))
    ):
        yield "uniqueItems", n_duplicates
    if "enum" in rules and _canonicalize(value) not in map(
        _canonicalize, json_tokens.tokenize_constant(rules["enum"])
    ):
        yield "enum", value if isinstance(value, str) else json_type


def _parse_container(value: _Value) -> _Value:
    return json.loads(value) if isinstance(value, str) and value[0] in "{[" else value


def _type_of(value: _Value) -> str:
    if not isinstance(value, str):
        return "object" if isinstance(value, dict) else "array"
    return json_tokens.TYPE_BY_FIRST_CHARACTER.get(value[0]) or (
        "integer" if value.strip("-").isdigit() else "number"
    )


def _format_keys(keys: set[str]) -> str:
    return json.dumps(sorted(keys), ensure_ascii=False, separators=(",", ":"))


def _canonicalize(value: _Value) -> tuple[str | tuple | Decimal, ...]:
    """Return an equality key for a JSON value: its object keys, array lengths and scalars in a deterministic order."""
    parts, stack = [], [value]
    while stack:
        match value := _parse_container(stack.pop()):
            case dict():
                parts.append(tuple(sorted(value)))
                stack += [value[key] for key in parts[-1]]
            case list():
                parts.append((len(value),))
                stack += value
            case _:
                parts.append(
                    decimals.parse_decimal(value)
                    if _type_of(value) in ("integer", "number")
                    else value
                )
    return tuple(parts)
