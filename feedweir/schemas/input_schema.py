"""Input schemas: the supported subset of JSON Schema draft 4, validated before any data is read."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter
from typing import Any
from urllib.parse import unquote

from feedweir.functions import decimals, json_tokens
from feedweir.schemas import patterns
from feedweir.schemas.documents import SchemaError, is_integer, is_number, load_object

# Limits on subschema count and nesting depth, with every $ref inlined, for compiling to a single Spark expression.
_MAX_EXPRESSION_SUBSCHEMAS = 1000
_MAX_EXPRESSION_DEPTH = 12


class Rules(dict[str, Any]):
    """A subschema with every ``$ref`` resolved. ``location`` is its JSON pointer within the schema."""

    location = ""


@dataclass(frozen=True)
class InputSchema:
    """A validated input schema. ``is_expression`` selects the evaluation strategy and never affects the results."""

    text: str
    rules: Rules = field(repr=False, compare=False)
    is_expression: bool = True

    @classmethod
    def parse(cls, text: str) -> InputSchema:
        """Parse a JSON Schema, raising ``SchemaError`` if it is malformed or uses an unsupported keyword."""
        rules = link_subschemas(load_object(text), _check_keywords)[""]
        return cls(text, rules, _within_expression_limits(rules))

    @property
    def properties(self) -> dict[str, Rules]:
        return self.rules.get("properties", {})

    @property
    def required(self) -> list[str]:
        return self.rules.get("required", [])

    @property
    def keys(self) -> list[str | None]:
        """The top-level keys the parser must extract for the expression, or ``[None]`` if the whole line is needed."""
        return (
            list(dict.fromkeys(_referenced_keys(self.rules)))
            if self.is_expression
            else [None]
        )


ACCEPT_ALL_SCHEMA = InputSchema("{}", Rules())


def pointer_step(key: str) -> str:
    return "/" + key.replace("~", "~0").replace("/", "~1")


def branches_of(rules: Rules) -> Iterator[tuple[str, list[Rules]]]:
    """Yield each combinator keyword in ``rules`` with its subschemas."""
    yield from (
        (keyword, rules[keyword])
        for keyword in ("allOf", "anyOf", "oneOf")
        if keyword in rules
    )
    if "not" in rules:
        yield "not", [rules["not"]]


def link_subschemas(
    document: dict, validate: Callable[[Any, str], None] | None = None
) -> dict[str, Rules]:
    """Map each subschema's location to its resolved rules. Each ``$ref`` target is built once and shared."""
    nodes = {}
    dependencies = {}
    pending = [("", document)]
    while pending:
        location, node = pending.pop()
        if location not in nodes:
            if validate:
                validate(node, f"#{location}")
            children = [
                *_children(node, location),
                *([_resolve_ref(document, node, location)] if "$ref" in node else []),
            ]
            nodes[location], dependencies[location] = node, [
                path for path, _ in children
            ]
            pending += children
    try:
        order = list(TopologicalSorter(dependencies).static_order())
    except CycleError as cycle:
        raise SchemaError(
            f"#{min(cycle.args[1], key=len)}: $ref is recursive"
        ) from None

    linked: dict[str, Rules] = {}
    for location in order:
        # Draft 4 ignores sibling keywords of a $ref.
        node = nodes[location]
        linked[location] = (
            linked[dependencies[location][-1]]
            if "$ref" in node
            else _with_children(node, location, linked)
        )
    return linked


def _within_expression_limits(root: Rules) -> bool:
    pending = [(root, 0)]
    for _ in range(_MAX_EXPRESSION_SUBSCHEMAS):
        rules, depth = pending.pop()
        divisor_too_long = (
            len(decimals.decompose_decimal(rules.get("multipleOf", 1)).digits)
            > decimals.MAX_DIVISOR_DIGITS
        )
        if (
            depth > _MAX_EXPRESSION_DEPTH
            or divisor_too_long
            or patterns.may_overflow_stack(rules.get("pattern", ""))
        ):
            return False
        pending += [
            (child, depth + 1)
            for path, child in _children(rules, "")
            if not path.startswith("/definitions")
        ]
        if not pending:
            return True
    return False


def _referenced_keys(rules: Rules) -> Iterator[str]:
    yield from rules.get("properties", {})
    yield from rules.get("required", [])
    for _, branches in branches_of(rules):
        for branch in branches:
            yield from _referenced_keys(branch)


def _equality_key(value: Any) -> Hashable:
    """Return a hashable key with JSON equality semantics. Python equality would treat ``true`` as 1."""
    if isinstance(value, dict):
        return frozenset((key, _equality_key(member)) for key, member in value.items())
    if isinstance(value, list):
        return ("array", *map(_equality_key, value))
    return isinstance(value, bool), value


def _is_unique_list_of(value: Any, is_valid: Callable[[Any], bool]) -> bool:
    return (
        isinstance(value, list)
        and all(map(is_valid, value))
        and 0 < len(value) == len({*map(_equality_key, value)})
    )


def _is_type(value: Any) -> bool:
    return value in json_tokens.TYPES


_STRING = ("a string", lambda value: isinstance(value, str))
_BOOLEAN = ("true or false", lambda value: isinstance(value, bool))
_COUNT = ("an integer from 0", lambda value: is_integer(value) and value >= 0)
_SCHEMA = ("a single schema", lambda value: isinstance(value, dict))
_SCHEMA_LIST = (
    "a non-empty array of schemas",
    lambda value: isinstance(value, list) and bool(value),
)
_SCHEMA_MAP = ("an object of schemas", lambda value: isinstance(value, dict))

# Maps each supported keyword to a description of its expected value and a validation predicate.
_KEYWORDS: dict[str, tuple[str, Callable[[Any], bool]]] = {
    "type": (
        "a JSON type or an array of distinct types",
        lambda v: _is_type(v) or _is_unique_list_of(v, _is_type),
    ),
    "enum": (
        "a non-empty array of distinct values",
        lambda v: _is_unique_list_of(v, lambda _: True),
    ),
    "minimum": ("a number", is_number),
    "maximum": ("a number", is_number),
    "exclusiveMinimum": _BOOLEAN,
    "exclusiveMaximum": _BOOLEAN,
    "multipleOf": ("a positive number", lambda v: is_number(v) and v > 0),
    "pattern": (
        "a regular expression",
        lambda v: isinstance(v, str) and patterns.compiles(v),
    ),
    "minLength": _COUNT,
    "maxLength": _COUNT,
    "required": (
        "a non-empty array of distinct strings",
        lambda v: _is_unique_list_of(v, lambda key: isinstance(key, str)),
    ),
    "properties": _SCHEMA_MAP,
    "additionalProperties": _BOOLEAN,
    "minProperties": _COUNT,
    "maxProperties": _COUNT,
    "items": _SCHEMA,
    "minItems": _COUNT,
    "maxItems": _COUNT,
    "uniqueItems": _BOOLEAN,
    "allOf": _SCHEMA_LIST,
    "anyOf": _SCHEMA_LIST,
    "oneOf": _SCHEMA_LIST,
    "not": _SCHEMA,
    "definitions": _SCHEMA_MAP,
    "$ref": (
        "local, starting with #",
        lambda v: isinstance(v, str) and v.startswith("#"),
    ),
    "$schema": _STRING,
    "title": _STRING,
    "description": _STRING,
    "default": ("any value", lambda _: True),
}
_KEYWORD_DEPENDENCIES = {"exclusiveMinimum": "minimum", "exclusiveMaximum": "maximum"}


def _children(node: dict, location: str) -> Iterator[tuple[str, Any]]:
    """Yield ``(location, subschema)`` for each direct child of ``node``."""
    for keyword, value in node.items():
        kind, path = _KEYWORDS[keyword], f"{location}/{keyword}"
        if kind is _SCHEMA:
            yield path, value
        elif kind is _SCHEMA_LIST:
            yield from ((f"{path}/{index}", child) for index, child in enumerate(value))
        elif kind is _SCHEMA_MAP:
            yield from (
                (path + pointer_step(key), child) for key, child in value.items()
            )


def _with_children(node: dict, location: str, linked: dict[str, Rules]) -> Rules:
    rules = Rules(node)
    rules.location = location
    for keyword, value in node.items():
        kind, path = _KEYWORDS[keyword], f"{location}/{keyword}"
        if kind is _SCHEMA:
            rules[keyword] = linked[path]
        elif kind is _SCHEMA_LIST:
            rules[keyword] = [linked[f"{path}/{index}"] for index in range(len(value))]
        elif kind is _SCHEMA_MAP:
            rules[keyword] = {key: linked[path + pointer_step(key)] for key in value}
    return rules


def _resolve_ref(document: dict, node: dict, location: str) -> tuple[str, Any]:
    anchor, *segments = unquote(node["$ref"]).split("/")
    keys = [segment.replace("~1", "/").replace("~0", "~") for segment in segments]
    target = document if anchor == "#" else None
    for key in keys:
        if isinstance(target, list):
            target = {str(index): item for index, item in enumerate(target)}
        target = target.get(key) if isinstance(target, dict) else None
    if target is None:
        raise SchemaError(f"#{location}: $ref {node['$ref']!r} points at nothing")
    return "".join(map(pointer_step, keys)), target


def _check_keywords(node: Any, where: str) -> None:
    if not isinstance(node, dict):
        raise SchemaError(f"{where}: a schema must be a JSON object")
    for keyword, value in node.items():
        if keyword not in _KEYWORDS:
            raise SchemaError(f"{where}: keyword {keyword!r} is not supported")
        expected, is_valid = _KEYWORDS[keyword]
        if not is_valid(value):
            raise SchemaError(f"{where}: {keyword} must be {expected}")
        if (
            keyword in _KEYWORD_DEPENDENCIES
            and _KEYWORD_DEPENDENCIES[keyword] not in node
        ):
            raise SchemaError(
                f"{where}: {keyword} needs {_KEYWORD_DEPENDENCIES[keyword]}"
            )
