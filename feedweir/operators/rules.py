"""Compile JSON Schema keywords to Spark SQL predicates on parsed lines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import NamedTuple

from feedweir.functions import decimals, json_tokens
from feedweir.functions.sql import (
    all_of,
    any_of,
    let,
    quote,
    string_array,
    struct,
    fresh_variable,
)
from feedweir.operators.parse import ROOT_TOKEN, token_column
from feedweir.schemas import patterns
from feedweir.schemas.documents import dump
from feedweir.schemas.input_schema import Rules, branches_of, pointer_step

# ``pointer`` locates the value within the line; ``schema_pointer`` locates the subschema that contains the keyword.
VIOLATION_FIELDS = (
    "pointer",
    "keyword",
    "message",
    "expected",
    "found",
    "schema_pointer",
)
VIOLATION_TYPE = (
    "STRUCT<" + ", ".join(f"{name}: STRING" for name in VIOLATION_FIELDS) + ">"
)
NO_VIOLATIONS = f"CAST(array() AS ARRAY<{VIOLATION_TYPE}>)"

_OBJECT_KEYWORDS = {
    "required",
    "properties",
    "additionalProperties",
    "minProperties",
    "maxProperties",
}
_ARRAY_KEYWORDS = {"items", "minItems", "maxItems", "uniqueItems"}


@dataclass(frozen=True)
class ValueRef:
    """SQL expressions for a value that is present in a line and for its JSON pointer."""

    token: str
    pointer: str
    members: str = "NULL"
    items: str = "NULL"

    def has_type(self, name: str) -> str:
        return json_tokens.has_type(self.token, name)

    def type_name(self) -> str:
        return json_tokens.type_of(self.token)

    def member(self, key: str) -> str:
        return f"{self.members}[{quote(json_tokens.stored_key(key))}]"

    def keys(self) -> str:
        return f"map_keys({self.members})"

    def with_members(self, body: Callable[[ValueRef], str]) -> str:
        return let(
            json_tokens.members(self.token),
            lambda members: body(replace(self, members=members)),
        )

    def with_items(self, body: Callable[[ValueRef], str]) -> str:
        return let(
            json_tokens.items(self.token),
            lambda items: body(replace(self, items=items)),
        )

    def normal_form(self) -> str:
        return json_tokens.normal_form(self.token)

    def child(self, key: str) -> ValueRef:
        return ValueRef(
            self.member(key), f"{self.pointer} || {quote(pointer_step(key))}"
        )

    def missing_keys(self, required: Iterable[str]) -> str:
        missing = ", ".join(
            f"IF({self.member(key)} IS NULL, {quote(key)}, NULL)"
            for key in sorted(required)
        )
        return f"array_compact(CAST(array({missing}) AS ARRAY<STRING>))"

    def undeclared_keys(self, declared: Iterable[str]) -> str:
        key_variants = sorted(
            {
                variant
                for key in declared
                for variant in (key, json_tokens.stored_key(key))
            }
        )
        return f"sort_array(array_except({self.keys()}, {string_array(key_variants)}))"


class _RootRef(ValueRef):
    """A line's root value. Its type, keys and members are columns, so an object's ``token`` is only a placeholder."""

    def has_type(self, name: str) -> str:
        return (
            "(root_type IN ('integer', 'number'))"
            if name == "number"
            else f"(root_type = '{name}')"
        )

    def type_name(self) -> str:
        return "root_type"

    def member(self, key: str) -> str:
        return token_column(key)

    def keys(self) -> str:
        return "root_keys"

    def with_members(self, body: Callable[[ValueRef], str]) -> str:
        return body(self)

    def normal_form(self) -> str:
        return let(ROOT_TOKEN, json_tokens.normal_form)


ROOT = _RootRef("coalesce(root_token, '{}')", "''")


class Check(NamedTuple):
    """A keyword check on one value, with SQL for the failure condition (``fails``) and the actual value (``found``)."""

    keyword: str
    fails: str
    found: str

    def if_failed(self, rules: Rules, ref: ValueRef, otherwise: str = "array()") -> str:
        """Return SQL for an array containing this check's violation if it fails, or ``otherwise`` if it passes."""
        literals = map(quote, [self.keyword, *describe_violation(self.keyword, rules)])
        values = [
            ref.pointer,
            *literals,
            f"string({self.found})",
            quote(rules.location),
        ]
        return f"IF({self.fails}, array({struct(dict(zip(VIOLATION_FIELDS, values)))}), {otherwise})"


def describe_violation(keyword: str, rules: Rules) -> tuple[str, str]:
    """Return the ``message`` and ``expected`` fields for a violation of ``keyword``."""
    value = rules[keyword]
    match keyword:
        case "type":
            return "value has the wrong type", " or ".join(allowed_types(rules))
        case "minimum" | "maximum":
            operator = next(
                operator for name, operator, _ in bounds(rules) if name == keyword
            )
            return f"number is beyond the {keyword}", f"{operator} {value}"
        case "multipleOf":
            return "number is off the step", f"a multiple of {value}"
        case "pattern":
            return "string does not match the pattern", value
        case "required":
            return "object lacks required keys", dump(value)
        case "additionalProperties":
            return "object has undeclared keys", dump(list(rules.get("properties", {})))
        case "uniqueItems":
            return "array has repeated items", "no repeats"
        case "enum":
            return "value is not among those allowed", dump(value)
        case "allOf" | "anyOf" | "oneOf" | "not":
            expected = {
                "allOf": "all",
                "anyOf": "at least one",
                "oneOf": "exactly one",
                "not": "none",
            }
            return "value satisfies the wrong number of subschemas", expected[keyword]
    quantifier, operator = (
        ("few", ">=") if keyword.startswith("min") else ("many", "<=")
    )
    unit = {"Length": "characters", "Properties": "keys", "Items": "items"}[keyword[3:]]
    return f"value has too {quantifier} {unit}", f"{operator} {value}"


def passes(rules: Rules, ref: ValueRef = ROOT) -> str:
    """Return SQL for whether the value is valid. Short-circuits on the first failure and collects no violations."""

    def build_conditions(bound_ref: ValueRef) -> Iterator[str]:
        for check in _value_checks(rules, bound_ref):
            yield f"NOT ({check.fails})"
        for key, subschema in rules.get("properties", {}).items():
            yield f"({bound_ref.member(key)} IS NULL OR {passes(subschema, bound_ref.child(key))})"
        if "items" in rules:
            item = fresh_variable()
            item_sql = passes(rules["items"], ValueRef(item, bound_ref.pointer))
            yield f"coalesce(forall({bound_ref.items}, {item} -> {item_sql}), true)"

    predicate = _bind_container(
        rules, ref, lambda bound_ref: all_of(build_conditions(bound_ref))
    )
    return (
        f"IF({_type_check(rules, ref).fails}, false, {predicate})"
        if "type" in rules
        else predicate
    )


def violations(rules: Rules, ref: ValueRef = ROOT, type_hides: bool = True) -> str:
    """Return SQL for the array of the value's violations, with members ordered by key and items by index.

    A container's own violations suppress those of its children. With ``type_hides``, a type
    mismatch is the only violation reported for that value.
    """

    def build_child_violations(bound_ref: ValueRef) -> Iterator[str]:
        for key, subschema in sorted(rules.get("properties", {}).items()):
            yield f"IF({bound_ref.member(key)} IS NULL, array(), {violations(subschema, bound_ref.child(key), type_hides)})"
        if "items" in rules:
            item, index = fresh_variable(), fresh_variable()
            item_sql = violations(
                rules["items"],
                ValueRef(item, f"{bound_ref.pointer} || '/' || string({index})"),
                type_hides,
            )
            yield f"coalesce(flatten(transform({bound_ref.items}, ({item}, {index}) -> {item_sql})), array())"

    def build_checks(bound_ref: ValueRef) -> Iterable[Check]:
        if type_hides or "type" not in rules:
            return _value_checks(rules, bound_ref)
        return [
            _type_check(rules, bound_ref),
            *_value_checks(Rules(rules, type=json_tokens.TYPES), bound_ref),
        ]

    def build_violations(bound_ref: ValueRef) -> str:
        direct = [
            check.if_failed(rules, bound_ref) for check in build_checks(bound_ref)
        ]
        nested = list(build_child_violations(bound_ref))
        if direct and nested:
            return let(
                _concat_violations(direct),
                lambda errors: f"IF(size({errors}) > 0, {errors}, {_concat_violations(nested)})",
            )
        return _concat_violations(direct + nested)

    violations_expr = _bind_container(rules, ref, build_violations)
    return (
        _type_check(rules, ref).if_failed(rules, ref, violations_expr)
        if type_hides and "type" in rules
        else violations_expr
    )


def allowed_types(rules: Rules) -> list[str]:
    declared = rules.get("type", json_tokens.TYPES)
    return [declared] if isinstance(declared, str) else list(declared)


def bounds(rules: Rules) -> Iterator[tuple[str, str, Decimal | int]]:
    """Yield (keyword, operator, bound) for each comparison that a valid number must satisfy."""
    for keyword, exclusive, operator in (
        ("minimum", "exclusiveMinimum", ">"),
        ("maximum", "exclusiveMaximum", "<"),
    ):
        if keyword in rules:
            yield keyword, operator if rules.get(exclusive) else f"{operator}=", rules[
                keyword
            ]


def _concat_violations(arrays: list[str]) -> str:
    return f"concat({', '.join(arrays)})" if arrays else NO_VIOLATIONS


def _bind_container(
    rules: Rules, ref: ValueRef, body: Callable[[ValueRef], str]
) -> str:
    """Parse a container once and bind its members or items for all rules that need them."""

    def with_items(bound_ref: ValueRef) -> str:
        return (
            bound_ref.with_items(body)
            if rules.keys() & _ARRAY_KEYWORDS
            else body(bound_ref)
        )

    return (
        ref.with_members(with_items)
        if rules.keys() & _OBJECT_KEYWORDS
        else with_items(ref)
    )


def _type_check(rules: Rules, ref: ValueRef) -> Check:
    return Check(
        "type",
        f"NOT {any_of(map(ref.has_type, allowed_types(rules)))}",
        ref.type_name(),
    )


def _value_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    """Yield the checks for a value that has passed ``type``. Type-specific keywords ignore values of other types."""
    check_builders = {
        "number": _number_checks,
        "string": _string_checks,
        "object": _object_checks,
        "array": _array_checks,
    }
    possible_types = {
        name.replace("integer", "number") for name in allowed_types(rules)
    }
    for type_name, build_checks in check_builders.items():
        for check in build_checks(rules, ref):
            guarded = f"IF({ref.has_type(type_name)}, {check.fails}, false)"
            yield (
                check
                if possible_types == {type_name}
                else check._replace(fails=guarded)
            )
    yield from _enum_checks(rules, ref)
    yield from _combinator_checks(rules, ref)


def _number_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    for keyword, operator, bound in bounds(rules):
        yield Check(
            keyword, f"NOT {decimals.compare(ref.token, operator, bound)}", ref.token
        )
    if "multipleOf" in rules:
        yield Check(
            "multipleOf",
            f"NOT {decimals.is_multiple(ref.token, rules['multipleOf'])}",
            ref.token,
        )


def _string_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    text = json_tokens.unquote_token(ref.token)
    if "pattern" in rules:
        yield Check(
            "pattern",
            f"{text} NOT RLIKE {quote(patterns.to_java(rules['pattern']))}",
            text,
        )
    yield from _size_checks(rules, "Length", f"(length({ref.token}) - 2)")


def _object_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    if required := rules.get("required"):
        fails = any_of(f"{ref.member(key)} IS NULL" for key in required)
        yield Check(
            "required", fails, f"'missing ' || to_json({ref.missing_keys(required)})"
        )
    if rules.get("additionalProperties") is False:
        extra = ref.undeclared_keys(rules.get("properties", {}))
        yield Check("additionalProperties", f"size({extra}) > 0", f"to_json({extra})")
    yield from _size_checks(rules, "Properties", f"size({ref.keys()})")


def _array_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    yield from _size_checks(rules, "Items", f"size({ref.items})")
    if rules.get("uniqueItems"):
        item = fresh_variable()
        distinct = f"array_distinct(transform({ref.items}, {item} -> {json_tokens.normal_form(item)}))"
        n_duplicates = f"(size({ref.items}) - size({distinct}))"
        yield Check(
            "uniqueItems", f"size({ref.items}) > 1 AND {n_duplicates} > 0", n_duplicates
        )


def _size_checks(rules: Rules, suffix: str, size: str) -> Iterator[Check]:
    for keyword, operator in ((f"min{suffix}", ">="), (f"max{suffix}", "<=")):
        if keyword in rules:
            # Cap the limit: sizes are 32-bit, but a schema may specify a value too large for a SQL literal.
            yield Check(
                keyword, f"NOT {size} {operator} {min(rules[keyword], 2**32)}", size
            )


def _enum_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    if "enum" in rules:
        options = rules["enum"]
        # Only numbers and containers have multiple representations and need normalizing.
        skip_normalization = all(
            isinstance(option, str | bool | None) for option in options
        )
        value = ref.token if skip_normalization else ref.normal_form()
        fails = (
            f"{value} NOT IN ({', '.join(map(json_tokens.normal_form_of, options))})"
        )
        found = f"IF({ref.has_type('object')} OR {ref.has_type('array')}, {ref.type_name()}, {ref.token})"
        yield Check("enum", fails, found)


def _combinator_checks(rules: Rules, ref: ValueRef) -> Iterator[Check]:
    for keyword, branches in branches_of(rules):
        branch_predicates = [passes(branch, ref) for branch in branches]
        predicate_by_keyword = {
            "allOf": all_of(branch_predicates),
            "anyOf": any_of(branch_predicates),
            "oneOf": f"({_count_true(branch_predicates)} = 1)",
            "not": f"(NOT {any_of(branch_predicates)})",
        }
        yield Check(
            keyword,
            f"NOT {predicate_by_keyword[keyword]}",
            _count_true(branch_predicates),
        )


def _count_true(conditions: Iterable[str]) -> str:
    return "(" + " + ".join(f"int({condition})" for condition in conditions) + ")"
