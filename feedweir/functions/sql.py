"""Helpers for building Spark SQL expression strings.

Schemas are supplied at runtime and compile to expressions with hundreds of nodes. A SQL string
reaches the JVM in one Py4J call, whereas ``Column`` objects need several calls per node.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Mapping

# Characters that would end a literal, start an escape or trigger ${variable} substitution.
_UNSAFE_CHARS = re.compile(r"['\x00-\x1f\ud800-\udfff]|\$(?=\{)")
_variable_counter = itertools.count()


def quote(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = _UNSAFE_CHARS.sub(
        lambda match: f"\\u{ord(match[0]):04x}", text.replace("\\", "\\\\")
    )
    return f"'{escaped}'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_array(texts: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(quote, texts))}) AS ARRAY<STRING>)"


def double_array(numbers: Iterable[float]) -> str:
    return (
        "CAST(array("
        + ", ".join(f"{number!r}D" for number in numbers)
        + ") AS ARRAY<DOUBLE>)"
    )


def struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{quote(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return "(" + (" AND ".join(conditions) or "true") + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def fresh_variable() -> str:
    """Generate a unique lambda variable name to avoid shadowing."""
    return f"_v{next(_variable_counter)}"


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind ``value`` to a variable so it is evaluated once, however often ``body`` references it."""
    name = fresh_variable()
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def without_codegen(expression: str) -> str:
    """Exclude a large, rarely evaluated expression from code generation.

    Spark interprets lambda bodies, so wrapping the expression in one keeps the generated hot path
    small enough for the JVM to compile, regardless of schema size.
    """
    return let("true", lambda _: expression)


def pushdown_barrier(expression: str) -> str:
    """Prevent predicate pushdown from duplicating an expensive column expression.

    Spark pushes a filter below a projection by inlining the projected expression at every reference
    in the filter, which would parse a line once per rule. Non-deterministic columns are exempt, so
    this acts as ``asNondeterministic()`` for built-in functions. The value is unchanged, and the
    column is still pruned when unused.
    """
    return f"IF(spark_partition_id() >= 0, {expression}, NULL)"
