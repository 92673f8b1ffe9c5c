"""JSON parsing and serialization for schema files."""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any


class SchemaError(ValueError):
    """Raised when a schema is invalid or unsupported."""


def load_object(text: str) -> dict[str, Any]:
    """Parse a strict JSON object, reading floating-point literals as exact decimals."""
    try:
        document = json.loads(
            text, parse_float=Decimal, parse_constant=_reject_constant
        )
    except (ValueError, ArithmeticError, RecursionError) as error:
        raise SchemaError(f"not well-formed JSON: {error}") from error
    if not isinstance(document, dict):
        raise SchemaError("a schema must be a JSON object")
    return document


def dump(value: Any) -> str:
    """Serialize a value parsed by ``load_object`` back to JSON."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(f"{dump(key)}: {dump(member)}" for key, member in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(dump, value)) + "]"
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def is_integer(value: Any) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def is_number(value: Any) -> bool:
    return is_integer(value) or isinstance(value, Decimal)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
