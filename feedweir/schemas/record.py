"""Output schemas: flat Avro records that define the columns of a dataset."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedweir.functions.sql import quote
from feedweir.schemas.documents import (
    SchemaError,
    dump,
    is_integer,
    is_number,
    load_object,
)

# Maps each supported Avro type to its Spark type and a predicate that validates default values.
_PRIMITIVES = {
    "string": (StringType(), lambda value: isinstance(value, str)),
    "int": (
        IntegerType(),
        lambda value: is_integer(value) and -(2**31) <= value < 2**31,
    ),
    "long": (LongType(), lambda value: is_integer(value) and -(2**63) <= value < 2**63),
    "float": (FloatType(), is_number),
    "double": (DoubleType(), is_number),
    "boolean": (BooleanType(), lambda value: isinstance(value, bool)),
}
_NAME = r"[A-Za-z_][A-Za-z0-9_]*"


@dataclass(frozen=True)
class Field:
    """An output field. ``default`` is the SQL expression used for a missing key, or None if there is no default."""

    name: str
    data_type: DataType
    nullable: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Record:
    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, text: str) -> Record:
        """Parse an Avro schema, raising ``SchemaError`` unless all fields are supported primitives, nullable or not."""
        document = load_object(text)
        if document.get("type") != "record" or not isinstance(
            document.get("fields"), list
        ):
            raise SchemaError(
                "an output schema must be an Avro record with an array of fields"
            )
        _check_name(document.get("name"), rf"{_NAME}(\.{_NAME})*")
        record = cls(tuple(map(_parse_field, document["fields"])))
        if len(set(record.names)) < len(record.names):
            raise SchemaError("field names must be distinct")
        return record

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        """The record as a Spark schema.

        Defaults are attached as ``EXISTS_DEFAULT`` metadata for schema evolution: files written before
        a field was added are read with the field's default, while stored nulls are preserved.
        """
        return StructType(
            [
                StructField(
                    f.name,
                    f.data_type,
                    f.nullable,
                    {"EXISTS_DEFAULT": f.default} if f.default else None,
                )
                for f in self.fields
            ]
        )


def _check_name(name: Any, pattern: str) -> None:
    if not isinstance(name, str) or not re.fullmatch(pattern, name):
        raise SchemaError(f"{dump(name)} is not an Avro name")


def _parse_field(entry: Any) -> Field:
    if not isinstance(entry, dict):
        raise SchemaError("a field must be a JSON object")
    name = entry.get("name")
    avro_type = entry.get("type")
    _check_name(name, _NAME)

    branches = [
        _type_name(branch)
        for branch in (avro_type if isinstance(avro_type, list) else [avro_type])
    ]
    nullable = "null" in branches
    if nullable:
        branches.remove("null")
    if len(branches) != 1 or branches[0] not in _PRIMITIVES:
        raise SchemaError(f"field {name}: type {dump(avro_type)} is not supported")
    data_type, is_valid_default = _PRIMITIVES[branches[0]]

    if "default" not in entry:
        return Field(name, data_type, nullable)
    default = entry["default"]
    if not (nullable if default is None else is_valid_default(default)):
        raise SchemaError(
            f"field {name}: default {dump(default)} does not fit type {dump(avro_type)}"
        )
    literal = "NULL" if default is None else quote(str(default))
    return Field(
        name, data_type, nullable, f"CAST({literal} AS {data_type.simpleString()})"
    )


def _type_name(avro_type: Any) -> str | None:
    """Unwrap ``{"type": "int"}`` to its type name. Return None for logical types, whose semantics would be lost."""
    if isinstance(avro_type, dict) and "logicalType" not in avro_type:
        avro_type = avro_type.get("type")
    return avro_type if isinstance(avro_type, str) else None
