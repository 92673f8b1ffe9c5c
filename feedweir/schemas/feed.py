"""A feed's input and output schemas, and the schema files bundled with the library."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from feedweir import files
from feedweir.schemas.input_schema import ACCEPT_ALL_SCHEMA, InputSchema
from feedweir.schemas.record import Record


@dataclass(frozen=True)
class Feed:
    record: Record
    input_schema: InputSchema = ACCEPT_ALL_SCHEMA

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        output_schema_path: str,
        input_schema_path: str | None = None,
    ) -> Feed:
        """Load and validate the schema files. Without an input schema, lines are not validated."""
        record = Record.parse(files.read_text(spark, output_schema_path))
        if input_schema_path is None:
            return cls(record)
        return cls(record, InputSchema.parse(files.read_text(spark, input_schema_path)))

    @property
    def keys(self) -> list[str | None]:
        """The keys the parser must extract for the input and output schemas."""
        return list(dict.fromkeys([*self.record.names, *self.input_schema.keys]))


def bundled_path(file_name: str) -> str:
    """The path of a bundled schema file, such as ``daily.schema.json``."""
    return f"file:{Path(__file__).resolve().parent / 'bundled' / file_name}"
