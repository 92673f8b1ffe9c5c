"""A feed's runtime schemas: the input schema for validating lines and the output schema for stored records."""

from feedweir.schemas.documents import SchemaError
from feedweir.schemas.feed import Feed, bundled_path
from feedweir.schemas.input_schema import InputSchema
from feedweir.schemas.record import Field, Record

__all__ = ["Feed", "Field", "InputSchema", "Record", "SchemaError", "bundled_path"]
