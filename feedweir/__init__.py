"""Validated JSON Lines ingestion on Spark, with dataset maintenance and quality control."""

from feedweir.operators.counters import Counters
from feedweir.operators.route import accepted, rejected, route
from feedweir.plans.incremental import load_new_files
from feedweir.plans.ingest import run_ingest
from feedweir.plans.output import Output
from feedweir.schemas import Feed, InputSchema, Record, SchemaError, bundled_path
from feedweir.session import build_session
from feedweir.sinks.catalog import publish_table
from feedweir.sources.lines import read_lines
from feedweir.streaming.loads import watch_inbox

__all__ = [
    "Counters",
    "Feed",
    "InputSchema",
    "Output",
    "Record",
    "SchemaError",
    "accepted",
    "build_session",
    "bundled_path",
    "load_new_files",
    "publish_table",
    "read_lines",
    "rejected",
    "route",
    "run_ingest",
    "watch_inbox",
]
