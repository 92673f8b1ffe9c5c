"""Command-line interface. Exits with a non-zero code on invalid arguments or a failed run."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedweir.plans.compaction import compact_in_place
from feedweir.plans.incremental import load_new_files
from feedweir.plans.ingest import run_ingest
from feedweir.plans.output import Output
from feedweir.queries import (
    ingestion,
    rejects,
    stations,
    stored_schemas,
    streams,
    upkeep,
    validation,
)
from feedweir.schemas import Feed
from feedweir.session import build_session
from feedweir.sinks.catalog import publish_table
from feedweir.sinks.dataset import FORMATS, Dataset
from feedweir.streaming.loads import watch_inbox


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("feedweir").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    args.command(spark, args)


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="feedweir", description="Validated ingestion of JSON Lines on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    for name, handler, help_text in (
        ("ingest", _ingest, "load files in place of all earlier output"),
        (
            "append",
            _append,
            "load the files that earlier runs of append have not loaded",
        ),
        (
            "watch",
            _watch,
            "load the files of a folder as a stream, naming the file of every line",
        ),
    ):
        load_parser = subparsers.add_parser(name, help=help_text)
        load_parser.add_argument(
            "input", help="file, folder or glob of JSON Lines text"
        )
        _add_dataset_arguments(load_parser)
        load_parser.add_argument(
            "input_schema",
            nargs="?",
            help="JSON Schema file; without it, nothing is validated",
        )
        load_parser.add_argument(
            "errors",
            nargs="?",
            help="folder for the reject logs (default: OUTPUT/errors)",
        )
        load_parser.add_argument(
            "--grouped-log",
            action="store_true",
            help="log an invalid line once, then its violations",
        )
        load_parser.set_defaults(command=handler)
    watch_parser = subparsers.choices["watch"]
    watch_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, load what has arrived and end",
    )
    watch_parser.add_argument(
        "--table", help="external table that shows each batch once it is loaded"
    )

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite the dataset into few files of even size"
    )
    _add_dataset_arguments(compact_parser)
    compact_parser.set_defaults(command=_compact)

    history_parser = subparsers.add_parser(
        "history", help="print the counters of every load so far, one JSON line each"
    )
    history_parser.add_argument("output", help="folder of the dataset")
    history_parser.set_defaults(command=_history)

    register_parser = subparsers.add_parser(
        "register", help="expose the dataset as an external table"
    )
    register_parser.add_argument("table")
    _add_dataset_arguments(register_parser)
    register_parser.set_defaults(command=_register)

    preview_parser = subparsers.add_parser("preview", help="show a few stored records")
    _add_dataset_arguments(preview_parser)
    preview_parser.add_argument("--where", default="true", help="SQL condition")
    preview_parser.add_argument("--limit", type=int, default=5)
    preview_parser.set_defaults(command=_preview)

    _add_query_parsers(
        subparsers.add_parser(
            "query", help="run a ready-made query on a folder of the weather tables"
        )
    )
    return parser.parse_args(argv)


def _add_query_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for module in (
        ingestion,
        validation,
        stored_schemas,
        rejects,
        upkeep,
        streams,
        stations,
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                query_parser = subparsers.add_parser(
                    name, help=inspect.getdoc(function).splitlines()[0]
                )
                query_parser.add_argument("data_dir")
                query_parser.add_argument(
                    "--save",
                    metavar="FOLDER",
                    help="write all rows as Parquet instead of showing some",
                )
                query_parser.set_defaults(command=_query, query=function)


def _add_dataset_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output", help="folder of the dataset")
    parser.add_argument("output_schema", help="Avro record schema file")
    parser.add_argument(
        "--partition-by",
        nargs="*",
        default=["year"],
        metavar="FIELD",
        help="default: year",
    )
    parser.add_argument("--format", choices=sorted(FORMATS), default="parquet")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_ingest(
        spark,
        args.input,
        args.output,
        args.output_schema,
        args.input_schema,
        args.errors,
        partition_by=args.partition_by,
        file_format=args.format,
        grouped_log=args.grouped_log,
    )
    print(result.counters.to_json())


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = Feed.load(spark, args.output_schema, args.input_schema)
    print(
        load_new_files(spark, args.input, feed, _build_output(args)).counters.to_json()
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = Feed.load(spark, args.output_schema, args.input_schema)
    output = _build_output(args)
    watch_inbox(spark, args.input, feed, output, args.table, args.interval).finish()
    print(output.history.totals(spark).to_json())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_in_place(spark, _build_dataset(spark, args))


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    entries = (
        Output(args.output)
        .history.read(spark)
        .orderBy("ended_at")
        .selectExpr("to_json(struct(*))")
    )
    for (entry,) in entries.toLocalIterator():
        print(entry)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_table(spark, args.table, _build_dataset(spark, args))


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_dataset(spark, args).read(spark).where(args.where).show(
        args.limit, truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_output(args: argparse.Namespace) -> Output:
    partition_by = tuple(args.partition_by)
    return Output(args.output, args.errors, partition_by, args.format, args.grouped_log)


def _build_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    output = Output(
        args.output, partition_by=tuple(args.partition_by), file_format=args.format
    )
    return output.dataset(Feed.load(spark, args.output_schema).record)
