"""Read and write the three uncompressed text logs that record every rejected line.

``parsing``     the malformed line, verbatim
``validation``  ``<line> -> <violation as JSON>`` once per violation; in grouped mode, a paragraph with
                the line followed by one indented violation per row
``framework``   ``<line> -> <field and reason as JSON>`` for a valid line that does not conform to the record schema

When file names are enabled, ``<line>`` is prefixed with the URL-encoded source file name and a space.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    explode,
    from_json,
    lit,
    split,
    struct,
    substr,
    to_json,
    url_decode,
    url_encode,
)

from feedweir import files
from feedweir.functions.sql import quote
from feedweir.functions.text import to_single_line, split_before_last
from feedweir.operators.route import (
    CONFORM_ERROR,
    INVALID,
    PARSE_ERROR,
    filter_by_status,
)
from feedweir.operators.rules import VIOLATION_TYPE
from feedweir.session import run_concurrently
from feedweir.sinks.line_files import write_lines

CHANNELS = ("parsing", "validation", "framework")
REPORT_SEPARATOR = " -> "
_MESSAGE_START = "\n\t"
_PARAGRAPH_END = "\n\n"


@dataclass(frozen=True)
class RejectLogs:
    path: str
    grouped: bool = False
    with_file_names: bool = False
    section: str | None = None

    def of_run(self, run_name: str) -> RejectLogs:
        """Return a copy that reads and overwrites only the given run's subdirectory of each log."""
        return replace(self, section=f"run={run_name}")

    @property
    def origin(self) -> list[str]:
        """The source metadata columns written and read with each entry."""
        return ["source_file"] if self.with_file_names else []

    def folder(self, channel: str) -> str:
        return "/".join(filter(None, [self.path, channel, self.section]))

    def write(self, routed_df: DataFrame) -> None:
        """Overwrite all three logs, even with no entries. Persist ``routed_df`` first, as it is read three times."""
        run_concurrently(
            routed_df.sparkSession,
            lambda: self.write_parsing(routed_df),
            lambda: self.write_validation(routed_df),
            lambda: self.write_framework(routed_df),
        )

    def write_parsing(self, routed_df: DataFrame) -> None:
        self._write("parsing", self._lines(routed_df, PARSE_ERROR).select("raw"))

    def write_validation(self, routed_df: DataFrame) -> None:
        invalid_df = self._lines(routed_df, INVALID)
        if self.grouped:
            messages = (
                "transform(sort_array(violations), violation -> to_json(violation))"
            )
            paragraphs_df = invalid_df.selectExpr(
                f"concat_ws({quote(_MESSAGE_START)}, raw, {messages})"
            )
            self._write("validation", paragraphs_df, _PARAGRAPH_END)
        else:
            exploded_df = invalid_df.select(
                "raw", explode("violations").alias("violation")
            )
            self._write(
                "validation",
                exploded_df.select(
                    concat_ws(REPORT_SEPARATOR, "raw", to_json("violation"))
                ),
            )

    def write_framework(self, routed_df: DataFrame) -> None:
        report = to_json(
            struct("misfit.field", to_single_line("misfit.reason").alias("reason"))
        )
        self._write(
            "framework",
            self._lines(routed_df, CONFORM_ERROR).select(
                concat_ws(REPORT_SEPARATOR, "raw", report)
            ),
        )

    def read_parsing(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "parsing").withColumnRenamed("entry", "raw")

    def read_validation(self, spark: SparkSession) -> DataFrame:
        """Return ``raw``, ``report`` and the violation fields per entry, or ``raw`` and ``violations`` if grouped."""
        if not self.grouped:
            return _split_entries(
                self._read(spark, "validation"), "pointer", VIOLATION_TYPE
            )
        paragraphs_df = self._read(spark, "validation", _PARAGRAPH_END)
        split_df = paragraphs_df.withColumn("parts", split("entry", _MESSAGE_START))
        violations = f"transform(slice(parts, 2, size(parts)), message -> from_json(message, '{VIOLATION_TYPE}'))"
        return split_df.selectExpr(
            *self.origin, "parts[0] AS raw", f"{violations} AS violations"
        )

    def read_framework(self, spark: SparkSession) -> DataFrame:
        """Return ``raw``, ``report``, ``field`` and ``reason`` for each entry."""
        return _split_entries(
            self._read(spark, "framework"),
            "field",
            "STRUCT<field: STRING, reason: STRING>",
        )

    def _lines(self, routed_df: DataFrame, status: str) -> DataFrame:
        encoded_names = [url_encode(column) for column in self.origin]
        return filter_by_status(routed_df, status).withColumn(
            "raw", concat_ws(" ", *encoded_names, "raw")
        )

    def _write(self, channel: str, entries_df: DataFrame, line_sep: str = "\n") -> None:
        # Rebalance to avoid writing one small file per input split.
        write_lines(
            entries_df.toDF("raw").hint("rebalance"),
            self.folder(channel),
            "overwrite",
            line_sep,
        )

    def _read(
        self, spark: SparkSession, channel: str, line_sep: str = "\n"
    ) -> DataFrame:
        files.make_folder(spark, self.folder(channel))
        entries_df = spark.read.text(
            self.folder(channel), lineSep=line_sep, recursiveFileLookup=True
        ).toDF("entry")
        if not self.with_file_names:
            return entries_df
        parts = split("entry", " ", 2)
        return entries_df.select(
            url_decode(parts[0]).alias("source_file"), parts[1].alias("entry")
        )


def _split_entries(
    entries_df: DataFrame, first_key: str, report_schema: str
) -> DataFrame:
    """Split each entry into its raw line and parsed report at the last occurrence of the report prefix.

    The line may contain that prefix, but the report cannot repeat it because JSON escapes quotes.
    """
    line, suffix = split_before_last("entry", f'{REPORT_SEPARATOR}{{"{first_key}":')
    return (
        entries_df.withColumns(
            {"raw": line, "report": substr(suffix, lit(len(REPORT_SEPARATOR) + 1))}
        )
        .withColumn("fields", from_json("report", report_schema))
        .select("*", "fields.*")
        .drop("entry", "fields")
    )
