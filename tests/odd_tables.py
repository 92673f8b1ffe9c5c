"""Synthetic edge-case rows to append to the sample tables. Malformed records are intentional."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import STATION_ID, TABLES, make_reading_line, make_line_with_literals

EDGE_CASE_DAILY_LINES = [
    "\ufeff" + make_reading_line(),
    "",
    " \t ",
    "null",
    "true,",
    "7 seven",
    "7x",
    '"text"and more',
    "[1, 2,]",
    "{}",
    "\t" + make_reading_line(),
    make_reading_line() + " and a tail",
    make_reading_line() + make_reading_line(year=1800),
    make_reading_line()[:-1] + ",}",
    make_reading_line()[:-1] + ', "year": 1800}',
    '{"year": 1800, ' + make_reading_line()[1:],
    '{"\\u0069d": "XA\\u00571234", "year": 1971, "month": 3, "day": 9, "value": -0.0}',
    make_reading_line(id="XAW1234", value=0),
    make_reading_line(id='XAW1234 -> {"pointer":"/x"} ö😀'),
    make_reading_line(id='no id -> {"pointer":', month=13),
    make_reading_line(id="XAW1234\n"),
    make_reading_line(id=""),
    make_reading_line(id=12345),
    make_reading_line(id=None),
    make_reading_line(day=2**31, note=' -> {"field":'),
    make_reading_line(day=-(2**31)),
    make_reading_line(year=10**45),
    make_reading_line(year="1971", value="4.5"),
    make_reading_line(year=True, month=" 3"),
    make_reading_line(flag=7, estimated=True),
    make_reading_line(flag=1.5),
    make_reading_line(estimated=None),
    make_reading_line(
        note="a\u2028b\u0085c", extra={"*": [1, [2.0, {"a/b~": None}]], "": {}}
    ),
    make_reading_line(extra=[{"k": 1}, {"k": 2}, [3], {"*": 4}]),
    make_line_with_literals(year="1.971e3", day="9.00"),
    make_line_with_literals(month="3.5"),
    make_line_with_literals(value="1e2"),
    make_line_with_literals(value="100.000001"),
    make_line_with_literals(value="-27315e-2"),
    make_line_with_literals(value="1e39"),
    make_line_with_literals(value="NaN"),
    make_line_with_literals(day="09"),
    make_line_with_literals(day="+9"),
    make_line_with_literals(note='"tab\there"'),
    make_line_with_literals(note='"\\x"'),
    '{"ID": "XAW1234", " Year ": "2e3", "month": 3, "day": 9, "value": 1}',
    '{"ID": "XAW1234", "Id": "XAW1234", "year": 1971, "month": 3, "däy": 9, "day": 9, "value": 1}',
    '{"id": "XAW1234", "year": 1971, "month": 3, "dÄy": 9, "": 1}',
]

EDGE_CASE_FILE_NAMES = [
    "a+b 100%.jsonl",
    "x=1 [ü] #2.jsonl",
    "007",
    "feed 12:30.jsonl",
    "a.jsonl.gz",
    "a._COPYING_",
    "%3A%25",
]


def _make_station_line(**overrides) -> str:
    valid_station = {
        "id": STATION_ID,
        "name": "Hill",
        "network": "marine",
        "active": True,
        "revision": 1,
        "cadence": 10,
        "bias": 4.35,
        "location": {"lat": 90, "lon": -180},
        "sensors": [{"kind": "glass", "height": 2}],
        "radio": 1,
    }
    return json.dumps({**valid_station, **overrides})


EDGE_CASE_STATION_LINES = [
    "[]",
    "{}",
    _make_station_line(name="😀😀"),
    _make_station_line(name="😀" * 40, bias=None),
    _make_station_line(network="marine ", cadence=1e300, bias=1e-7),
    _make_station_line(revision=2**63),
    _make_station_line(revision=2**63 - 1, courier=None),
    _make_station_line(
        sensors=[{"kind": "glass", "height": 2}, {"height": 2.0, "kind": "glass"}]
    ),
    _make_station_line(
        sensors=[
            {"kind": "glass", "height": 1},
            {"kind": "glass", "height": True},
            [],
            {"height": 0},
        ]
    ),
    _make_station_line(
        sensors=[{"kind": ["glass"], "height": 0}, {"kind": "glass", "height": 1e-320}]
    ),
    '{"sensors": [{"height": 1, "height": 20e-1, "kind": "a"}, {"kind": "\\u0061", "height": 2}]}',
    _make_station_line(location={"lat": -90.0001, "lon": "3"}, **{"": 1, "Ä,b": 2}),
]

EDGE_CASE_SCHEMAS = [
    ("other_feed", "weekly", "input", "{}"),
    (
        "other_record",
        "weekly",
        "output",
        '{"type": "record", "name": "r", "fields": []}',
    ),
    ("no_fields", "station", "output", '{"type": "record", "name": "r", "fields": []}'),
    ("root_is_array", "daily", "input", "[]"),
    ("bad_pattern", "daily", "input", '{"pattern": "("}'),
    (
        "odd_roots",
        "daily",
        "input",
        '{"minimum": 8, "minItems": 1, "maxLength": 3, "not": {"enum": [null]}}',
    ),
    ("other_kind", "daily", "notes", "{}"),
]

_ERROR_REPORT = '{"level":"error","instance":{"pointer":"/year"},"keyword":"minimum"}'
EDGE_CASE_REJECT_ENTRIES = [
    None,
    f"{make_reading_line(year=1860)} -> {_ERROR_REPORT}",
    f"{make_reading_line(year=1860)} -> {_ERROR_REPORT}",
    f"{make_reading_line(year=1861)} -> {_ERROR_REPORT} and more",
    f"{make_reading_line(year=1862)} -> {_ERROR_REPORT}]",
    f"{make_reading_line(year=1863)} -> {_ERROR_REPORT} -> {_ERROR_REPORT}",
    f"{make_reading_line(year=1864)} -> {_ERROR_REPORT[:-1]}",
    f' -> {_ERROR_REPORT.replace("/year", "")}',
    f'{make_reading_line(year=1865)} -> {{"level":1,"instance":{{"pointer":3}},"keyword":"type"}}',
]


def _make_edge_case_readings() -> list[tuple]:
    rows = [
        ("ODD00000001", 2000, 1, 1, value)
        for value in (math.nan, math.nan, math.inf, 0.0, -0.0, 60.0, -273.15)
    ]
    rows += [("", year, 2, 29, 1.0) for year in (-4, 0, 1900, 2000, 2100, 9996, 10000)]
    rows += [
        ("ODD00000002", 2000, month, day, 1.0)
        for month, day in ((0, 1), (13, 99), (4, 31), (4, 0), (4, -1))
    ]
    stuck_sensor_dates = [
        date(1999, 12, 29) + timedelta(n) for n in (0, 1, 2, 3, 4, 6, 7, 8, 9)
    ]
    rows += [
        ("ODD00000003", day.year, day.month, day.day, 3.0) for day in stuck_sensor_dates
    ]
    for index, station_id in enumerate(
        ("EDGE0000001", "EDGE0000002", "EDGE0000003", "EDGE0000004")
    ):
        for year in (1990, 1991):
            rows += [
                (station_id, year, 5, day, index**2 * 3.0 + day % 7 + year % 2)
                for day in range(1, 22)
            ]
    rows += [
        ("ODD00000004", year, 1, day, day / 4 - 12)
        for year in (1990, 1991)
        for day in range(1, 32)
    ]
    return rows


def _make_edge_case_ledger() -> list[tuple]:
    """Build ledger rows with data entry errors for a station whose climate normal is -8.

    Covers Fahrenheit values, missing minus signs, a run too short to correct, and a run that neither correction fixes.
    """
    entered_values = [17.6, 18, 16, -8, 8, 7, 9, 8, -8, 18, 18, -8, 99.9, 99.9, 99.9]
    return [
        ("ODD00000004", 1980, 1, 2 * index + 1, value)
        for index, value in enumerate(entered_values)
    ]


EDGE_CASE_STATIONS = [
    ("EDGE0000001", None, 90.0, 180.0, None),
    ("EDGE0000002", None, 89.9, -0.1, None),
    ("EDGE0000003", None, 89.9, -0.1, None),
    ("EDGE0000004", None, 89.7, -180.0, None),
    ("ODD00000003", None, math.nan, 0.0, None),
    ("XAW1234", None, None, None, None),
]

EDGE_CASE_REVIEWS = [
    ("", 0, 13, -5, math.nan, True),
    ("", 0, 13, 99, math.inf, None),
    ("", 0, 13, 99, math.inf, True),
]


def extend(samples_dir: Path, target_dir: Path) -> None:
    """Copy the sample tables to ``target_dir``, appending the edge-case rows to each."""
    tables = {name: pq.read_table(samples_dir / f"{name}.parquet") for name in TABLES}

    def get_next_id(table_name):
        return pc.max(tables[table_name].column(0)).as_py() + 1

    def make_line_rows(table_name, raw_lines):
        start_time = datetime(2025, 1, 20)
        return [
            (
                get_next_id(table_name) + 3 * n,
                EDGE_CASE_FILE_NAMES[n * len(EDGE_CASE_FILE_NAMES) // len(raw_lines)],
                start_time + timedelta(hours=12 * n),
                raw,
            )
            for n, raw in enumerate(raw_lines)
        ]

    edge_case_rows = {
        "daily_lines": make_line_rows("daily_lines", EDGE_CASE_DAILY_LINES),
        "station_lines": make_line_rows("station_lines", EDGE_CASE_STATION_LINES),
        "daily_archive": _make_edge_case_readings(),
        "schema_files": EDGE_CASE_SCHEMAS,
        "reject_log": [
            (get_next_id("reject_log") + n, date(2024, 12, 20 - n), "validation", entry)
            for n, entry in enumerate(EDGE_CASE_REJECT_ENTRIES)
        ],
        "stations": EDGE_CASE_STATIONS,
        "reading_reviews": [
            (n, *review)
            for n, review in enumerate(
                EDGE_CASE_REVIEWS, get_next_id("reading_reviews")
            )
        ],
        "ledger_readings": [
            (n, *row)
            for n, row in enumerate(
                _make_edge_case_ledger(), get_next_id("ledger_readings")
            )
        ],
    }
    for name, table in tables.items():
        records = [dict(zip(table.column_names, row)) for row in edge_case_rows[name]]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, target_dir / f"{name}.parquet")
