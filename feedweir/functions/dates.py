"""Helpers for year, month and day integers that may not form a valid date."""

from __future__ import annotations

from feedweir.functions.sql import case_when


def days_in_month(year: str, month: str) -> str:
    """Return SQL for the number of days in a month (proleptic Gregorian), or NULL unless the month is 1 to 12."""
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    return case_when(
        [
            (f"{month} = 2", f"IF({is_leap}, 29, 28)"),
            (f"{month} IN (4, 6, 9, 11)", "30"),
            (f"{month} >= 1 AND {month} <= 12", "31"),
        ]
    )
