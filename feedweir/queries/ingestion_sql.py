"""DuckDB reference SQL defining the expected results of the ``ingestion`` queries."""

from feedweir.queries.inputs_sql import (
    DAILY_LINES,
    VALIDATED,
    LENIENT_NUMBERS,
    PARSED,
    ROUTED_DAILY_LINES,
)

ACCEPTED_READINGS = (
    f"{ROUTED_DAILY_LINES} SELECT id, year, month, day, value FROM accepted"
)

CONVERTIBLE_READINGS = f"""{DAILY_LINES}, {PARSED}, {LENIENT_NUMBERS}
SELECT coalesce(max(text) FILTER (key = 'id'), 'NULL') AS id,
    try_cast(trunc(max(number) FILTER (key = 'year')) AS INT) AS year,
    try_cast(trunc(max(number) FILTER (key = 'month')) AS INT) AS month,
    try_cast(trunc(max(number) FILTER (key = 'day')) AS INT) AS day,
    try_cast(max(number) FILTER (key = 'value') AS FLOAT) AS value
FROM numbers
GROUP BY line_id
HAVING count(*) FILTER (key = 'id' AND kind NOT IN ('string', 'integer', 'boolean')) = 0
    AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND isfinite(value)
"""

READINGS_IN_BOTH_FORMATS = f"""{ROUTED_DAILY_LINES}
SELECT unnest(['parquet', 'jsonl']) AS out_format, id, year, month, day, value FROM accepted
"""

OUTPUT_SIZES_SINCE_1950 = f"""
WITH lines AS (FROM daily_lines), limits AS (SELECT 1950 AS first_year), {PARSED}, fields AS (FROM members), {VALIDATED}
SELECT output_name, count(*) AS records
FROM (
    SELECT CASE status WHEN 'ok' THEN 'partitions/' || year WHEN 'parse_error' THEN 'errors/parsing'
        ELSE 'errors/framework' END AS output_name
    FROM routed WHERE status != 'invalid'
    UNION ALL SELECT 'errors/validation' FROM violations
)
GROUP BY output_name
"""

READINGS_PER_YEAR = f"""{ROUTED_DAILY_LINES}
SELECT year, count(*) AS readings, count(DISTINCT id) AS stations, min(value) AS min_value, max(value) AS max_value
FROM accepted GROUP BY year
"""

ARCHIVE_OF_1971 = (
    "SELECT id, month, day, value, year FROM daily_archive WHERE year = 1971"
)

FILE_SIZES = r"""
SELECT source_file, count(*) AS line_count, count(*) FILTER (regexp_full_match(raw, '[ \t]*')) AS blank_lines,
    sum(strlen(raw))::BIGINT AS byte_count, max(length(raw))::INT AS longest_line
FROM daily_lines GROUP BY source_file
"""
