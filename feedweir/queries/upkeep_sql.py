"""DuckDB reference SQL for the expected results of the ``upkeep`` queries."""

from feedweir.queries.inputs_sql import ID_PATTERN, ROUTED_DAILY_LINES, STATUS_COUNTS
from feedweir.queries.rejects_sql import REPLAYED_LINES

SUMMERS_1961_TO_1990 = (
    "FROM daily_archive WHERE year BETWEEN 1961 AND 1990 AND month BETWEEN 6 AND 8"
)

COMPACTED_YEARS = """
SELECT year, 1 AS file_count, count(*) AS readings, count(DISTINCT id) AS stations FROM daily_archive GROUP BY year
"""

READINGS_WITH_FLAGS = f"""{ROUTED_DAILY_LINES}
SELECT *, NULL::VARCHAR AS flag, false AS estimated FROM daily_archive
UNION ALL
SELECT id, year, month, day, value, max(text) FILTER (key = 'flag' AND kind != 'null'),
    bool_or(key = 'estimated' AND text = 'true')
FROM accepted JOIN members USING (line_id)
GROUP BY line_id, id, year, month, day, value
HAVING NOT bool_or(key = 'flag' AND kind IN ('number', 'array', 'object') OR key = 'estimated' AND kind != 'boolean')
"""

RELOADED_READINGS = f"""{ROUTED_DAILY_LINES}
FROM daily_archive WHERE year NOT IN (1971, 2024)
UNION ALL SELECT id, year, month, day, value FROM accepted WHERE year IN (1971, 2024)
"""

MERGED_READINGS = f"""{ROUTED_DAILY_LINES},
winners AS (
    SELECT DISTINCT ON (id, year, month, day) id, year, month, day, value
    FROM accepted ORDER BY landed_at DESC, line_id DESC
)
SELECT *, 'kept' AS outcome FROM daily_archive ANTI JOIN winners USING (id, year, month, day)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN daily_archive USING (id, year, month, day)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN daily_archive USING (id, year, month, day)
"""

FEED_ARCHIVE_RECONCILIATION = f"""{ROUTED_DAILY_LINES},
feed AS (SELECT id, year, month, day, list_sort(list(DISTINCT value)) AS fed FROM accepted GROUP BY ALL),
archive AS (SELECT id, year, month, day, list_sort(list(DISTINCT value)) AS kept FROM daily_archive GROUP BY ALL)
SELECT year, count(*) FILTER (kept IS NULL) AS only_feed, count(*) FILTER (fed IS NULL) AS only_archive,
    count(*) FILTER (fed = kept) AS agreeing, count(*) FILTER (fed != kept) AS differing
FROM feed FULL JOIN archive USING (id, year, month, day) GROUP BY year
"""

VALUE_HISTORY = f"""{ROUTED_DAILY_LINES},
openers AS (
    FROM accepted
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY id, year, month, day ORDER BY landed_at, line_id)
)
SELECT id, year, month, day, (row_number() OVER history)::INT AS version_no, value, landed_at AS valid_from,
    lead(landed_at) OVER history AS valid_to
FROM openers WINDOW history AS (PARTITION BY id, year, month, day ORDER BY landed_at, line_id)
"""

RESENT_SHARES = f"""{ROUTED_DAILY_LINES}
SELECT source_file, count(*) AS line_count, count(*) FILTER (source_file != first_file) AS resent_lines,
    resent_lines / line_count AS resent_share
FROM (
    SELECT source_file, first(source_file) OVER same AS first_file
    FROM routed
    WINDOW same AS (
        PARTITION BY IF(status = 'ok', (id, year, month, day, value), NULL), IF(status = 'ok', NULL, raw)
        ORDER BY landed_at, line_id
    )
)
GROUP BY source_file
"""

_EARLIER_FILES = "SELECT source_file FROM daily_lines GROUP BY source_file HAVING max(landed_at) < '2025-02-01'"

YEARS_AFTER_EACH_CHANGE = f"""{ROUTED_DAILY_LINES},
appended AS (
    FROM daily_archive
    UNION ALL SELECT id, year, month, day, value FROM accepted WHERE source_file IN ({_EARLIER_FILES})
),
winners AS (
    SELECT DISTINCT ON (id, year, month, day) id, year, month, day, value
    FROM accepted WHERE source_file NOT IN ({_EARLIER_FILES}) ORDER BY landed_at DESC, line_id DESC
),
merged AS (FROM appended ANTI JOIN winners USING (id, year, month, day) UNION ALL FROM winners)
SELECT stage, year, count(*) AS readings, count(DISTINCT id) AS stations,
    avg(value::DOUBLE) FILTER (value BETWEEN -90 AND 60) AS mean_value
FROM (
    SELECT 'stored' AS stage, * FROM daily_archive
    UNION ALL SELECT 'appended', * FROM appended
    UNION ALL SELECT unnest(['merged', 'compacted']), * FROM merged
)
GROUP BY stage, year
"""

# Counters per run. Must follow ``VALIDATED`` and a ``runs`` CTE listing each run's lines and whether it wrote them.
_COUNTERS_PER_RUN = """
SELECT run_name, count(line_id) AS total_processed, count(*) FILTER (status = 'parse_error') AS failed_parsing,
    coalesce(sum(types), 0)::BIGINT AS type_error, coalesce(sum(absent), 0)::BIGINT AS field_missing,
    coalesce(sum(others), 0)::BIGINT AS value_error, 0::BIGINT AS other_validation,
    count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status = 'invalid') AS invalid,
    count(*) FILTER (status = 'conform_error') AS failed_conform, count(*) FILTER (status = 'ok' AND stores) AS written
FROM runs LEFT JOIN routed USING (line_id) LEFT JOIN (
    SELECT line_id, count(*) FILTER (keyword = 'type') AS types, count(*) FILTER (keyword = 'required') AS absent,
        count(*) - types - absent AS others
    FROM violations GROUP BY line_id
) USING (line_id)
GROUP BY run_name
"""

COUNTERS_OF_FIVE_LOADS = f"""(
{ROUTED_DAILY_LINES},
runs AS (
    SELECT IF(source_file IN ({_EARLIER_FILES}), 'append_1', 'append_2') AS run_name, line_id, true AS stores FROM lines
    UNION ALL SELECT unnest(['append_1', 'append_2', 'append_3', 'gate']), NULL, NULL
    UNION ALL SELECT 'gate', line_id, 10 * count(*) FILTER (status != 'ok') OVER file <= count(*) OVER file
    FROM routed WINDOW file AS (PARTITION BY source_file)
)
{_COUNTERS_PER_RUN}
) UNION ALL (
{REPLAYED_LINES},
runs AS (SELECT 'replay' AS run_name, line_id, true AS stores FROM lines UNION ALL SELECT 'replay', NULL, NULL)
{_COUNTERS_PER_RUN}
)"""

REPEATED_STATION_DAYS = """
SELECT id, year, month, day, count(*) AS copies, count(DISTINCT value) AS distinct_values, min(value) AS min_value,
    max(value) AS max_value, count(DISTINCT value) > 1 AS conflicting
FROM daily_archive GROUP BY id, year, month, day HAVING count(*) > 1
"""

FAILING_STORED_READINGS = f"""
SELECT *, concat_ws(',',
    IF(regexp_matches(id, '{ID_PATTERN}'), NULL, 'id'),
    IF(year >= 1900, NULL, 'year'),
    IF(month BETWEEN 1 AND 12, NULL, 'month'),
    IF(month BETWEEN 1 AND 12 AND try(make_date(2000 + year % 400, month, day)) IS NULL, 'day', NULL),
    IF(value::DOUBLE BETWEEN -273.15e0 AND 100, NULL, 'value')) AS failed_fields
FROM daily_archive WHERE failed_fields != ''
"""

FILE_SCORES = f"""{ROUTED_DAILY_LINES}
SELECT *, (line_count - accepted) / line_count AS reject_rate, (line_count - accepted) * 10 <= line_count AS passed,
    IF(passed, accepted, 0) AS published
FROM (SELECT source_file, count(*) AS line_count, {STATUS_COUNTS} FROM routed GROUP BY source_file)
"""

UNKNOWN_STATIONS = f"""{ROUTED_DAILY_LINES}
SELECT id, count(*) AS readings, count(DISTINCT source_file) AS file_count, min(year) AS first_year,
    max(year) AS last_year, min(landed_at) AS first_seen
FROM accepted ANTI JOIN stations USING (id) GROUP BY id
"""
