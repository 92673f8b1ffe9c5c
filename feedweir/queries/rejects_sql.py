"""DuckDB reference SQL for the expected results of the ``rejects`` queries."""

from feedweir.queries.inputs_sql import (
    DAILY_LINES,
    FOLDED_KEY,
    VALIDATED,
    MISSING_KEYS,
    NUMBER,
    PARSED,
    ROUTED_DAILY_LINES,
)

VIOLATIONS_PER_LINE = f"""{ROUTED_DAILY_LINES}
SELECT raw, count(*)::INT AS message_count, string_agg(pointer || ':' || keyword, ',' ORDER BY pointer) AS faults
FROM routed JOIN violations USING (line_id) GROUP BY line_id, raw
"""

MALFORMED_LINES = (
    f"{DAILY_LINES}, {PARSED} SELECT raw FROM parsed WHERE root_type IS NULL"
)

FLAT_ENTRIES = r"""
SELECT entry_id, coalesce(regexp_replace(entry, '[\r\n]', '', 'g'), 'NOTHING') AS flat_text FROM reject_log
"""

_READABLE_ENTRIES = r"""
WITH halves AS (
    SELECT *, unnest(regexp_extract(entry, '(?s)^(.*) -> (\{"level".*)$', ['raw', 'report']))
    FROM reject_log WHERE channel = 'validation'
),
readable AS (
    SELECT entry_id, run_date, raw, try(report ->> '$.instance.pointer') AS pointer,
        try(report ->> '$.keyword') AS keyword
    FROM halves
    WHERE try(json_type(report, '$.instance.pointer')) = 'VARCHAR' AND try(json_type(report, '$.keyword')) = 'VARCHAR'
)"""

ENTRY_COUNTS = f"""{_READABLE_ENTRIES}
SELECT run_date, channel, pointer, keyword, count(*) AS entries, count(DISTINCT raw) AS distinct_lines
FROM reject_log LEFT JOIN readable USING (entry_id, run_date) GROUP BY ALL
"""

REPLAYED_LINES = f"""{_READABLE_ENTRIES},
lines AS (SELECT min(entry_id) AS line_id, raw, min(run_date) AS first_rejected FROM readable GROUP BY raw),
limits AS (SELECT 1850 AS first_year), {PARSED}, fields AS (FROM members), {VALIDATED}"""

REPLAYED_READINGS = (
    f"{REPLAYED_LINES} SELECT id, year, month, day, value, first_rejected FROM accepted"
)

REPAIRED_READINGS = f"""{DAILY_LINES}, {PARSED}, {MISSING_KEYS},
renamed AS (
    FROM members
    UNION ALL
    SELECT line_id, missing.key, any_value(kind), any_value(text)
    FROM missing JOIN members USING (line_id) WHERE missing.key = {FOLDED_KEY} GROUP BY ALL HAVING count(*) = 1
),
numbers AS (
    SELECT *, IF(key IN ('year', 'month', 'day', 'value') AND regexp_full_match(text, '{NUMBER}'),
        try_cast(text AS DOUBLE), NULL) AS number
    FROM renamed
),
fields AS (
    SELECT line_id, key, CASE WHEN number IS NULL THEN kind WHEN number = trunc(number) THEN 'integer'
        ELSE 'number' END AS kind, text
    FROM numbers
),
{VALIDATED}
SELECT line_id, id, year, month, day, value FROM accepted
WHERE line_id NOT IN (
    SELECT line_id FROM members
    WHERE key = 'id' OR key IN ('year', 'month', 'day') AND kind = 'integer' OR key = 'value' AND kind != 'string'
    GROUP BY line_id HAVING count(*) = 5
)
"""

STATION_REJECT_RATES = f"""{ROUTED_DAILY_LINES},
senders AS (
    SELECT line_id, status, text AS id
    FROM routed LEFT JOIN (FROM members WHERE key = 'id' AND kind = 'string') USING (line_id)
),
totals AS (SELECT id, count(*) AS line_count, count(*) FILTER (status != 'ok') AS rejected FROM senders GROUP BY id),
tops AS (
    SELECT id, pointer, keyword FROM senders JOIN violations USING (line_id) GROUP BY id, pointer, keyword
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, pointer, keyword) = 1
)
SELECT totals.*, rejected / line_count AS reject_rate, pointer AS top_pointer, keyword AS top_keyword
FROM totals LEFT JOIN tops ON totals.id IS NOT DISTINCT FROM tops.id
"""

REJECT_BURSTS = f"""{ROUTED_DAILY_LINES}
SELECT source_file, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS line_count,
    count(*) FILTER (status = 'parse_error') AS malformed
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_id)
        - row_number() OVER (PARTITION BY source_file, status = 'ok' ORDER BY line_id) AS island
    FROM routed
)
WHERE status != 'ok' GROUP BY source_file, island HAVING count(*) >= 5
"""

MISSPELT_KEYS = rf"""{DAILY_LINES}, {PARSED}, {MISSING_KEYS}
SELECT missing.key AS missing_key, members.key AS found_key,
    levenshtein(missing.key, regexp_replace({FOLDED_KEY}, '[^\x00-\x7f]', '?', 'g'))::INT AS distance,
    count(*) AS line_count
FROM missing JOIN members USING (line_id)
WHERE members.key NOT IN ('id', 'year', 'month', 'day', 'value') AND distance <= 2
GROUP BY ALL
"""
