"""DuckDB reference SQL for the expected results of the ``streams`` queries, computed as a single batch."""

from feedweir.queries.inputs_sql import ROUTED_DAILY_LINES, STATUS_COUNTS

READINGS_BY_FILE = f"{ROUTED_DAILY_LINES} SELECT source_file, id, year, month, day, value FROM accepted"

READINGS_AND_REJECTS_BY_FILE = f"""{ROUTED_DAILY_LINES}
SELECT source_file, 'dataset' AS channel, NULL::VARCHAR AS raw, id, year, month, day, value FROM accepted
UNION ALL BY NAME
SELECT source_file, raw,
    CASE status WHEN 'parse_error' THEN 'parsing' WHEN 'invalid' THEN 'validation' ELSE 'framework' END AS channel
FROM routed LEFT JOIN violations USING (line_id) WHERE status != 'ok'
"""

READINGS_BY_LINE = (
    f"{ROUTED_DAILY_LINES} SELECT line_id, id, year, month, day, value FROM accepted"
)

DISTINCT_READINGS = (
    f"{ROUTED_DAILY_LINES} SELECT DISTINCT id, year, month, day, value FROM accepted"
)

CURRENT_READINGS = f"""{ROUTED_DAILY_LINES}
SELECT id, year, month, day, value, landed_at, line_id, count(*) OVER (PARTITION BY id, year, month, day) AS deliveries
FROM accepted
QUALIFY row_number() OVER (PARTITION BY id, year, month, day ORDER BY landed_at DESC, line_id DESC) = 1
"""

HOURLY_QUALITY = f"""{ROUTED_DAILY_LINES}
SELECT *, line_count >= 20 AND (line_count - accepted) * 10 > line_count AS alert
FROM (
    SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS line_count, {STATUS_COUNTS}
    FROM routed GROUP BY window_start
)
"""

DELIVERY_SESSIONS = f"""{ROUTED_DAILY_LINES},
marked AS (
    SELECT id, landed_at,
        landed_at > lag(landed_at) OVER (PARTITION BY id ORDER BY landed_at) + INTERVAL 24 HOUR AS opens
    FROM accepted
)
SELECT id, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY landed_at) AS session FROM marked)
GROUP BY id, session
"""
