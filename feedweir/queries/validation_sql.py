"""DuckDB reference SQL for the expected results of the ``validation`` queries."""

from feedweir.queries.inputs_sql import (
    DAILY_LINES,
    ID_PATTERN,
    LENIENT_NUMBERS,
    MISSING_KEYS,
    PARSED,
    ROUTED_DAILY_LINES,
    STATION_LINES,
    STATUS_COUNTS,
)

ROOT_TYPES = f"""{DAILY_LINES}, {PARSED}
SELECT line_id, root_type IS NOT NULL AS parsed, root_type, IF(root_type = 'object', count(key), NULL)::INT AS key_count
FROM parsed LEFT JOIN members USING (line_id) GROUP BY line_id, root_type
"""

LINE_STATUSES = f"{ROUTED_DAILY_LINES} SELECT line_id, status FROM routed"

NONCONFORMING_FIELDS = f"""{DAILY_LINES}, {PARSED}, {MISSING_KEYS}, {LENIENT_NUMBERS}
SELECT DISTINCT ON (line_id) line_id, key AS field, reason
FROM (
    SELECT line_id, key, 'key is absent and has no default' AS reason FROM missing WHERE key != 'id'
    UNION ALL
    SELECT line_id, key, 'value does not fit type ' || CASE
        WHEN key = 'id' AND kind NOT IN ('string', 'integer', 'boolean') THEN 'string'
        WHEN key IN ('year', 'month', 'day') AND try_cast(trunc(number) AS INT) IS NULL THEN 'int'
        WHEN key = 'value' AND isfinite(try_cast(number AS FLOAT)) IS NOT TRUE THEN 'float' END
    FROM numbers
)
WHERE reason IS NOT NULL
ORDER BY list_position(['id', 'year', 'month', 'day', 'value'], key)
"""

QUALITY_COUNTERS = f"""{ROUTED_DAILY_LINES}
SELECT total_processed, failed_parsing,
    (SELECT count(*) FROM violations WHERE keyword = 'type') AS type_error,
    (SELECT count(*) FROM violations WHERE keyword = 'required') AS field_missing,
    (SELECT count(*) FROM violations WHERE keyword IN ('pattern', 'minimum', 'maximum')) AS value_error,
    0::BIGINT AS other_validation, accepted, invalid, failed_conform
FROM (SELECT count(*) AS total_processed, {STATUS_COUNTS} FROM routed)
"""

INCOMPLETE_LINES = f"""{DAILY_LINES}, {PARSED}, {MISSING_KEYS}
SELECT line_id, string_agg(key, ',' ORDER BY key) AS missing_keys, count(*)::INT AS missing_count
FROM missing GROUP BY line_id
"""

ID_PATTERN_MATCHES = f"""{DAILY_LINES}, {PARSED}
SELECT text AS id, count(*) AS line_count, regexp_matches(text, '{ID_PATTERN}') AS contains_match,
    regexp_full_match(text, '{ID_PATTERN}') AS whole_match
FROM members WHERE key = 'id' AND kind = 'string' GROUP BY text
"""

NUMBERS_AT_BOUNDS = f"""{DAILY_LINES}, {PARSED},
bounds (key, keyword, bound) AS (
    VALUES ('year', 'minimum', 1900e0), ('month', 'minimum', 1e0), ('month', 'maximum', 12e0),
        ('value', 'minimum', -273.15e0), ('value', 'maximum', 100e0)
)
SELECT line_id, '/' || key AS pointer, keyword, number = bound AS exclusive_only
FROM (SELECT *, try_cast(text AS DOUBLE) AS number FROM members WHERE kind IN ('integer', 'number'))
JOIN bounds USING (key)
WHERE IF(keyword = 'minimum', number <= bound, number >= bound)
"""

WRONG_STATION_TYPES = f"""{STATION_LINES}, {PARSED},
wanted (key, kinds) AS (
    VALUES ('id', ['string']), ('name', ['string']), ('network', ['string']), ('active', ['boolean']),
        ('revision', ['integer']), ('cadence', ['integer']), ('bias', ['integer', 'number', 'null']),
        ('location', ['object']), ('sensors', ['array'])
)
SELECT line_id, '' AS pointer, root_type AS found_type FROM parsed WHERE root_type != 'object'
UNION ALL SELECT line_id, '/' || key, kind FROM members JOIN wanted USING (key) WHERE NOT list_contains(kinds, kind)
"""

STATION_SHAPE_VIOLATIONS = f"""{STATION_LINES}, {PARSED},
shapes AS (
    SELECT line_id, count(key)::INT AS key_count, string_agg(key, ',' ORDER BY key) FILTER (key NOT IN (
        'id', 'name', 'network', 'active', 'revision', 'cadence', 'bias', 'location', 'sensors', 'radio', 'courier',
        'closed', 'notes')) AS extra_keys
    FROM parsed LEFT JOIN members USING (line_id) WHERE root_type = 'object' GROUP BY line_id
)
SELECT line_id, 'additionalProperties' AS keyword, key_count, extra_keys FROM shapes WHERE extra_keys IS NOT NULL
UNION ALL SELECT line_id, 'minProperties', key_count, NULL FROM shapes WHERE key_count < 8
UNION ALL SELECT line_id, 'maxProperties', key_count, NULL FROM shapes WHERE key_count > 11
"""

INCONSISTENT_STATION_REPORTS = f"""{STATION_LINES}, {PARSED}
FROM (
    SELECT line_id, unnest([
        IF(count(*) FILTER (key = 'id' AND kind = 'string' AND regexp_matches(text, '{ID_PATTERN}')) = 0,
            'allOf', NULL),
        IF(count(*) FILTER (key = 'active' AND kind = 'boolean' AND text = 'true'
            OR key = 'closed' AND kind = 'integer') = 0, 'anyOf', NULL),
        IF(count(*) FILTER (key IN ('radio', 'courier')) != 1, 'oneOf', NULL),
        IF(count(*) FILTER (key = 'courier' OR key = 'network' AND text = 'marine') = 2, 'not', NULL)
    ]) AS keyword
    FROM parsed LEFT JOIN members USING (line_id) WHERE root_type = 'object' GROUP BY line_id
)
WHERE keyword IS NOT NULL
"""
