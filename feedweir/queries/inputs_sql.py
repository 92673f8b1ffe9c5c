"""Shared CTEs for the DuckDB reference SQL that independently defines each query's expected result.

The ``*_sql`` modules are executable documentation run by the tests. No job uses them.
"""

ID_PATTERN = "[A-Z]{2,2}[0-9]{4,9}[A-Z]{0,4}"
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_BARE = f"{NUMBER}|true|false|null"
_LEXEME = (
    rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*"|{_BARE}|[\[\]{{}}:,]'
)

DAILY_LINES = "WITH lines AS (FROM daily_lines), limits AS (SELECT 1900 AS first_year)"
STATION_LINES = "WITH lines AS (FROM station_lines)"

# Builds ``parsed`` and the top-level ``members`` from ``lines``. DuckDB's JSON parser accepts NaN and
# trailing commas and keeps the first value of a duplicate key, so lines are tokenized first.
PARSED = rf"""
lexemes AS (
    SELECT line_id, unnest(found) AS lexeme, generate_subscripts(found, 1) AS nth
    FROM (SELECT line_id, regexp_extract_all(regexp_extract(raw, '^(?:\s|{_LEXEME})*'), '{_LEXEME}') AS found
          FROM lines)
),
nested AS MATERIALIZED (
    SELECT *, lead(lexeme) OVER line AS next, lead(lexeme, 2) OVER line AS token, lead(kind, 2) OVER line AS token_kind,
        sum((lexeme IN ('[', '{{'))::INT - (lexeme IN (']', '}}'))::INT) OVER line AS depth
    FROM (
        SELECT *, CASE WHEN lexeme = '{{' THEN 'object' WHEN lexeme = '[' THEN 'array'
            WHEN lexeme LIKE '"%' THEN 'string' WHEN lexeme IN ('true', 'false') THEN 'boolean'
            WHEN lexeme = 'null' THEN 'null' WHEN regexp_full_match(lexeme, '-?[0-9]+') THEN 'integer'
            ELSE 'number' END AS kind
        FROM lexemes
    )
    WINDOW line AS (PARTITION BY line_id ORDER BY nth)
),
first_values AS MATERIALIZED (
    FROM nested QUALIFY nth <= min(nth) FILTER (depth = 0) OVER (PARTITION BY line_id)
),
roots AS (
    SELECT line_id, arg_min(kind, nth) AS kind
    FROM first_values
    GROUP BY line_id
    HAVING json_valid(string_agg(IF(regexp_matches(lexeme, '^[-0-9]'), '0', lexeme), ' ' ORDER BY nth))
        AND count(*) FILTER (lexeme = ',' AND next IN (']', '}}')) = 0
),
parsed AS MATERIALIZED (
    SELECT lines.*, IF(regexp_matches(raw, '^\s*(?:[\[{{"]|(?:{_BARE})(?:\s|$))'), kind, NULL) AS root_type
    FROM lines LEFT JOIN roots USING (line_id)
),
members AS MATERIALIZED (
    SELECT line_id, try(lexeme ->> '$') AS key, token_kind AS kind,
        IF(token_kind = 'string', try(token ->> '$'), token) AS text
    FROM first_values JOIN parsed USING (line_id)
    WHERE root_type = 'object' AND depth = 1 AND next = ':'
    QUALIFY nth = max(nth) OVER (PARTITION BY line_id, key)
)"""

# Builds the daily feed's ``violations``, ``routed`` and ``accepted`` from ``parsed`` and ``fields``,
# where ``fields`` is either ``members`` or a repaired copy of it.
VALIDATED = f"""
complete AS (
    SELECT line_id FROM fields WHERE key IN ('id', 'year', 'month', 'day', 'value') GROUP BY line_id HAVING count(*) = 5
),
violations AS MATERIALIZED (
    SELECT line_id, '' AS pointer, IF(root_type = 'object', 'required', 'type') AS keyword
    FROM parsed ANTI JOIN complete USING (line_id) WHERE root_type IS NOT NULL
    UNION ALL
    SELECT line_id, '/' || key, CASE
        WHEN key = 'id' AND kind != 'string' OR key IN ('year', 'month', 'day') AND kind != 'integer'
            OR key = 'value' AND kind NOT IN ('integer', 'number') THEN 'type'
        WHEN key = 'id' AND NOT regexp_matches(text, '{ID_PATTERN}') THEN 'pattern'
        WHEN number < CASE key WHEN 'year' THEN (FROM limits) WHEN 'month' THEN 1 WHEN 'value' THEN -273.15e0 END
            THEN 'minimum'
        WHEN number > CASE key WHEN 'month' THEN 12 WHEN 'value' THEN 100 END THEN 'maximum' END AS keyword
    FROM (SELECT *, try_cast(text AS DOUBLE) AS number FROM fields) JOIN complete USING (line_id)
    WHERE keyword IS NOT NULL
),
records AS (
    SELECT line_id, max(text) FILTER (key = 'id') AS id, try_cast(max(text) FILTER (key = 'year') AS INT) AS year,
        try_cast(max(text) FILTER (key = 'month') AS INT) AS month,
        try_cast(max(text) FILTER (key = 'day') AS INT) AS day,
        try_cast(try_cast(max(text) FILTER (key = 'value') AS DOUBLE) AS FLOAT) AS value
    FROM fields GROUP BY line_id
),
routed AS MATERIALIZED (
    SELECT *, CASE WHEN root_type IS NULL THEN 'parse_error'
        WHEN line_id IN (SELECT line_id FROM violations) THEN 'invalid'
        WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'conform_error' ELSE 'ok' END AS status
    FROM parsed LEFT JOIN records USING (line_id)
),
accepted AS (FROM routed WHERE status = 'ok')"""

ROUTED_DAILY_LINES = f"{DAILY_LINES}, {PARSED}, fields AS (FROM members), {VALIDATED}"

STATUS_COUNTS = """count(*) FILTER (status = 'parse_error') AS failed_parsing,
    count(*) FILTER (status = 'invalid') AS invalid, count(*) FILTER (status = 'conform_error') AS failed_conform,
    count(*) FILTER (status = 'ok') AS accepted"""

# Requires ``PARSED``. Yields one row per missing required key for each object in the daily feed.
MISSING_KEYS = """
missing AS (
    FROM (SELECT line_id, unnest(['id', 'year', 'month', 'day', 'value']) AS key FROM parsed WHERE root_type = 'object')
    ANTI JOIN members USING (line_id, key)
)"""

# Requires ``PARSED``. Adds the numeric value that each member is coerced to when there is no input schema.
LENIENT_NUMBERS = f"""
numbers AS (
    SELECT *, CASE WHEN kind = 'boolean' THEN (text = 'true')::DOUBLE
        WHEN regexp_full_match(text, '{NUMBER}') THEN try_cast(text AS DOUBLE) END AS number
    FROM members
)"""

FOLDED_KEY = "translate(trim(members.key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
