"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINES_LOST_TO_EARLIER_DOCUMENTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""

QUALITY_COUNTS_AND_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), phrases AS (
    SELECT row_id, position, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words WINDOW text AS (PARTITION BY row_id ORDER BY position)
), repeated AS (
    SELECT row_id, position FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(position, position + 3)) AS place FROM repeated) GROUP BY row_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines, strlen(body) AS n_bytes,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(strlen(array_to_string(lines, '')) - strlen(array_to_string(list_distinct(lines), '')), 0)
               AS dup_line_bytes,
           coalesce(covered.n, 0) AS n_repeat_words,
           len([word FOR word IN words IF regexp_matches(word, '[^[:punct:][:digit:]]')]) AS n_lettered,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_upper,
           length(regexp_replace(body, '[^a-z]+', '', 'g')) AS n_lower,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_cut
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * dup_line_bytes > 20 * n_bytes
            OR 100 * n_symbols > 10 * n_words
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
            OR 100 * n_lettered < 80 * n_words
            OR n_upper > n_lower AND 100 * n_upper > 30 * word_chars
            OR n_lines > 1 AND 100 * n_bullets > 90 * n_lines
            OR n_cut > 1 AND 100 * n_cut > 30 * n_lines) AS kept
FROM counted
"""
