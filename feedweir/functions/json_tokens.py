"""Represent JSON values as *tokens*: strings that preserve a value's type and a number's original text.

Spark's JSON readers coerce values while parsing, so ``1971``, ``1971.0`` and ``"1971"`` become
indistinguishable and long numbers lose precision. Validation needs those differences. A token is

* for a number, ``true``, ``false`` or ``null``: its text as written;
* for a string: its unescaped text between double quotes;
* for an object or array: JSON text with sorted, distinct keys, in which every scalar has been
  replaced by a string that holds its token.

Spark's parser rejects very deep nesting and very long keys. In such lines, every container at a multiple of 500
levels is also stored as a string holding its token ("folded"), and long keys are hashed (see ``stored_key``).

A token's first character identifies its type, and SQL NULL is reserved for missing values. Functions
take and return Spark SQL expression strings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from hashlib import sha256
from typing import Any

from pyspark.sql import SparkSession

from feedweir.functions import decimals
from feedweir.functions.sql import case_when, let, quote, struct, fresh_variable

TYPES = ("object", "array", "string", "integer", "number", "boolean", "null")
TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# The lexical rules of JSON (RFC 8259) as Java regular expressions. Possessive quantifiers keep
# matching linear in time and constant in stack depth, regardless of line length.
_INTEGER = r"-?+(?:0|[1-9]\d*+)"
_FRACTION_AND_EXPONENT = r"(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_NUMBER = _INTEGER + _FRACTION_AND_EXPONENT
_KEYWORD = "true|false|null"
_UNQUOTED_SCALAR = f"{_NUMBER}|{_KEYWORD}"
_SPACE = r"[ \t\r\n]"
_PUNCTUATION = r"[ \t\r\n\[\]{}:,]*+"
_ANY_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_UNESCAPED_BODY = r'[^"\\\x00-\x1f]*+'
_VALUE_END = rf"(?={_SPACE}*+[,\]}}])"

# Each pattern consumes the text from the previous match up to the next value of its kind, so a
# replacement never starts inside a string.
_UP_TO_STRING_VALUE = (
    rf'\G((?:[^"{{,]++|[{{,](?:{_SPACE}*+"{_STRING_BODY}"{_SPACE}*+:)?+)*+)'
)
_UP_TO_UNQUOTED_VALUE = rf"\G({_PUNCTUATION}(?:{_ANY_STRING}{_PUNCTUATION})*+)"
_UP_TO_NUMBER = rf"\G({_PUNCTUATION}(?:(?:{_ANY_STRING}|{_KEYWORD}){_PUNCTUATION})*+)"
_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_ANY_STRING})*+[\[\]{{}}]'
_KEY_OR_OTHER_TEXT = rf'\G(?:[^"]++|{_ANY_STRING}(?:{_SPACE}*+:)?+)'

# The parser supports up to 1,000 levels of nesting and keys of up to 50,000 UTF-16 code units.
_FOLD_LEVELS = 500
_MAX_KEY_UNITS = 50_000

_UNQUOTED_ROOT = rf"\A{_SPACE}*+({_UNQUOTED_SCALAR})(?:{_SPACE}|\z)"
_DELIMITED_ROOT = rf'\A{_SPACE}*+[{{\["]'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session's variant parser to keep a duplicate key's last value instead of failing.

    Spark reads the setting when a query runs, not when it is built, so it must remain enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_token_tree(line: str) -> str:
    """Parse a line's first JSON value into a variant whose scalars are tokens, or NULL if malformed."""
    with_string_tokens = _replace(
        line, f'{_UP_TO_STRING_VALUE}"({_STRING_BODY})"', r'$1"\\"$2\\""'
    )
    tokenized = _replace(
        with_string_tokens,
        f"{_UP_TO_UNQUOTED_VALUE}({_UNQUOTED_SCALAR}){_VALUE_END}",
        '$1"$2"',
    )
    fallback = f"IF(octet_length({line}) > {4 * _FOLD_LEVELS}, {_parse_deeply_nested(_shorten_keys(tokenized))}, NULL)"
    return case_when(
        [
            (
                f"{line} RLIKE {quote(_DELIMITED_ROOT)}",
                f"coalesce(try_parse_json({tokenized}), {fallback})",
            ),
            (
                f"{line} RLIKE {quote(_UNQUOTED_ROOT)}",
                f"CAST(regexp_extract({line}, {quote(_UNQUOTED_ROOT)}) AS VARIANT)",
            ),
        ]
    )


def stored_key(key: str) -> str:
    """Return the key as stored in a token tree: unchanged, or hashed if it exceeds the parser's length limit."""
    if len(key.encode("utf-16-be", "surrogatepass")) <= 2 * _MAX_KEY_UNITS:
        return key
    return f"sha256:{sha256(key.encode(errors='replace')).hexdigest()}"


def overlong_key_map(line: str) -> str:
    """Build a map from hashed key (see ``stored_key``) to original key for each overlong key in a line."""
    fragment, key = fresh_variable(), fresh_variable()
    keys = f"array_distinct(array_compact(transform({_split_at_keys(line)}, {fragment} -> {_overlong_key(fragment)})))"
    key_map = (
        f"map_from_entries(transform({keys}, {key} -> struct({_hash_key(key)}, {key})))"
    )
    return f"IF(octet_length({line}) > {_MAX_KEY_UNITS}, {key_map}, NULL)"


def nesting_depth(line: str) -> str:
    """Return the maximum nesting depth of objects and arrays in a line."""
    acc, fragment = fresh_variable(), fresh_variable()
    depth = f"{acc}.depth + IF({_opens_container(fragment)}, 1, -1)"
    merge_expr = struct({"depth": depth, "most": f"greatest({acc}.most, {depth})"})
    return f"aggregate({_split_at_brackets(line)}, struct(0 AS depth, 0 AS most), ({acc}, {fragment}) -> {merge_expr}).most"


def flat_object_tokens(line: str, keys: Sequence[str]) -> str:
    """Tokenize an object without nesting or escapes (the common case) in a single regex pass.

    Returns an array: ``'}'``, then the token for each key, or ``''`` if the key is missing. For any other
    line, the first element is ``''``, the rest are undefined, and the caller must fall back to ``parse_token_tree``.
    """
    scalar_pattern = rf'"{_UNESCAPED_BODY}"|{_UNQUOTED_SCALAR}'
    # A key that requires escaping cannot occur in a line without escapes.
    key_patterns = [
        rf"\Q{key}\E" if re.fullmatch(_UNESCAPED_BODY, key) else "(?!)" for key in keys
    ]
    alternatives = [
        f'{key_pattern}" *+: *+({scalar_pattern})' for key_pattern in key_patterns
    ] + [f'{_UNESCAPED_BODY}" *+: *+(?:{scalar_pattern})']
    member_pattern = rf'"(?:{"|".join(alternatives)}) *+(?:, *+(?=")|(?=\}}))'
    # The object is optional and trailing text is consumed, so the replacement always covers the whole line.
    pattern = rf"(?s)\A(?: *+\{{ *+(?:{member_pattern})*+(\}}))?+.*+"
    groups = [len(keys) + 1, *range(1, len(keys) + 1)]
    separator = "\n"
    joined_tokens = _replace(
        line, pattern, separator.join(f"${group}" for group in groups)
    )
    return f"split({joined_tokens}, {quote(separator)})"


def flat_object_keys(line: str) -> str:
    """Extract the distinct keys from a line accepted by ``flat_object_tokens``."""
    member_pattern = r'\G[ {,]*+"([^"]*+)" *+: *+(?:"[^"]*+"|[^,}]*+)'
    return f"array_distinct(regexp_extract_all({line}, {quote(member_pattern)}))"


def json_skeleton(line: str) -> str:
    """Return the line with its string values emptied and each number reduced to ``10``, ``1.0`` or ``1e0``.

    Keys, types and nesting are preserved. Only well-formed values are replaced, so a malformed line stays malformed.
    """
    with_empty_strings = _replace(
        line, f'{_UP_TO_STRING_VALUE}"{_STRING_BODY}"', '$1""'
    )
    number_pattern = f"{_INTEGER}(?=([.eE]?)){_FRACTION_AND_EXPONENT}"
    return _replace(
        with_empty_strings, _UP_TO_NUMBER + number_pattern + _VALUE_END, r"$1\1$2\0"
    )


def is_single_json_value(text: str) -> str:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace.

    The parser stops after the first value. No trailing text is valid both inside an array and
    inside an object, so parsing the text wrapped in each detects it.
    """
    return (
        f"(try_parse_json('[' || {text} || ']') IS NOT NULL"
        f" AND try_parse_json('{{\"\":' || {text} || '}}') IS NOT NULL)"
    )


def has_type(token: str, type_name: str) -> str:
    """Check whether the value has the given JSON type. Integers are numbers with no fraction or exponent."""
    is_number = f"{token} >= '-' AND {token} < ':'"
    predicates = {
        "object": f"startswith({token}, '{{')",
        "array": f"startswith({token}, '[')",
        "string": f"startswith({token}, '\"')",
        "integer": " AND ".join(
            [is_number, *(f"NOT contains({token}, '{char}')" for char in ".eE")]
        ),
        "number": is_number,
        "boolean": f"{token} IN ('true', 'false')",
        "null": f"{token} = 'null'",
    }
    return f"({predicates[type_name]})"


def type_of(token: str) -> str:
    """Return the name of the value's narrowest JSON type."""
    map_entries = ", ".join(
        f"'{char}', '{type_name}'"
        for char, type_name in TYPE_BY_FIRST_CHARACTER.items()
    )
    numeric_type = case_when(
        [(f"{token} RLIKE '[.eE]'", "'number'"), (f"{token} IS NOT NULL", "'integer'")]
    )
    return f"coalesce(map({map_entries})[substr({token}, 1, 1)], {numeric_type})"


def unquote_token(string_token: str) -> str:
    return f"substr({string_token}, 2, length({string_token}) - 2)"


def is_quoted_number(token: str) -> str:
    """Check whether the value is a string consisting of exactly one JSON number."""
    pattern = rf'\A"{_NUMBER}"\z'
    return f"({token} RLIKE {quote(pattern)})"


def members(token: str) -> str:
    """Parse an object token into a map from key to token. Return NULL for other types."""
    return f"IF({has_type(token, 'object')}, from_json({token}, 'MAP<STRING, STRING>'), NULL)"


def items(token: str) -> str:
    """Parse an array token into an array of tokens. Return NULL for other types."""
    return f"IF({has_type(token, 'array')}, from_json({token}, 'ARRAY<STRING>'), NULL)"


def normal_form(token: str) -> str:
    """Normalize a token so equal JSON values compare equal regardless of key order and number formatting."""
    fragment = fresh_variable()
    # A fragment is one number, or all text up to the next. Numeric-looking keys are excluded by their trailing colon.
    fragment_pattern = quote(
        rf'(?:[^"]++|(?!"[-\d][^"]*+"[,\]}}]){_ANY_STRING})++|{_ANY_STRING}'
    )
    normalized_fragment = f"IF({is_quoted_number(fragment)}, {decimals.normal_form(unquote_token(fragment))}, {fragment})"
    normalized_container = f"array_join(transform(regexp_extract_all({token}, {fragment_pattern}, 0), {fragment} -> {normalized_fragment}), '')"
    return case_when(
        [
            (has_type(token, "number"), decimals.normal_form(token)),
            (
                f"{has_type(token, 'object')} OR {has_type(token, 'array')}",
                normalized_container,
            ),
        ],
        token,
    )


def normal_form_of(value: Any) -> str:
    """Return the ``normal_form`` of a constant loaded by ``json.loads`` with floats parsed as decimals."""
    if isinstance(value, dict | list):
        return normal_form(
            f"string(parse_json({quote(json.dumps(tokenize_constant(value)))}))"
        )
    if isinstance(value, str | bool | None):
        return quote(tokenize_constant(value))
    return decimals.constant_normal_form(value)


def tokenize_constant(value: Any) -> Any:
    """Recursively replace every scalar in a constant with its token."""
    if isinstance(value, dict):
        return {key: tokenize_constant(member) for key, member in value.items()}
    if isinstance(value, list):
        return [tokenize_constant(item) for item in value]
    if isinstance(value, bool | None):
        return json.dumps(value)
    return f'"{value}"' if isinstance(value, str) else str(value)


def _split_at_keys(text: str) -> str:
    return f"regexp_extract_all({text}, {quote(_KEY_OR_OTHER_TEXT)}, 0)"


def _overlong_key(fragment: str) -> str:
    """Return the unescaped key if a ``_split_at_keys`` fragment is an overlong key, otherwise NULL."""
    is_candidate = (
        f"""octet_length({fragment}) > {_MAX_KEY_UNITS} AND {fragment} LIKE '"%:'"""
    )
    key = f"string(try_parse_json({fragment}))"
    return f"IF({is_candidate} AND octet_length(encode({key}, 'UTF-16BE')) > {2 * _MAX_KEY_UNITS}, {key}, NULL)"


def _hash_key(key: str) -> str:
    return f"'sha256:' || sha2({key}, 256)"


def _shorten_keys(text: str) -> str:
    fragment = fresh_variable()
    shortened = (
        f"""coalesce('"' || {_hash_key(_overlong_key(fragment))} || '":', {fragment})"""
    )
    return (
        f"array_join(transform({_split_at_keys(text)}, {fragment} -> {shortened}), '')"
    )


def _split_at_brackets(text: str) -> str:
    return f"regexp_extract_all({text}, {quote(_UP_TO_BRACKET)}, 0)"


def _opens_container(fragment: str) -> str:
    return f"(endswith({fragment}, '[') OR endswith({fragment}, '{{'))"


def _join_fold_segments(pieces: str) -> str:
    """Concatenate fragments into segments ending at each bracket of a container to be folded, plus the remainder."""
    acc, fragment, end, index = (fresh_variable() for _ in range(4))
    depth = f"{acc}.depth"
    count = f"{acc}.count + 1"
    boundaries = f"{acc}.cuts"
    parent_depth = f"({depth} - IF({_opens_container(fragment)}, 0, 1))"
    next_state = struct(
        {
            "depth": f"{depth} + IF({_opens_container(fragment)}, 1, -1)",
            "count": count,
            "cuts": f"IF({parent_depth} > 0 AND {parent_depth} % {_FOLD_LEVELS} = 0, array_append({boundaries}, {count}), {boundaries})",
        }
    )
    initial_state = struct(
        {"depth": "0", "count": "0", "cuts": "CAST(array() AS ARRAY<INT>)"}
    )
    merge_expr = f"IF({depth} = 0 AND {count} > 1, {acc}, {next_state})"

    def build_segments(end_offsets: str) -> str:
        previous_end = f"coalesce(get({end_offsets}, {index} - 1), 0)"
        return f"transform({end_offsets}, ({end}, {index}) -> array_join(slice({pieces}, {previous_end} + 1, {end} - {previous_end}), ''))"

    return let(
        f"array_append(aggregate({pieces}, {initial_state}, ({acc}, {fragment}) -> {merge_expr}).cuts, size({pieces}))",
        build_segments,
    )


def _parse_deeply_nested(text: str) -> str:
    """Parse JSON of any depth, keeping open folded containers on a stack and parsing each when it closes."""
    stack = fresh_variable()
    segment = fresh_variable()

    def drop_top(count: int) -> str:
        return f"slice({stack}, {count + 1}, size({stack}))"

    def append_to_top(suffix: str) -> str:
        # Reject a leading colon: a folded container is a string, so it would be mistaken for a key.
        return (
            f"IF({suffix} RLIKE {quote(f'^{_SPACE}*+:')}, NULL, {stack}[0] || {suffix})"
        )

    def parse_segments(segments: str) -> str:
        before_bracket = f"left({segment}, length({segment}) - 1)"
        push_expr = f"concat(array(right({segment}, 1), {append_to_top(before_bracket)}), {drop_top(1)})"
        # Unicode escapes grow by a few characters per fold, whereas backslash escapes would double in length.
        token = f"string(try_parse_json({append_to_top(segment)}))"
        for char in '\\"':
            token = f"replace({token}, {quote(char)}, chr(92) || 'u{ord(char):04x}')"
        pop_expr = (
            f"""concat(array({stack}[1] || '"' || {token} || '"'), {drop_top(2)})"""
        )
        folded_json = (
            f"aggregate(slice({segments}, 1, size({segments}) - 1), CAST(array('') AS ARRAY<STRING>),"
            f" ({stack}, {segment}) -> IF({_opens_container(segment)}, {push_expr}, {pop_expr}),"
            f" {stack} -> {append_to_top(f'element_at({segments}, -1)')})"
        )
        return f"try_parse_json({folded_json})"

    return let(let(_split_at_brackets(text), _join_fold_segments), parse_segments)


def _replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"
