"""Translation of JSON Schema patterns (ECMA 262) to the Java regex dialect used by Spark."""

from __future__ import annotations

import math
import re
from functools import cache

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# ECMA 262 whitespace and line terminators, for use inside a character class.
_WHITE_SPACE = (
    r"\t\n\x0B\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_LINE_ENDS = r"\n\r\u2028\u2029"

# Regex tokens that Java interprets differently, mapped to their Java equivalents.
_COMMON_REPLACEMENTS = {
    r"\s": f"[{_WHITE_SPACE}]",
    r"\S": f"[^{_WHITE_SPACE}]",
    r"\v": r"\x0B",
    r"\0": r"\x00",
}
_INSIDE_CLASS_REPLACEMENTS = {
    **_COMMON_REPLACEMENTS,
    "[": r"\[",
    "&": r"\&",
    "|": r"\|",
    "~": r"\~",
    r"\b": r"\x08",
}
_OUTSIDE_CLASS_REPLACEMENTS = {
    **_COMMON_REPLACEMENTS,
    "$": r"\z",
    ".": f"[^{_LINE_ENDS}]",
    "[]": "(?!)",
    "[^]": r"[\s\S]",
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}

# Java's matcher uses stack frames for each repetition of a group, and may do so for a character with a counted quantifier.
_MAX_GROUP_REPEATS = 100
_MAX_COUNTED_REPEATS = 1000

_CHARACTER = re.compile(r"\\0\d+|\\.|.", re.DOTALL)
_ELEMENT = re.compile(rf"\[(?:\\.|[^\]\\])*\]|{_CHARACTER.pattern}", re.DOTALL)


def to_java(pattern: str) -> str:
    """Translate a pattern to Java's dialect. In particular, ``$`` must not match before a trailing line break."""
    return "".join(map(_java_element, _ELEMENT.findall(pattern)))


def compiles(pattern: str) -> bool:
    """Check that a pattern compiles on the active session's JVM, to reject invalid patterns before any task runs."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(to_java(pattern))
        if may_overflow_stack(pattern):
            without_recursion(pattern)
    except (IllegalArgumentException, regex.error):
        return False
    return True


def may_overflow_stack(pattern: str) -> bool:
    """Return whether long input could cause a stack overflow in Java's matcher, which would crash the executor."""
    masked = "".join(
        element if len(element) == 1 else "x" for element in _ELEMENT.findall(pattern)
    )
    group_repeats = [
        max(int(upper_bound), 1)
        for upper_bound in re.findall(r"\)\{(?:\d+,)?(\d+)\}", masked)
    ]
    return (
        bool(re.search(r"\)(?:[*+]|\{\d+,\})", masked))
        or math.prod(group_repeats) > _MAX_GROUP_REPEATS
        or any(
            int(upper_bound) > _MAX_COUNTED_REPEATS
            for upper_bound in re.findall(r"\{\d+,(\d+)\}", masked)
        )
    )


@cache
def without_recursion(pattern: str) -> regex.Pattern:
    """Compile a pattern with the ``regex`` package, which keeps its backtracking state on the heap."""

    def translate_escape(escape: re.Match) -> str:
        if escape["control"]:
            return f"\\x{ord(escape['control']) % 32:02x}"
        return {r"\z": r"\Z", r"\k": r"\g"}.get(escape[0], escape[0])

    translated = re.sub(
        r"(?s)\\(?:c(?P<control>[A-Za-z])|.)", translate_escape, to_java(pattern)
    )
    return regex.compile(translated, regex.VERSION1 | regex.ASCII)


def _java_element(element: str) -> str:
    if element in _OUTSIDE_CLASS_REPLACEMENTS:
        return _OUTSIDE_CLASS_REPLACEMENTS[element]
    if element.startswith("[") and len(element) > 1:
        return (
            "["
            + "".join(
                _INSIDE_CLASS_REPLACEMENTS.get(part, part)
                for part in _CHARACTER.findall(element[1:-1])
            )
            + "]"
        )
    return element
