"""Sentence boundary detection."""

from __future__ import annotations

import re

# A sentence ends at a newline, at terminal punctuation (plus any closing quotes or brackets) followed by whitespace,
# or at CJK terminal punctuation. Each alternative starts with a literal byte, so the regex engine can skip all others.
_SENTENCE_END = re.compile(
    "|".join(
        [
            r"\n",
            *(rf"{re.escape(terminator)}[\"')\]]*[ \t\r]+\n?" for terminator in ".!?"),
            *(rf"{terminator}[ \t\r]*\n?" for terminator in "。！？"),
        ]
    ).encode()
)


def sentence_ends(text: bytes) -> list[int]:
    """Return the end byte offset of each sentence in a UTF-8 text, including its trailing spaces and newline."""
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    if text and ends[-1:] != [len(text)]:
        ends.append(len(text))
    return ends
