"""Apply a SentencePiece model's normalization rules, such as NFKC, with SentencePiece semantics.

The tokenizers library can load the same rules, but it replaces a whole grapheme with the mapping for its prefix. That
drops the accent on a full-width letter and the line feed after a carriage return.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

# Bit masks for a double-array trie unit: label, end-of-key flag and leaf value.
_LABEL = 0x800000FF
_ENDS_KEY = 0x100
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """A precompiled character map: the trie size, a trie of UTF-8 rule keys, then null-terminated replacements."""

    def __init__(self, charsmap: bytes, protected: Iterable[str] = ()) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = charsmap[trie_end:]
        protected_pattern = b"|".join(
            re.escape(text.encode())
            for text in sorted(protected, key=len, reverse=True)
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected_pattern else None
        )

    def apply(self, text: str) -> str:
        """Normalize text left to right by longest match, leaving ``protected`` strings unchanged."""
        data = text.encode()
        matches = self._longest_keys(np.frombuffer(data, np.uint8))
        if self._protected:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self._protected.finditer(data)
            }
        parts, cursor = [], 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += [data[cursor:start], replacement]
                cursor = end
        return b"".join([*parts, data[cursor:]]).decode()

    def _longest_keys(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each matching offset to its longest match's end and replacement, using a vectorized trie traversal."""
        matches = {}
        starts = np.arange(len(data))
        length = 1
        nodes = np.full(len(data), self._jumps[0])
        while len(starts):
            labels = data[starts + length - 1]
            nodes ^= labels
            units = self._units[nodes]
            nodes ^= self._jumps[nodes]
            is_prefix = (units & _LABEL) == labels
            is_key = is_prefix & ((units & _ENDS_KEY) > 0)
            for start, offset in zip(
                starts[is_key].tolist(), (self._units[nodes[is_key]] & _VALUE).tolist()
            ):
                matches[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            is_active = is_prefix & (starts + length < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
            length = length + 1
        return matches
