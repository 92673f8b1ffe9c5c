"""Sliding-window text spans used to detect duplicate passages."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from feedweir.llm import ragged
from feedweir.llm.corpus import DOCUMENT_KEY_COLUMNS, WHITE_SPACE
from feedweir.llm.sentences import sentence_ends

HASHED_SPANS_SCHEMA = "id long, tag long, start int, end int, high long, low long"

_IS_NON_WHITESPACE = ~ragged.byte_lookup_table(WHITE_SPACE)


@dataclass(frozen=True)
class SentenceSpans:
    """Extract and hash overlapping spans of sentences.

    A span starts at each sentence and covers at least ``min_sentences`` sentences. It is extended until it has
    ``min_bytes`` non-whitespace bytes, so short sequences like "Yes. No. Maybe." do not count as passages.

    A passage that starts and ends inside long sentences may contain no such span, so excerpts of ``excerpt_words``
    words are also emitted. An excerpt starts at each sentence that has no span of at most that length. Others start
    at the longest words within long sentences, spaced so that any verbatim copy of ``passage_words`` words shares
    a span with its original. ``passage_words=None`` disables excerpts, so sentences are kept or removed whole.
    """

    min_sentences: int = 2
    min_bytes: int = 100
    excerpt_words: int = 32
    passage_words: int | None = 51

    def __post_init__(self) -> None:
        if self.min_sentences < 1:
            raise ValueError("a span needs at least one sentence")
        if (
            self.passage_words is not None
            and not 0 < self.excerpt_words < self.passage_words
        ):
            raise ValueError(
                "an excerpt needs at least one word, and fewer than a passage"
            )

    def hashed(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per span, with its byte range and a hash that ignores whitespace and ASCII case."""
        texts = _SegmentedTexts(chunk["text"])
        first, last = self._sentence_runs(texts)
        first_words = texts.sentence_words[first]
        end_words = texts.sentence_words[last + 1]
        starts = texts.sentence_starts[first]
        ends = texts.sentence_ends[last]
        if self.passage_words is not None:
            excerpt_starts = self._excerpt_starts(
                texts, served=first[end_words - first_words <= self.excerpt_words]
            )
            excerpt_ends = excerpt_starts + self.excerpt_words
            first_words = np.append(first_words, excerpt_starts)
            end_words = np.append(end_words, excerpt_ends)
            starts = np.append(starts, texts.word_starts[excerpt_starts])
            ends = np.append(ends, texts.word_ends[excerpt_ends - 1])

        rows, (high, low) = texts.row_of(first_words), texts.hashes(
            first_words, end_words
        )
        columns = {
            **{name: chunk[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
            "start": (starts - texts.offsets[rows]).astype(np.int32),
            "end": (ends - texts.offsets[rows]).astype(np.int32),
            "high": high,
            "low": low,
        }
        # Keep each document's rows contiguous, since the key columns compress much better that way.
        return pa.record_batch(columns).take(np.argsort(starts, kind="stable"))

    def _sentence_runs(self, texts: _SegmentedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last sentence index of each whole-sentence span."""
        content_offsets = texts.solid_offsets[texts.sentence_words]
        rows = texts.row_of(texts.sentence_words[:-1])
        last_for_min_bytes = np.searchsorted(
            content_offsets[1:], content_offsets[:-1] + self.min_bytes
        )
        last = np.maximum(
            np.arange(len(rows)) + self.min_sentences - 1, last_for_min_bytes
        )
        first = np.flatnonzero(last < np.searchsorted(rows, rows, "right"))
        return first, last[first]

    def _excerpt_starts(self, texts: _SegmentedTexts, served: np.ndarray) -> np.ndarray:
        """Return the word indices at which excerpts start.

        These are the first word of each sentence not in ``served`` (those that already have a short enough span)
        and the longest word of each sliding window within a sentence. Ties go to the first word, so identical
        windows select the same word regardless of context.
        """
        window_size = self.passage_words - self.excerpt_words
        word_lengths = np.diff(texts.solid_offsets)
        first_words = texts.sentence_words[:-1]
        longest = window_starts = ragged.concat_ranges(
            first_words + 1, np.maximum(np.diff(texts.sentence_words) - window_size, 0)
        )
        for step in range(1, window_size):
            longest = np.where(
                word_lengths[window_starts + step] > word_lengths[longest],
                window_starts + step,
                longest,
            )
        starts = np.append(
            np.delete(first_words, served), longest[ragged.run_offsets(longest)[:-1]]
        )
        return starts[
            starts + self.excerpt_words <= texts.text_words[texts.row_of(starts) + 1]
        ]


class _SegmentedTexts:
    """Word and sentence boundaries for a batch of texts, as byte ranges into the concatenated texts.

    ``text_words`` and ``sentence_words`` are word offsets, and ``solid_offsets`` counts only non-whitespace bytes.
    Blank lines do not count as sentences, and a sentence's range excludes its trailing newline.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self.offsets = ragged.flat_bytes(pc.ascii_lower(texts))
        ends_per_text = [
            sentence_ends(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        text_starts = np.repeat(
            self.offsets[:-1], [len(ends) for ends in ends_per_text]
        )
        boundaries = np.append(
            0, np.fromiter(chain.from_iterable(ends_per_text), np.int64) + text_starts
        )

        is_non_whitespace = _IS_NON_WHITESPACE.take(data)
        self._solid = data[is_non_whitespace].tobytes()
        self.word_starts, self.word_ends = ragged.true_runs(
            is_non_whitespace, boundaries
        )
        self.solid_offsets = ragged.lengths_to_offsets(
            self.word_ends - self.word_starts
        )
        self.text_words = np.searchsorted(self.word_starts, self.offsets)

        word_offsets = np.searchsorted(self.word_starts, boundaries)
        sentences = np.flatnonzero(np.diff(word_offsets))
        self.sentence_words = np.append(word_offsets[sentences], len(self.word_starts))
        self.sentence_starts = boundaries[sentences]
        ends = boundaries[sentences + 1]
        self.sentence_ends = ends - (data[ends - 1] == ord("\n"))

    def row_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_words, word_indices, "right") - 1

    def hashes(self, first_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Return a 128-bit hash of each word range, split into two 64-bit halves."""
        ranges = zip(
            self.solid_offsets[first_words].tolist(),
            self.solid_offsets[end_words].tolist(),
        )
        digests = [xxh3_128_digest(self._solid[start:end]) for start, end in ranges]
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
