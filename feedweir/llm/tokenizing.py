"""Encode text to token ids with the tokenizers library, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from feedweir.llm import ragged

# Ids are serialized as raw bytes of this dtype, so a trainer can memory-map them without parsing.
ID_TYPE = np.dtype("<u4")

# Larger chunks contain a higher proportion of duplicate words.
TOKENIZER_CHUNK_BYTES = 4 * 1024 * 1024

_CACHE_BYTES = 64 * 1024 * 1024

# The library uses a few hundred bytes of memory per token in a batch.
_LIBRARY_BATCH_BYTES = 128 * 1024

# The library's per-text overhead exceeds its per-word cost, so plain words are concatenated into lines.
_WORDS_PER_LINE = 64

_BYTE_LEVEL_SPACE = "Ġ"

_IS_DELIMITER = ragged.byte_lookup_table(b" \n.,")
_IS_ALPHANUMERIC = ragged.byte_lookup_table((ascii_letters + digits).encode())

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_WIDE_SPACE = ragged.byte_lookup_table(b"\xc2\x9a\xa0\x80\x81")

# Tokenizer steps that process the text on either side of a word boundary independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def configure_tokenizer_threads() -> None:
    """Use one tokenizer thread per task core (``spark.task.cpus``) rather than per machine core."""
    if task_context := TaskContext.get():
        os.environ["RAYON_NUM_THREADS"] = str(task_context.cpus())
        os.environ["TOKENIZERS_PARALLELISM"] = str(task_context.cpus() > 1).lower()


def library_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class WordCache:
    """Memoize a vectorized string function in Arrow arrays limited to roughly ``max_bytes``.

    When the cache is full, the newest entries are evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._function, self._max_bytes = func, max_bytes
        self._words = pa.array([], pa.binary())
        self._results = func(pa.array([], pa.string()))

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each UTF-8 encoded word."""
        dict_encoded = words.dictionary_encode()
        # Looking up cached words in the input needs a much smaller hash table than the reverse lookup.
        matches = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[matches[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        results = self._results.take(slots).take(dict_encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
        pa.default_memory_pool().release_unused()
        return results

    def _learn(self, words: pa.Array) -> None:
        batches = ragged.bounded_slices(ragged.row_offsets(words), _LIBRARY_BATCH_BYTES)
        results = [self._function(words[batch].view(pa.string())) for batch in batches]
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *results])


class DocumentEncoder:
    """Encode texts to exactly the ids a ``tokenizer.json`` produces for whole texts, without adding special tokens.

    If no tokenizer step crosses a word boundary, texts are split into words first. Otherwise they are
    tokenized whole. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        configure_tokenizer_threads()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _is_wordwise(json.loads(tokenizer_json))

        # A word boundary is marked by an end-of-word suffix on the last token or a leading space on the first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_mark = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_mark[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token[:1] == _BYTE_LEVEL_SPACE
            )
        self._encode = WordCache(
            self._encode_words if self.is_wordwise else self._encode_each
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        data, offsets = ragged.flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.is_wordwise:
            is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._encode(ragged.binary_array(data, boundaries))
        token_offsets = ragged.row_offsets(encoded)[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], end_id)
        return ids.astype(ID_TYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            library_ids(self._tokenizer, texts.to_pylist()), pa.list_(pa.uint32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words (a space plus letters) in lines, then split if each has exactly one boundary token."""
        is_plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain).to_numpy(zero_copy_only=False)
        lines = (
            "".join(plain[start : start + _WORDS_PER_LINE])
            for start in range(0, len(plain), _WORDS_PER_LINE)
        )
        ids = np.fromiter(
            chain.from_iterable(
                library_ids(self._tokenizer, [line])[0] for line in lines
            ),
            np.uint32,
        )
        markers = np.flatnonzero(self._is_mark[ids])
        if len(markers) != len(plain):
            return self._encode_each(words)
        plain_ids = pa.ListArray.from_arrays(
            np.append(0, markers + 1) if self._suffix else np.append(markers, len(ids)),
            ids,
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(~is_plain))]
        ).take(indices)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces or newlines after non-whitespace, and of periods or commas after an ASCII word."""
    offsets = np.flatnonzero(_IS_DELIMITER.take(data[2:])) + 2
    prev_bytes = data[offsets - 1]
    is_safe = _IS_ALPHANUMERIC.take(prev_bytes)
    non_alnum = np.flatnonzero(~is_safe)
    candidates = offsets[non_alnum]
    prev_bytes = prev_bytes[non_alnum]
    follows_whitespace = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & _MAY_BE_WIDE_SPACE[data[candidates - 2]]
    )
    is_safe[non_alnum] = (data[candidates] <= ord(" ")) & ~follows_whitespace
    return offsets[is_safe]


def _is_wordwise(config: dict) -> bool:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def affects_word_boundaries(token: dict) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            uses_context
            or token["content"].isalpha()
            or _IS_DELIMITER[list(token["content"].encode())].any()
        )

    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        bool(pre_tokenizers)
        and any(
            supported.items() <= pre_tokenizers[0].items()
            for supported in _WORD_SPLITTERS
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(config.get("normalizer"), "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(map(affects_word_boundaries, config.get("added_tokens", [])))
    )
