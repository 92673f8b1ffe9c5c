"""Merkle tree fingerprints for documents: equal roots mean equal texts, and differing branches locate the edits.

The tree levels are root, sections, paragraphs and sentences, so edits can be located even within a long paragraph.
A paragraph is a line including its line break. A section ends at a blank line or at a paragraph selected by its
hash (content-defined chunking). Texts without blank lines are therefore also split into sections, and an insertion
only affects adjacent boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from feedweir.llm import corpus
from feedweir.llm.batches import map_column
from feedweir.llm.sentences import sentence_ends
from feedweir.session import add_package_to_worker_path

_HASH_BYTES = 16
_MEAN_SECTION_PARAGRAPHS = 8

_LEVEL_TYPE = pa.struct({"hashes": pa.binary(), "ends": pa.list_(pa.int32())})
_TREE_TYPE = pa.struct(
    {
        "root": pa.string(),
        "sections": _LEVEL_TYPE,
        "paragraphs": _LEVEL_TYPE,
        "sentences": _LEVEL_TYPE,
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON_TYPE = pa.struct(
    {
        "is_equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle ``tree`` and its root hash as ``fingerprint``. Null text is treated as empty."""
    wrapped = corpus.wrap_rows(docs, merkle_tree(col("text")).alias("tree"))
    return corpus.unwrap_rows(
        wrapped, {"fingerprint": col("tree.root"), "tree": col("tree")}
    )


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree: the hex ``root`` hash, plus node hashes and child end offsets for each level."""
    return map_column(
        coalesce(text.cast("binary"), lit(b"")),
        lambda texts: pa.array(map(_build_tree, texts.to_pylist()), _TREE_TYPE),
        from_arrow_type(_TREE_TYPE).simpleString(),
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two texts using only their Merkle trees. Return null if either tree is null.

    ``removed`` and ``added`` are the byte ranges of unmatched sentences in the old and new text, respectively.
    ``likeness`` is the fraction of both texts' bytes outside those ranges. Moved content does not count as an
    edit, so ``likeness`` can be 1 even when ``is_equal``, which compares the root hashes, is false.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [_diff_trees(a.as_py(), b.as_py()) for a, b in zip(old_trees, new_trees)],
            _COMPARISON_TYPE,
        )

    add_package_to_worker_path(SparkSession.active())
    return arrow_udf(compare, from_arrow_type(_COMPARISON_TYPE))(old, new)


class _TreeLevel(NamedTuple):
    """The nodes of one tree level. Children are nodes of the next level down, or bytes at the sentence level."""

    hashes: bytes
    ends: list[int]

    @classmethod
    def over(
        cls, children: bytes, child_size: int, ends: list[int], prefix: bytes
    ) -> _TreeLevel:
        parts = (
            children[start * child_size : end * child_size]
            for start, end in pairwise([0, *ends])
        )
        return cls(
            b"".join([sha256(prefix + part).digest()[:_HASH_BYTES] for part in parts]),
            ends,
        )

    def hashes_of(self, nodes: Sequence[int]) -> list[bytes]:
        return [
            self.hashes[node * _HASH_BYTES : (node + 1) * _HASH_BYTES] for node in nodes
        ]

    def children(self, node: int) -> range:
        return range(self.ends[node - 1] if node else 0, self.ends[node])


def _build_tree(text: bytes) -> tuple[str, _TreeLevel, _TreeLevel, _TreeLevel]:
    ends = sentence_ends(text)
    sentences = _TreeLevel.over(text, 1, ends, b"sentence")

    line_ends = [
        count
        for count, end in enumerate(ends, 1)
        if text[end - 1 : end] == b"\n" or end == len(text)
    ]
    paragraphs = _TreeLevel.over(sentences.hashes, _HASH_BYTES, line_ends, b"paragraph")

    paragraph_spans = pairwise([0, *(ends[count - 1] for count in line_ends)])
    section_ends = [
        count
        for count, ((start, end), hash_byte) in enumerate(
            zip(paragraph_spans, paragraphs.hashes[::_HASH_BYTES]), 1
        )
        if hash_byte % _MEAN_SECTION_PARAGRAPHS == 0
        or end == len(text)
        or text[start:end].isspace()
    ]
    sections = _TreeLevel.over(paragraphs.hashes, _HASH_BYTES, section_ends, b"section")
    return (
        sha256(b"document" + sections.hashes).hexdigest(),
        sections,
        paragraphs,
        sentences,
    )


def _diff_trees(old: dict | None, new: dict | None) -> tuple | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return True, 1.0, [], []

    # Descend only into unmatched nodes.
    removed, added = ([range(len(tree["sections"]["ends"]))] for tree in (old, new))
    for level_name in ("sections", "paragraphs", "sentences"):
        old_level, new_level = _TreeLevel(**old[level_name]), _TreeLevel(
            **new[level_name]
        )
        old_nodes, new_nodes = (
            [node for nodes in side for node in nodes] for side in (removed, added)
        )
        old_hashes, new_hashes = old_level.hashes_of(old_nodes), new_level.hashes_of(
            new_nodes
        )
        removed = [
            old_level.children(node)
            for node in _unmatched_nodes(old_nodes, old_hashes, new_hashes)
        ]
        added = [
            new_level.children(node)
            for node in _unmatched_nodes(new_nodes, new_hashes, old_hashes)
        ]

    total_bytes = sum(old_level.ends[-1:] + new_level.ends[-1:])
    return (
        False,
        1 - sum(map(len, removed + added)) / total_bytes,
        _merge_adjacent_ranges(removed),
        _merge_adjacent_ranges(added),
    )


def _unmatched_nodes(
    nodes: list[int], hashes: list[bytes], other_hashes: list[bytes]
) -> list[int]:
    """Return the nodes that remain after matching their hashes one-to-one against ``other_hashes``."""
    remaining_counts = Counter(other_hashes)
    unmatched = []
    for node, digest in zip(nodes, hashes):
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_adjacent_ranges(spans: list[range]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        start = (
            merged.pop()[0] if merged and merged[-1][1] == span.start else span.start
        )
        merged.append((start, span.stop))
    return merged
