"""Tests that token IDs round-trip through Simple-8b encoding and shard files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from feedweir.llm import simple8b, token_shards
from feedweir.llm.batches import map_tasks
from feedweir.llm.queries import token_shard_index
from feedweir.llm.token_shards import ShardReader, read_token_shards, write_token_shards
from feedweir.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import rank

TOKENIZER = "byte_bpe_50k.json"

# One (bit width, length) pair per span of token IDs.
SPAN_SPECS = st.lists(
    st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 61, 239, 480, 700])),
    max_size=6,
)


def encode_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(SPAN_SPECS, SPAN_SPECS)
def test_ids_round_trip_through_encoding_and_concatenation(first_specs, second_specs):
    rng = np.random.default_rng(0)
    parts = [
        np.concatenate(
            [[2**32 - 1], *(rng.integers(0, 2**bits, n) for bits, n in specs)]
        ).astype(np.uint32)
        for specs in (first_specs, second_specs)
    ]
    encoded = simple8b.concatenate([simple8b.encode(ids) for ids in parts])
    assert simple8b.decode(encoded).tolist() == np.concatenate(parts).tolist()


def test_words_are_fully_packed_and_outliers_are_escaped():
    assert simple8b.encode(np.zeros(480, np.uint32)).words.tolist() == [0, 0]
    encoded = simple8b.encode(
        np.array([1000, 1001, 70_000, 1002, 1003, 1004] * 80, np.uint32)
    )
    slots = [1000, 1001, 0b1111111111, 1002, 1003, 1004]
    assert encoded.words[0] == (10 << 60) + sum(
        value << (10 * slot) for slot, value in enumerate(slots)
    )
    assert encoded.escapes[:2].tolist() == [70_000, 70_000]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, docs, rows, tmp_path):
    shard_dir = tmp_path / "token shards"
    manifest = collect_rows(
        write_token_shards(
            docs, str(shard_dir), tokenizer_path(TOKENIZER), 2, shard_bytes=4000
        )
    )
    (shard_dir / "shard-00000-0000-abandoned.s8b").write_text(
        "made up: what a lost executor left half written"
    )
    stored = sorted(
        collect_rows(read_token_shards(spark, str(shard_dir))), key=lambda row: row[1]
    )

    assert_same_rows(
        [(row[0], row[3]) for row in stored],
        zip([doc_id for doc_id, _ in rows], encode_token_ids(rows)),
    )
    assert [rank(row[0]) for row in stored] == sorted(
        rank(doc_id) for doc_id, _ in rows
    )
    assert [row[1] for row in stored] == [0, *accumulate(row[2] for row in stored)][:-1]
    assert len(manifest) > 3

    name, start, _, n_tokens, n_bytes = max(manifest, key=lambda entry: entry[3])
    content = (shard_dir / name).read_bytes()
    token_stream = np.frombuffer(b"".join(row[3] for row in stored), "<u4")
    assert len(content) == n_bytes < 2.3 * n_tokens
    for first, last in [
        (0, 1),
        (479, 481),
        (960, 1440),
        (5000, 9001),
        (n_tokens - 1, n_tokens),
    ]:
        assert (
            ShardReader(pa.BufferReader(content)).ids(first, last).tolist()
            == token_stream[start:][first:last].tolist()
        )
    with pytest.raises(ValueError, match="no complete token shard"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_task_retry_after_write_does_not_drop_or_duplicate_documents(
    spark, docs, rows, tmp_path, monkeypatch
):
    def map_and_fail_once(df, func, schema):
        def fail_after_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost on purpose")

        return map_tasks(df, fail_after_first_attempt, schema)

    monkeypatch.setattr(token_shards, "map_tasks", map_and_fail_once)
    manifest_df = write_token_shards(docs, str(tmp_path), tokenizer_path(TOKENIZER), 2)
    assert len(list(tmp_path.glob("*.s8b"))) == 2 * manifest_df.count()
    assert_same_rows(
        read_token_shards(spark, str(tmp_path)).select("ids"),
        zip(encode_token_ids(rows)),
    )


def test_output_directory_is_write_once_even_for_empty_corpus(
    spark, no_docs, docs, tmp_path
):
    assert write_token_shards(
        no_docs, str(tmp_path), tokenizer_path(TOKENIZER), 2
    ).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(docs, str(tmp_path), tokenizer_path(TOKENIZER), 2)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, corpus_dir, sample_rows):
    sorted_rows = sorted(sample_rows, key=lambda row: row[0])
    ids = encode_token_ids(sorted_rows)
    lengths = [len(data) // 4 for data in ids]
    expected = zip(
        [doc_id for doc_id, _ in sorted_rows],
        [0, *accumulate(lengths)],
        lengths,
        map(zlib.crc32, ids),
    )
    assert_same_rows(token_shard_index(spark, corpus_dir), expected)
