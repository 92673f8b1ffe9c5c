"""Tests for Merkle tree fingerprints: root hashes check text equality and subtrees locate differences."""

from pyspark.sql.functions import when

from feedweir.llm.fingerprints import compare_trees, merkle_tree, with_fingerprints
from tests.helpers import create_df, collect_rows
from tests.llm.corpora import create_corpus_df, generate_text, collect_results


def compare_text_pairs(spark, pairs):
    df = create_df(spark, pairs, "old STRING, new STRING").coalesce(1)
    return [
        row
        for (row,) in collect_rows(
            df.select(compare_trees(merkle_tree(df.old), merkle_tree(df.new)))
        )
    ]


def test_fingerprints_match_iff_texts_are_equal(spark, rows):
    variants = [
        (0, text)
        for text in ("A. B.", "A.\nB.", "A.\n\nB.", "B. A.", "A. B. ", "a. B.")
    ]
    actual = collect_results(
        with_fingerprints(create_corpus_df(spark, rows + variants)),
        "text",
        "fingerprint",
    )
    pairs = {(text or "", fingerprint) for text, fingerprint in actual}
    assert len(actual) == len(rows + variants)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_tree_levels_split_on_sentences_lines_and_blank_lines(spark):
    ((tree,),) = collect_results(
        with_fingerprints(create_corpus_df(spark, [(1, "One. Two.\n\nThree. Four")])),
        "tree",
    )
    assert tree["sentences"]["ends"] == [5, 10, 11, 18, 22]
    assert tree["paragraphs"]["ends"] == [2, 3, 5]
    assert tree["sections"]["ends"][-2:] == [2, 3]


def test_diff_locates_edits_at_sentence_level(spark):
    head, middle, tail = (generate_text(seed, 3000) for seed in range(3))
    old = f"{head} Soon to be changed. {middle}\nTo be deleted. Wholly.\n{tail}"
    new = f"Brand néw.\n{head} Changed. {middle}\n{tail}"
    (diff,) = compare_text_pairs(spark, [(old, new)])
    removed = [old.encode()[span["start"] : span["end"]] for span in diff["removed"]]
    added = [new.encode()[span["start"] : span["end"]] for span in diff["added"]]
    assert removed == [b"Soon to be changed. ", b"To be deleted. Wholly.\n"]
    assert added == ["Brand néw.\n".encode(), b"Changed. "]
    assert diff["likeness"] == 1 - len(b"".join(removed + added)) / len(
        (old + new).encode()
    )


def test_similarity_of_empty_reordered_and_repeated_text(spark):
    diffs = compare_text_pairs(
        spark,
        [(None, ""), ("", "A."), ("A.\nB.\n", "B.\nA.\n"), ("A.\n", "A.\nA.\nA.\n")],
    )
    assert [(row["is_equal"], row["likeness"]) for row in diffs] == [
        (True, 1),
        (False, 0),
        (False, 1),
        (False, 0.5),
    ]


def test_comparison_with_null_tree_returns_null(spark):
    trees = with_fingerprints(create_corpus_df(spark, [(1, "A.")]))
    assert collect_rows(
        trees.select(compare_trees(trees.tree, when(trees.doc_id < 0, trees.tree)))
    ) == [(None,)]


def test_empty_corpus_returns_no_rows(no_docs):
    assert collect_results(with_fingerprints(no_docs)) == []
