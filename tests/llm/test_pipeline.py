"""Integration tests for the corpus pipeline, where each stage processes the previous stage's output."""

import corpus_pipeline
from feedweir.workspace import materialize
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import generate_text, collect_results

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def generate_paragraph(seed, n_words):
    return generate_text(seed, n_words).replace("\n", " ")


def test_each_stage_removes_expected_content(spark, tmp_path):
    footer = "A footer that two pages share"
    passage = generate_paragraph(9, 60)
    texts = {
        1: f"{generate_paragraph(1, 200)}\n{footer}",
        2: "Too short.",
        3: f"{generate_paragraph(3, 80)}\n{footer}",
        4: f"{generate_paragraph(1, 200)} Almost a copy.",
        5: f"{generate_paragraph(5, 80)} {passage}",
        6: f"{passage} {generate_paragraph(6, 80)}",
    }
    docs = create_df(
        spark,
        [(n, text, None, "web", len(text)) for n, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    expected_changes = [
        {2: None},
        {3: generate_paragraph(3, 80)},
        {4: None},
        {6: generate_paragraph(6, 80)},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        docs, texts = materialize(stage(spark, docs, str(tmp_path))), texts | change
        assert docs.dtypes == create_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert_same_rows(
            docs,
            [(n, text, None, "web", len(text)) for n, text in texts.items() if text],
        )

    packed = corpus_pipeline.run(spark, str(tmp_path)).drop("offset")
    assert_same_rows(
        packed,
        collect_rows(corpus_pipeline.pack(spark, docs, str(tmp_path)).drop("offset")),
    )
    assert_same_rows(
        packed.select("doc_id", "sequence_id"), [(1, 0), (3, 0), (5, 0), (6, 0)]
    )


def test_line_and_passage_dedup_preserve_columns_and_row_count(spark, docs, rows):
    input_df = docs.selectExpr("*", "'mine' AS n_lines", "'mine' AS removed_spans")
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_passages):
        result_df = stage(spark, input_df, "")
        assert result_df.columns == input_df.columns
        assert collect_results(result_df, "n_lines", "removed_spans") == [
            ("mine", "mine")
        ] * len(rows)


def test_returns_no_pieces_when_all_documents_are_filtered_out(spark, tmp_path):
    create_df(spark, [(None, None, None, None, None)], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
