"""Tests that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from gustline.sources.tables import save_table
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    replace_words,
    make_junk_text,
    make_clean_text,
    table,
)

CLEAN_DOCS = [(n, make_clean_text(n), "abc"[n % 3]) for n in range(60)]
JUNK_DOCS = [(n, make_junk_text(n), "a") for n in range(100, 120)]
DUPLICATE_DOCS = [
    (200, make_clean_text(1).capitalize(), "b"),
    (201, replace_words(make_clean_text(2), [50], 0), "c"),
    CLEAN_DOCS[3],
]
EDGE_CASE_DOCS = [
    (None, make_clean_text("unnamed"), "a"),
    (300, None, "a"),
    (301, "", "a"),
    (302, make_clean_text("long", 30_000), None),
]


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    label_rows = [(row[0], 1) for row in CLEAN_DOCS[:40]] + [
        (row[0], 0) for row in JUNK_DOCS[:14]
    ]
    table(spark, "doc_id bigint, quality int", label_rows).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS,
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(
            save_table(stage(spark, stage_dfs[-1], corpus_dir), f"{corpus_dir}/{name}")
        )
    return stage_dfs


def test_removes_junk_then_exact_duplicates_then_near_duplicates(outputs):
    id_counts = [collect_row_counts(df, "doc_id") for df in outputs]
    assert id_counts[0] - id_counts[1] == Counter((row[0],) for row in JUNK_DOCS)
    assert id_counts[1] - id_counts[2] == Counter([(1,), (3,), (300,)])
    assert id_counts[2] - id_counts[3] == Counter([(201,)])


def test_rows_pass_through_unchanged(outputs):
    for input_df, output_df in zip(outputs[:4], outputs[1:5]):
        assert output_df.dtypes == input_df.dtypes and set(
            collect_row_counts(output_df)
        ) <= set(collect_row_counts(input_df))


def test_small_sources_are_upsampled_and_every_copy_is_tokenized(outputs, encoding):
    mixed_rows = outputs[4].collect()
    assert Counter(row.doc_id for row in mixed_rows)[0] == 3
    expected = Counter(
        (row.doc_id, tuple(encoding.encode_ordinary(row.text))) for row in mixed_rows
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in outputs[5].collect())
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
