"""Tests for the compression-based quality classifier: held-out accuracy and edge-case handling."""

import zlib

import pytest

from gustline.llm import queries
from gustline.llm.quality import QualityClassifier, TrainingConfig
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_junk_text,
    make_clean_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
DOCUMENT_ROWS = [
    (n, make_clean_text(n) if n % 4 else make_junk_text(n)) for n in range(400)
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(400)]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        documents(spark, DOCUMENT_ROWS), table(spark, LABELS_SCHEMA, LABEL_ROWS)
    )


def scores(spark, classifier, *texts: str | None) -> list[float]:
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts)))
        .select(classifier.score())
        .collect()
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_scores(spark, medium_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_corpus_table(spark, medium_dir).count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out and row.quality is not None]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == label for row in held_out if row.quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
    assert sum((row.score - row.quality) ** 2 for row in held_out) < 0.03 * len(
        held_out
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    flipped_labels = [
        (n, label if zlib.crc32(str(n).encode()) % 5 else 1 - label)
        for n, label in LABEL_ROWS
    ]
    docs_df = documents(spark, DOCUMENT_ROWS)
    baseline_model, flipped_model = (
        queries.fit_quality_classifier(docs_df, table(spark, LABELS_SCHEMA, label_rows))
        for label_rows in (LABEL_ROWS, flipped_labels)
    )
    assert baseline_model == flipped_model


def test_fit_ignores_invalid_labels_and_duplicate_rows(spark, classifier):
    docs_df = documents(
        spark,
        [
            *DOCUMENT_ROWS,
            *DOCUMENT_ROWS[:9],
            (None, make_junk_text(-1)),
            (500, make_junk_text(-2)),
            (501, None),
        ],
    ).repartition(3)
    label_rows = [
        *LABEL_ROWS,
        *LABEL_ROWS[:9],
        (None, 1),
        (500, 0),
        (500, 1),
        (501, None),
        (999, 0),
    ]
    assert (
        QualityClassifier.fit(docs_df, table(spark, LABELS_SCHEMA, label_rows))
        == classifier
    )


def test_score_reflects_full_text(spark, classifier):
    clean_text = make_clean_text("a", 200_000)
    junk_text = make_junk_text("b", 200_000)
    clean_score, junk_score, empty_score, null_score = scores(
        spark,
        classifier,
        junk_text[:5000] + clean_text,
        clean_text[:5000] + junk_text,
        "",
        None,
    )
    assert (
        clean_score > 0.9 and junk_score < 0.1 and 0.3 < empty_score == null_score <= 1
    )


def test_filtering_keeps_good_rows_unchanged(spark, classifier):
    docs_df = documents(
        spark,
        [
            (None, make_clean_text("a")),
            (None, make_clean_text("a")),
            (7, make_junk_text("b")),
        ],
    )
    assert collect_row_counts(classifier.keep_good(docs_df)) == collect_row_counts(
        docs_df.filter("doc_id IS NULL")
    )
    assert classifier.keep_good(docs_df.limit(0)).count() == 0


def test_save_and_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "classifier"))
    assert QualityClassifier.load(spark, str(tmp_path / "classifier")) == classifier


def test_small_training_sample_still_separates_classes(spark):
    config = TrainingConfig(max_rows=30, max_bytes=20_000, dictionary_bytes=4096)
    model = QualityClassifier.fit(
        documents(spark, DOCUMENT_ROWS), table(spark, LABELS_SCHEMA, LABEL_ROWS), config
    )
    clean_score, junk_score = scores(
        spark, model, make_clean_text("a"), make_junk_text("b")
    )
    assert max(map(len, model.dictionaries)) <= 4096 and junk_score < 0.3 < clean_score


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.8)]
)
def test_too_few_labels_fall_back_to_smoothed_class_prior(spark, marks, share):
    model = QualityClassifier.fit(
        documents(spark, DOCUMENT_ROWS), table(spark, LABELS_SCHEMA, marks)
    )
    assert scores(
        spark, model, make_clean_text("a"), make_junk_text("b")
    ) == pytest.approx([share, share])


def test_identical_training_texts_yield_score_near_class_prior(spark):
    model = QualityClassifier.fit(
        documents(spark, [(n, None) for n in range(400)]),
        table(spark, LABELS_SCHEMA, LABEL_ROWS),
    )
    assert scores(spark, model, make_clean_text("a")) == pytest.approx([0.75], abs=0.01)
