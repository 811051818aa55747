"""Tests that the digest index deduplicates texts across deliveries, reruns and sessions."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.exact_dedup import DigestIndex
from tests.comparing import assert_same_table
from tests.llm.corpus import collect_row_counts, documents

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_duplicates_report_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).arrow().read_all()
    assert_same_table(queries.exact_duplicates(spark, medium_dir).toArrow(), expected)


def test_admit_handles_edge_case_rows(spark, tmp_path):
    long_text = "x" * 2_000_000
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (None, "ab"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (6, ""),
        (7, "z"),
        (7, "z"),
        (7, "y"),
    ]
    docs_df = documents(
        spark, [*rows, (None, "only"), (8, long_text + "a"), (9, long_text + "b")]
    )
    assert collect_row_counts(
        DigestIndex(spark, str(tmp_path)).admit(docs_df, "first"), *RESULT_COLUMNS
    ) == Counter(
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (None, 2, 3, False),
                (3, 3, 1, True),
                (4, 4, 1, True),
            ],
            *[
                (5, 6, 2, False),
                (6, 6, 2, True),
                (7, 7, 2, True),
                (7, 7, 2, False),
                (7, 7, 1, True),
            ],
            *[(None, None, 1, True), (8, 8, 1, True), (9, 9, 1, True)],
        ]
    )


def test_incremental_delivery_adds_only_new_texts_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    index = DigestIndex(spark, path, buckets=4)
    index.admit(documents(spark, [(1, "old"), (2, "older")]), "monday")
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark.newSession(), path, buckets=7)
    delivery_df = documents(
        reopened.spark, [(9, "OLD"), (2, "older"), (3, "new"), (4, "new")]
    )
    expected = Counter(
        [(9, 1, 1, False), (2, 2, 1, False), (3, 4, 2, False), (4, 4, 2, True)]
    )
    assert [
        collect_row_counts(reopened.admit(delivery_df, "tuesday"), *RESULT_COLUMNS)
        for _ in range(2)
    ] == [expected, expected]
    assert reopened.buckets == 4
    assert collect_row_counts(reopened.entries(), "keep_id", "delivery") == Counter(
        [(1, "monday"), (2, "monday"), (4, "tuesday")]
    )


def test_index_is_sorted_and_not_shuffled_in_anti_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.admit(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(50)]), "first"
    )
    for path in tmp_path.glob("*.parquet"):
        digests = duckdb.read_parquet(str(path)).select("digest").fetchall()
        assert digests == sorted(digests)
    unseen_df = index.unseen(
        spark.range(45, 55).select(
            F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest")
        )
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    assert unseen_df.count() == 5


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start in (0, 30):
        index.admit(
            documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 50)]
            ),
            f"from {start}",
        )
    index.compact_into(str(tmp_path / "new"), buckets)
    compacted = index.compact_into(str(tmp_path / "new"), buckets)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("old", "new")
    ] == [4, buckets or 2]
    assert collect_row_counts(compacted.entries()) == collect_row_counts(
        index.entries()
    )
    result_df = compacted.admit(documents(spark, [(100, "7"), (101, "new")]), "later")
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        [(100, 7, 1, False), (101, 101, 1, True)]
    )


def test_deduplicate_preserves_full_rows_and_handles_empty_input(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    docs_df = documents(spark, [(1, "a", "x"), (2, "A", None), (2, "A", None)])
    assert index.deduplicate(docs_df.limit(0), "nothing").count() == 0
    deduped_df = index.deduplicate(docs_df, "something")
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) == collect_row_counts(
        docs_df.filter("doc_id = 2").distinct()
    )
