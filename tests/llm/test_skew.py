"""Tests that a hot key holding a third of all rows is spread across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gustline.llm.skew import salted_join, with_group_aggregates
from tests.llm.corpus import collect_row_counts


@pytest.fixture
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 20)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id DIV 2) AS group")


def assert_balanced_and_equal(actual_df, expected_df) -> None:
    assert collect_row_counts(actual_df, *expected_df.columns) == collect_row_counts(
        expected_df
    )
    assert (
        max(collect_row_counts(actual_df.select(F.spark_partition_id())).values()) < 500
    )


def test_group_aggregates_match_window_function(rows):
    actual_df = with_group_aggregates(
        rows, "group", "id", F.count("*").alias("n"), having="n > 1"
    )
    expected_df = rows.withColumn(
        "n", F.count("*").over(Window.partitionBy("group"))
    ).filter("n > 1")
    assert_balanced_and_equal(actual_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = rows.sparkSession.range(0, 9000, 2).selectExpr(
        "id AS group", "string(id) AS name"
    )
    assert_balanced_and_equal(
        salted_join(rows, lookup_df, "group", "id", how),
        rows.join(lookup_df, "group", how),
    )
