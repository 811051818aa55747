"""Tests for the physical plan properties that let queries scale to large clusters."""

import re

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR
from gustline.operators import lookup, spans, timeline
from gustline.operators.timeline import Timeline, total
from gustline.plans import inputs
from gustline.plans.catalog import discover_queries
from tests.rows import time_at, make_hourly_record, create_hourly_df, values

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_hourly_facts_uses_one_pruned_scan_and_one_shuffle_of_partial_aggregates(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["hourly_facts"].run(spark, small_dir))
    assert (
        steps(plan, "Scan"),
        steps(plan, "Exchange"),
        steps(plan, "HashAggregate"),
    ) == (1, 1, 2)
    assert "envelope" not in plan and "temp_in" not in plan


def test_selecting_latest_load_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["rolling_rain_totals"].run(spark, small_dir))
    assert "temp_min" not in plan and not steps(plan, "SortAggregate")


def test_ranking_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["daily_top_stations"].run(spark, small_dir)
    )


def test_large_lookup_table_falls_back_to_salted_join_with_same_result(
    spark, monkeypatch, plan_of
):
    skewed_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(200).selectExpr("id AS key", "id * 2 AS twice")
    broadcast_join_df = lookup.join_lookup_table(
        skewed_df, lookup_df, ["key"], spread_by="id"
    )
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    salted_join_df = lookup.join_lookup_table(
        skewed_df, lookup_df, ["key"], spread_by="id"
    )
    assert (
        steps(plan_of(broadcast_join_df), "BroadcastHashJoin"),
        steps(plan_of(salted_join_df), "BroadcastHashJoin"),
    ) == (1, 0)
    assert (
        values(salted_join_df)
        == values(broadcast_join_df)
        == values(skewed_df.join(lookup_df, "key", "left"))
    )


def test_plan_stays_small_with_thousands_of_slice_boundaries(
    spark, sliced, monkeypatch, plan_of
):
    monkeypatch.setattr(timeline, "MIN_PARTITIONS", 8000)
    df = spark.range(100_000, numPartitions=2).withColumn("key", F.col("id") >= 0)
    fitted_timeline = Timeline.fit(df, ["key"], ["id"])
    assert fitted_timeline.cuts.count > 30_000
    running_totals_df = fitted_timeline.look_back(
        fitted_timeline.look_back(df, before=total(F.lit(1))), summed=total("before")
    )
    assert len(plan_of(running_totals_df)) < 20_000
    assert running_totals_df.filter(
        "before != id OR summed * 2 != id * (id - 1)"
    ).isEmpty()


def test_time_filter_is_pushed_down_and_not_widened_by_outlier(
    spark, small_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(spans, "MAX_SPANS", 2)
    time_filter = spans.build_time_range_filter(
        create_hourly_df(
            spark,
            [make_hourly_record(enq_utctime=time_at(hours=n)) for n in (-90, 0, 3)],
        ),
        "enq_utctime",
        MICROS_PER_HOUR,
    )
    all_hours_df = create_hourly_df(
        spark, [make_hourly_record(enq_utctime=time_at(hours=n)) for n in range(-99, 9)]
    )
    assert values(all_hours_df.filter(time_filter), "enq_utctime") == [
        (time_at(hours=n),) for n in (-90, 0, 1, 2, 3)
    ]
    assert "Or(And(GreaterThanOrEqual(enq_utctime" in plan_of(
        inputs.history(spark, small_dir).filter(time_filter)
    )
