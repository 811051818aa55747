"""Test that concurrent actions inherit the caller's job group and all finish before an error propagates."""

import threading
import time

import pytest

from gustline.workspace import run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(num_rows: int) -> int:
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]


def test_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "hourly load")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "hourly load"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)


def test_error_propagates_only_after_all_actions_finish(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
