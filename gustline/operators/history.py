"""Deduplicate the serving table's hourly history, where reruns have appended multiple versions of an hour.

After `get_latest_hours`, a device has at most one row per hour (8,784 a year) regardless of message volume.
Operators on hourly data can therefore use plain per-device windows, while those on messages need a `Timeline`.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.schemas import FACT_FIELDS, HOUR_KEY

ROWS_PER_TASK = 600_000

Partitioner = Callable[[DataFrame], DataFrame]

_VALUES = [name for name in FACT_FIELDS if name not in HOUR_KEY]


def by_device(history: DataFrame) -> DataFrame:
    """Repartition by device so that per-device aggregations and windows need no further shuffle."""
    return history.repartition(_num_partitions(history, ROWS_PER_TASK), "device_id")


def by_time(history: DataFrame) -> DataFrame:
    """Range-partition by time for writing by day or month. A skewed hour is split across partitions."""
    return history.repartitionByRange(
        _num_partitions(history, ROWS_PER_TASK), "enq_utctime", "device_id"
    )


def get_latest_hours(
    history: DataFrame, partitioner: Partitioner | None = None
) -> DataFrame:
    """Return the latest version of each device and hour.

    Pass the `partitioner` that the next step needs so both share one shuffle. A partitioner triggers a row count.
    """
    partitioned = partitioner(history) if partitioner else history
    return (
        partitioned.groupBy(HOUR_KEY)
        .agg(*_latest_version_aggs())
        .select("row_id", *FACT_FIELDS)
    )


def reconcile_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each device and hour, with the version count and whether the versions conflict.

    Rows are counted and repartitioned first to bound the number of hours per task regardless of file size.
    """
    # Comparing versions takes twice as much memory per hour as selecting the latest.
    partitioned = history.repartition(
        _num_partitions(history, ROWS_PER_TASK // 2), *HOUR_KEY
    )
    reconciled = partitioned.groupBy(HOUR_KEY).agg(
        *_latest_version_aggs(),
        F.count("*").alias("versions"),
        reduce(or_, map(_has_conflicting_values, _VALUES)).alias("conflicting"),
    )
    return reconciled.select("row_id", *FACT_FIELDS, "versions", "conflicting")


def _num_partitions(history: DataFrame, rows_per_task: int) -> int:
    return max(
        history.sparkSession.sparkContext.defaultParallelism,
        math.ceil(history.count() / rows_per_task),
    )


def _latest_version_aggs() -> list[Column]:
    # Aggregate per column, not as a struct, so Spark uses hash instead of sort aggregation and prunes unused columns.
    return [
        F.max("row_id").alias("row_id"),
        *(F.max_by(name, "row_id").alias(name) for name in _VALUES),
    ]


def _has_conflicting_values(name: str) -> Column:
    return F.expr(
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
    )
