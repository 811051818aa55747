"""Approximate fleet-wide aggregates using sketches that stay small regardless of fleet size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, add_micros, utc_day, utc_midnight
from gustline.operators.sites import with_district

SKETCHED_MEASURES = ["temp_out", "abs_pres", "wind_gust"]
PERCENTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}

# These sizes give a KLL rank error of about 0.15% and a HyperLogLog relative error of about 0.4%.
KLL_SIZE = 2048
HLL_BITS = 16


def build_daily_quantile_sketches(
    messages: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one mergeable KLL quantile sketch per district, measure and UTC day."""
    sketches = (
        with_district(messages, stations, spread_by="hub_seq")
        .groupBy("district", utc_day("enqueued_utc").alias("utc_day"))
        .agg(
            *(
                F.kll_sketch_agg_double(name, KLL_SIZE).alias(name)
                for name in SKETCHED_MEASURES
            )
        )
    )
    by_measure = sketches.unpivot(
        ["district", "utc_day"], SKETCHED_MEASURES, "measure_name", "sketch"
    )
    return by_measure.filter(F.kll_sketch_get_n_double("sketch") > 0)


def estimate_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate percentiles per district and measure for each day, and for 'all' days by merging their sketches."""
    daily_sketches = sketches.withColumn(
        "period_name", F.col("utc_day").cast("string")
    ).drop("utc_day")
    merged_sketches = sketches.groupBy("district", "measure_name").agg(
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        F.lit("all").alias("period_name"),
    )
    return daily_sketches.unionByName(merged_sketches).select(
        "district",
        "measure_name",
        "period_name",
        F.kll_sketch_get_n_double("sketch").alias("value_count"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
            for name, quantile in PERCENTILES.items()
        ),
    )


def build_hourly_device_sketches(history: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of the reporting devices per hour."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), HLL_BITS)
    return history.groupBy(
        add_micros("enq_utctime", -MICROS_PER_HOUR).alias("hour_start")
    ).agg(sketch.alias("sketch"))


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct device count per UTC hour, day, week and month by merging hourly sketches."""
    day = utc_day("hour_start")
    period_starts = {
        "hour": F.col("hour_start"),
        "day": utc_midnight(day),
        "week": utc_midnight(F.trunc(day, "week")),
        "month": utc_midnight(F.trunc(day, "month")),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot("sketch", list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("hours_with_data"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_devices"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.01, max_error: float = 0.0025
) -> DataFrame:
    """Find the devices that send at least `min_share` of a day's messages, in one pass and in fixed memory.

    Each task keeps a Misra-Gries summary of 1/`max_error` counters per day. The merged summaries undercount
    a device by less than `max_error` of the day's messages, so every device that reaches `min_share` is
    reported and none below `min_share - max_error` is.
    """
    summarise_partition = partial(
        _build_misra_gries_summary, counters=round(1 / max_error)
    )
    message_keys = messages.select(
        F.unix_date(utc_day("enqueued_utc")).alias("day"), "device_id"
    )
    estimates = (
        message_keys.mapInArrow(
            summarise_partition, "day int, device_id string, count bigint"
        )
        .groupBy("day", "device_id")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    # At most 1 / (min_share - max_error) devices per day can reach the reporting threshold.
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("estimated_rows"))
    )
    top_devices = estimates.withColumn("place", rank).filter(
        F.col("place") <= int(1 / (min_share - max_error)) + 1
    )
    return (
        top_devices.join(
            message_keys.groupBy("day").agg(F.count("*").alias("day_rows")), "day"
        )
        .filter(F.col("estimated_rows") >= F.col("day_rows") * (min_share - max_error))
        .select(
            F.date_from_unix_date("day").alias("utc_day"),
            "device_id",
            "day_rows",
            "estimated_rows",
        )
    )


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        unit_counts = batch.append_column("count", pa.repeat(1, batch.num_rows))
        combined = pa.Table.from_batches(
            [unit_counts, *(chunk.cast(unit_counts.schema) for chunk in summary)]
        )
        counts = combined.group_by(["day", "device_id"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        summary = _prune_counters(
            counts.sort_by([("day", "ascending"), ("count_sum", "descending")]),
            counters,
        )
    yield from summary


def _prune_counters(sorted_counts: pa.Table, counters: int) -> list[pa.RecordBatch]:
    """Decrement each day's counts by its largest count outside the top `counters`, keeping only positive results."""
    days = sorted_counts["day"].to_numpy()
    counts = sorted_counts["count_sum"].to_numpy()
    cutoff_index = np.searchsorted(days, days) + counters
    exceeds_capacity = cutoff_index < np.searchsorted(days, days, side="right")
    decremented = counts - np.where(
        exceeds_capacity, counts.take(cutoff_index, mode="clip"), 0
    )
    return (
        sorted_counts.select(["day", "device_id"])
        .append_column("count", [decremented])
        .filter(decremented > 0)
        .to_batches()
    )
