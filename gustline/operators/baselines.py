"""Sensor baseline statistics and all-time weather records."""

from operator import gt, lt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import EPSILON, snap_to_zero
from gustline.operators.messages import deduplicate_messages

CLIPPED_MEASURES = ["temp_out", "hum_out", "abs_pres"]

# Record name -> (hourly metric column, aggregate function, comparison that detects a new record).
RECORD_SPECS = {
    "hottest": ("temp_max", F.max, gt),
    "coldest": ("temp_min", F.min, lt),
    "wettest_hour": ("rainfall_hour", F.max, gt),
    "strongest_gust": ("wind_gust_max", F.max, gt),
    "highest_pressure": ("air_pressure_max", F.max, gt),
    "lowest_pressure": ("air_pressure_min", F.min, lt),
}

_BASELINES_SCHEMA = """
    device_id string, measure_name string, rounds bigint, kept bigint, dropped bigint,
    kept_mean double, kept_stddev double, kept_min double, kept_max double"""


def station_records(hours: DataFrame) -> DataFrame:
    """Return each device's all-time records: value, time set, previous value and number of times broken."""
    preceding_window = (
        Window.partitionBy("device_id")
        .orderBy("enq_utctime")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_records = hours.withColumns(
        {
            name: agg_func(metric).over(preceding_window)
            for name, (metric, agg_func, _) in RECORD_SPECS.items()
        }
    )
    records = with_prior_records.groupBy("device_id").agg(
        F.array(*map(_record_agg, RECORD_SPECS)).alias("records")
    )
    return records.select("device_id", F.inline("records")).filter(
        F.col("record_value").isNotNull()
    )


def _record_agg(name: str) -> Column:
    """Build the aggregate for one all-time record. Column `name` must hold the record value before each hour."""
    metric, agg_func, compare = RECORD_SPECS[name]
    breaks_record = compare(F.col(metric), F.col(name))
    sets_record = breaks_record | (F.isnotnull(metric) & F.isnull(name))
    return F.struct(
        F.lit(name).alias("record_name"),
        agg_func(metric).cast("double").alias("record_value"),
        F.max(F.when(sets_record, F.col("enq_utctime"))).alias("set_at"),
        agg_func(F.when(breaks_record, F.col(name)))
        .cast("double")
        .alias("previous_value"),
        F.count_if(breaks_record).alias("times_broken"),
    )


def clipped_sensor_baselines(messages: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute each sensor's baseline statistics by iterative sigma clipping until no outliers remain.

    Messages are scanned once to build a histogram per sensor. Its size is bounded by the sensor's resolution
    and range rather than by message volume, so all iterations can run within a single task.
    """
    histograms = (
        deduplicate_messages(messages, *CLIPPED_MEASURES)
        .unpivot("device_id", CLIPPED_MEASURES, "measure_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("device_id", "measure_name", "value")
        .count()
        .groupBy("device_id", "measure_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "count"))).alias("histogram")
        )
    )
    clipped = histograms.mapInArrow(
        lambda batches: (_sigma_clip(batch, num_sigmas) for batch in batches),
        _BASELINES_SCHEMA,
    )
    return clipped.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("kept_mean", "kept_stddev")}
    )


def _sigma_clip(batch: pa.RecordBatch, num_sigmas: float) -> pa.RecordBatch:
    """Apply vectorized sigma clipping to all histograms in a batch."""
    sensor_idx = pc.list_parent_indices(batch["histogram"]).to_numpy()
    values, counts = (
        field.to_numpy() for field in batch["histogram"].flatten().flatten()
    )
    starts = np.searchsorted(sensor_idx, np.arange(batch.num_rows))
    weights = counts.copy()
    iterations = np.zeros(batch.num_rows, np.int64)
    while True:
        inlier_counts = np.add.reduceat(weights, starts)
        mean = np.add.reduceat(weights * values, starts) / np.maximum(inlier_counts, 1)
        residuals = values - mean[sensor_idx]
        stddev = np.sqrt(
            np.add.reduceat(weights * residuals**2, starts)
            / np.maximum(inlier_counts, 1)
        )
        is_outlier = (weights > 0) & (
            np.abs(residuals) > num_sigmas * stddev[sensor_idx] + EPSILON
        )
        if not is_outlier.any():
            break
        iterations += np.logical_or.reduceat(is_outlier, starts)
        weights[is_outlier] = 0
    inliers = np.where(weights > 0, values, np.nan)
    stats = [
        mean,
        stddev,
        np.fmin.reduceat(inliers, starts),
        np.fmax.reduceat(inliers, starts),
    ]
    stat_names = ["kept_mean", "kept_stddev", "kept_min", "kept_max"]
    return pa.record_batch(
        {
            "device_id": batch["device_id"],
            "measure_name": batch["measure_name"],
            "rounds": iterations,
            "kept": inlier_counts,
            "dropped": np.add.reduceat(counts, starts) - inlier_counts,
            **{
                name: pa.array(stat, mask=inlier_counts == 0)
                for name, stat in zip(stat_names, stats, strict=True)
            },
        }
    )
