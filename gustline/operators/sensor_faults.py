"""Sensor fault detection on each station's time series of raw polls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros, add_micros
from gustline.functions.numbers import to_hundredths
from gustline.functions.weather import is_valid_status
from gustline.operators.timeline import Timeline, nearest

POLL_ORDER = ["idx", "reading_id"]


def find_lost_connection_episodes(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive polls that failed to reach the sensors, with its recovery time.

    Failed polls belong to the same episode exactly when they share the same next valid reading.
    """
    with_recovery = Timeline.fit(readings, ["device_id"], POLL_ORDER).look_ahead(
        readings, recovery=nearest(F.when(is_valid_status(), F.struct(*POLL_ORDER)))
    )
    lost_connection = F.col("status.lost_connection")
    return (
        with_recovery.filter(~is_valid_status())
        .groupBy("device_id", "recovery")
        .agg(
            F.min(F.struct(*POLL_ORDER))["reading_id"].alias("first_reading_id"),
            F.min("idx").alias("began_at"),
            F.max("idx").alias("last_failed_at"),
            F.min("recovery.idx").alias("recovered_at"),
            F.count_if(lost_connection).alias("lost_readings"),
            F.count_if(lost_connection.isNull()).alias("empty_readings"),
        )
        .drop("recovery")
    )


def find_stuck_sensor_runs(
    readings: DataFrame,
    min_readings: int = 10,
    min_duration: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Return runs in which the outdoor temperature was constant for at least `min_readings` and `min_duration`."""
    valid_readings = _filter_usable_temperatures(readings)
    with_run_ids = Timeline.fit(readings, ["device_id"], POLL_ORDER).number_runs(
        valid_readings,
        "run",
        "temp_out",
        lambda previous: ~previous.eqNullSafe(F.col("temp_out")),
    )
    runs = with_run_ids.groupBy("device_id", "run").agg(
        F.min("idx").alias("began_at"),
        F.max("idx").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("temp_out").alias("temp_out"),
    )
    meets_min_duration = F.col("ended_at") >= add_micros(
        "began_at", to_micros(min_duration)
    )
    return runs.filter(meets_min_duration & (F.col("readings") >= min_readings)).drop(
        "run"
    )


def find_temperature_spikes(
    readings: DataFrame,
    threshold: float = 8.0,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return readings more than `threshold` degrees above or below both the previous and the next reading.

    Readings are deduplicated by device and timestamp, keeping the first arrival, so a duplicate cannot mask a spike.
    """
    valid_readings = _filter_usable_temperatures(readings)
    deduplicated = valid_readings.groupBy("device_id", "idx").agg(
        F.min("reading_id").alias("reading_id"),
        F.min_by("temp_out", "reading_id").alias("temp_out"),
    )
    neighbour = nearest(F.struct("idx", "temp_out"))
    with_neighbours = Timeline.fit(readings, ["device_id"], ["idx"]).look_around(
        deduplicated, back={"before": neighbour}, ahead={"after": neighbour}
    )
    temp_deltas = [
        (to_hundredths("temp_out") - to_hundredths(f"{side}.temp_out")) / 100
        for side in ("before", "after")
    ]
    return with_neighbours.filter(
        (F.col("idx") <= add_micros("before.idx", to_micros(max_gap)))
        & (F.col("after.idx") <= add_micros("idx", to_micros(max_gap)))
        & (
            (F.least(*temp_deltas) > threshold)
            | (F.greatest(*temp_deltas) < -threshold)
        )
    ).select(
        "reading_id",
        "device_id",
        "idx",
        "temp_out",
        F.col("before.temp_out").alias("temp_before"),
        F.col("after.temp_out").alias("temp_after"),
    )


def _filter_usable_temperatures(readings: DataFrame) -> DataFrame:
    return readings.filter(is_valid_status() & F.col("temp_out").isNotNull())
