"""Hot-path jobs for live tiles and line charts. Out-of-order and duplicate messages do not affect the results.

Each micro-batch writes rows only for the devices present in that batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_HOUR,
    timestamp_literal,
    to_micros,
    add_micros,
)
from gustline.operators.dashboard import (
    CHART_SERIES,
    HUB_ORDER,
    TILE_MEASURES,
    latest_conditions,
    latest_message,
    number_chart_points,
)
from gustline.operators.facts import rainfall
from gustline.operators.timeline import Timeline
from gustline.streaming.job import MicroBatchJob, Period

_MESSAGE_SCHEMA = "device_id string, enqueued_utc timestamp, hub_seq bigint"
_CONDITIONS_SCHEMA = f"{_MESSAGE_SCHEMA}, temp_out double, hum_out bigint, abs_pres double, wind_avg double, wind_gust double"


class LatestConditions(MicroBatchJob):
    """Maintain each device's latest measurements. A lightweight `LiveTiles` for dashboards without rainfall."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.conditions = self.summary_table(
            "conditions", _CONDITIONS_SCHEMA, latest_conditions
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return messages.select("device_id", *HUB_ORDER, *TILE_MEASURES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.conditions.upsert(latest_conditions(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the current conditions for each device."""
        return self.conditions.read()


class LiveTiles(MicroBatchJob):
    """Maintain one row of tiles per device: its latest measurements and rainfall over the preceding hour.

    Rainfall state needs only the latest occurrence of each rain counter value within the trailing hour.
    In dry weather, that is a single row per device regardless of message volume.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.tiles = self.summary_table(
            "tiles",
            f"{_CONDITIONS_SCHEMA}, rain_total double",
            _get_latest_per_counter_value,
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return messages.select("device_id", *HUB_ORDER, *TILE_MEASURES, "rain_total")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.tiles.upsert(_get_latest_per_counter_value(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the current tiles for each device."""
        tiles = (
            self.tiles.read()
            .groupBy("device_id")
            .agg(latest_message(), rainfall().alias("rain_last_hour"))
        )
        return tiles.select("device_id", "latest.*", "rain_last_hour").drop("hub_seq")


class LiveCharts(MicroBatchJob):
    """Deduplicate and store chart measurements as they arrive, and serve a trailing time window of `length`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = timedelta(hours=24),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.length = length
        schema = (
            f"{_MESSAGE_SCHEMA}, temp_out double, abs_pres double, wind_gust double"
        )
        self.points = self.first_copies(
            "points", schema, "enqueued_utc", F.col("hub_seq")
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return messages.select("device_id", *HUB_ORDER, *CHART_SERIES.values())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.points.table.write_batch(
            self.points.unseen(batch.distinct(), batch_id, times=batch), batch_id
        )

    def result(self, devices: Sequence[str] | None = None) -> DataFrame:
        """Return numbered chart points for `devices` (all by default). Partitions before the window are pruned."""
        table = self.points.table
        periods = self.points.table.partitions()
        window_start = add_micros(F.max("enqueued_utc"), -to_micros(self.length))
        bound_exprs = F.unix_micros(window_start), self.period_of(window_start).cast(
            "string"
        )
        # Use the latest non-empty partition, since one that is being written may still be empty.
        candidate_bounds = (
            table.read([period]).agg(*bound_exprs).first()
            for period in reversed(periods)
        )
        start_micros, start_period = next(
            (row for row in candidate_bounds if row[0] is not None), (None, "")
        )
        points = table.read([period for period in periods if period >= start_period])
        points = points.filter(F.col("enqueued_utc") > timestamp_literal(start_micros))
        if devices is not None:
            points = points.filter(F.col("device_id").isin(list(devices)))
        return number_chart_points(
            points, Timeline.fit(points, ["device_id"], HUB_ORDER)
        )


def _get_latest_per_counter_value(messages: DataFrame) -> DataFrame:
    """Return the latest message per device and rain counter value, within each device's trailing hour."""
    latest_per_value = messages.groupBy("device_id", "rain_total").agg(latest_message())
    latest_time = F.max("latest.enqueued_utc").over(Window.partitionBy("device_id"))
    recent = latest_per_value.withColumn("now", latest_time).filter(
        F.col("latest.enqueued_utc") >= add_micros("now", -MICROS_PER_HOUR)
    )
    return recent.select("device_id", "latest.*", "rain_total")
