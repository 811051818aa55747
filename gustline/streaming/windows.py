"""Time-window aggregations that accept arbitrarily late messages.

Without a watermark, Spark's state store would retain every window and message ID indefinitely. These jobs use
time-partitioned tables instead. Each micro-batch aggregates only its new messages and never rereads older ones.
"""

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_HOUR,
    to_micros,
    period_start,
    add_micros,
)
from gustline.functions.numbers import exact_difference
from gustline.operators.facts import (
    summaries_to_facts,
    hourly_summaries,
    merge_summaries,
)
from gustline.operators.messages import flatten_envelopes
from gustline.operators.sites import with_district
from gustline.schemas import HOUR_SUMMARY
from gustline.streaming.job import MicroBatchJob, Period
from gustline.workspace import cached

_DEVICE_WINDOW_KEY = ["device_id", "window_start"]


class CountingJob(MicroBatchJob):
    """Base job that deduplicates redelivered messages before counting. It tracks sequence numbers, not payloads."""

    measures: list[str]

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        dedup_schema = "hub_seq bigint, enqueued_utc timestamp"
        self.counted = self.first_copies(
            "counted", dedup_schema, "enqueued_utc", F.col("hub_seq")
        )

    @abstractmethod
    def count(self, messages: DataFrame, batch_id: int) -> None:
        """Aggregate deduplicated messages that were not seen in any earlier micro-batch."""

    def events(self, messages: DataFrame) -> DataFrame:
        return flatten_envelopes(messages).select(
            "hub_seq", "device_id", "enqueued_utc", *self.measures
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            self.counted.unseen(batch.distinct(), batch_id, times=batch)
        ) as new_messages:
            self.count(new_messages, batch_id)
            self.counted.table.write_batch(new_messages, batch_id)


class HourlyFactsUpdater(CountingJob):
    """Incrementally update the hourly facts from the stream, including the hour in progress."""

    measures = [
        "rec_time",
        "temp_out",
        "hum_out",
        "abs_pres",
        "wind_gust",
        "wind_avg",
        "rain_total",
    ]

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.hours = self.summary_table(
            "hours",
            HOUR_SUMMARY,
            merge_summaries,
            add_micros("enq_utctime", -MICROS_PER_HOUR),
        )

    def count(self, messages: DataFrame, batch_id: int) -> None:
        self.hours.upsert(hourly_summaries(messages), batch_id)

    def result(self) -> DataFrame:
        """Return the hourly facts with their message counts."""
        return summaries_to_facts(self.hours.read(), "messages")


class DistrictConditions(CountingJob):
    """Aggregate conditions per district and 15-minute window, with distinct counts of reporting and alerting devices.

    A device is counted in the micro-batch in which it first reports, or first alerts, in a window.
    """

    measures = ["temp_out", "wind_gust", "temperature_alert"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stations: DataFrame,
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.stations = stations
        roles_schema = "device_id string, window_start timestamp, alerting boolean"
        self.roles = self.first_copies(
            "roles",
            roles_schema,
            "window_start",
            F.struct(*_DEVICE_WINDOW_KEY, "alerting"),
        )
        conditions_schema = """
            district string, window_start timestamp, messages bigint, devices bigint, alerting_devices bigint,
            temp_min double, temp_max double, wind_gust_max double"""
        merge = partial(merge_summaries, key=["district", "window_start"])
        self.conditions = self.summary_table(
            "conditions", conditions_schema, merge, "window_start"
        )

    def count(self, messages: DataFrame, batch_id: int) -> None:
        per_device = messages.groupBy(
            "device_id",
            period_start("enqueued_utc", MICROS_PER_HOUR // 4).alias("window_start"),
        ).agg(
            F.count("*").alias("messages"),
            F.bool_or(F.col("temperature_alert") == "true").alias("alerting"),
            F.min("temp_out").alias("temp_min"),
            F.max("temp_out").alias("temp_max"),
            F.max("wind_gust").alias("wind_gust_max"),
        )
        exploded_roles = F.explode(
            F.when(F.col("alerting"), F.lit([False, True])).otherwise(F.lit([False]))
        )
        roles = per_device.select(*_DEVICE_WINDOW_KEY, exploded_roles.alias("alerting"))
        with cached(per_device), cached(
            self.roles.unseen(roles, batch_id)
        ) as new_roles:
            device_counts = new_roles.selectExpr(
                *_DEVICE_WINDOW_KEY,
                "int(NOT alerting) AS devices",
                "int(alerting) AS alerting_devices",
            )
            metrics = per_device.drop("alerting").withColumns(
                {"devices": F.lit(0), "alerting_devices": F.lit(0)}
            )
            enriched = with_district(
                metrics.unionByName(device_counts, allowMissingColumns=True),
                self.stations,
            )
            self.conditions.upsert(
                self.conditions.merge(enriched.drop("device_id")), batch_id
            )
            self.roles.table.write_batch(new_roles, batch_id)

    def result(self) -> DataFrame:
        """Return the conditions for each district and 15-minute window."""
        return self.conditions.read()


class SlidingRain(MicroBatchJob):
    """Aggregate each device's rainfall and peak gust over one-hour sliding windows that start every `slide`.

    Only min and max aggregates are stored. Duplicates do not affect them, so no deduplication state is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        slide: timedelta = timedelta(minutes=10),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        if MICROS_PER_HOUR % to_micros(slide):
            raise ValueError("the slide must divide one hour")
        self.slide = to_micros(slide)
        schema = "device_id string, window_start timestamp, rain_min double, rain_max double, wind_gust_max double"
        merge = partial(merge_summaries, key=_DEVICE_WINDOW_KEY)
        self.windows = self.summary_table("windows", schema, merge, "window_start")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per device and slide interval, so only those rows are expanded into windows.
        slide_aggregates = self.windows.merge(
            batch.select(
                "device_id",
                period_start("enqueued_utc", self.slide).alias("window_start"),
                F.col("rain_total").alias("rain_min"),
                F.col("rain_total").alias("rain_max"),
                F.col("wind_gust").alias("wind_gust_max"),
            )
        )
        sliding_window = F.window(
            "window_start", "1 hour", f"{self.slide} microseconds"
        )
        self.windows.upsert(
            self.windows.merge(
                slide_aggregates.withColumn("window_start", sliding_window["start"])
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the rainfall and peak gust for every window, including open windows."""
        return self.windows.read().select(
            "device_id",
            "window_start",
            add_micros("window_start", MICROS_PER_HOUR).alias("window_end"),
            exact_difference("rain_max", "rain_min").alias("rainfall"),
            "wind_gust_max",
        )
