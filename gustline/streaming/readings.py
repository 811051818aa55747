"""Stateful jobs that process each device's raw readings in arrival order.

Each device's saved state is unioned with the micro-batch as an extra row, with null ordering columns so that it
sorts first. Running aggregates continue from that row, and a `Timeline` can split a skewed device across tasks.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_SECOND,
    hour_ending,
    to_micros,
    utc_midnight,
)
from gustline.functions.message_ids import MESSAGE_PREFIX, format_id
from gustline.functions.numbers import floor_div, from_hundredths
from gustline.functions.weather import HEAT_LIMIT, is_hot
from gustline.operators.publishing import temperature_alert, filter_valid_readings
from gustline.operators.rain import counter_increment
from gustline.operators.switch import (
    EVENT_ORDER,
    build_switch_events,
    with_switch_state,
)
from gustline.operators.timeline import Timeline, highest, nearest, total
from gustline.schemas import TABLES
from gustline.streaming.job import MicroBatchJob, Period, Snapshots
from gustline.streaming.paired import PairedStreamJob
from gustline.workspace import cached


class SequenceJob(MicroBatchJob):
    """A job whose output for a reading depends on earlier readings, tracked in one state row per device."""

    order: Sequence[str]
    state_schema: str

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.state = Snapshots(
            spark, f"{root}/state", f"device_id string, {self.state_schema}"
        )

    @abstractmethod
    def scan(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Add running aggregates to the state and event rows."""

    @abstractmethod
    def emit(self, events_df: DataFrame, batch_id: int) -> None:
        """Write the output for the scanned events."""

    @abstractmethod
    def remember(self) -> list[Column]:
        """Return the aggregate expressions that compute a device's next state from its scanned rows."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.carry_on(batch_df, batch_id)

    def carry_on(self, events_df: DataFrame, batch_id: int) -> None:
        """Apply events to each device's state and write the output. `events_df` is read more than once."""
        timeline = Timeline.fit(events_df, ["device_id"], self.order)
        combined_df = events_df.unionByName(
            self.state.before(batch_id), allowMissingColumns=True
        )
        with timeline.sliced_once(combined_df) as sliced_df, cached(
            self.scan(sliced_df, timeline)
        ) as scanned_df:
            self.emit(scanned_df.filter(self.is_event()), batch_id)
            self.state.save(
                scanned_df.groupBy("device_id").agg(*self.remember()), batch_id
            )

    def is_event(self) -> Column:
        """Check whether a row is a stream event rather than a state row."""
        return F.col(self.order[-1]).isNotNull()

    def last(self, col_name: str) -> Column:
        """Return an aggregate expression for a column's last non-null value."""
        return F.max_by(
            col_name, F.when(F.col(col_name).isNotNull(), F.struct(*self.order))
        ).alias(col_name)


class ReadingPublisher(PairedStreamJob, SequenceJob):
    """Track each station's switch state and message counter, buffering events until the watermark passes them."""

    order = EVENT_ORDER
    state_schema = "stops boolean, sent bigint"

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        schema = "reading_id bigint, device_id string, idx timestamp, message_id string, temperature_alert string"
        self.outbox = self.table("outbox", schema, "idx")
        event_schema = """
            reading_id bigint, device_id string, idx timestamp, temperature_alert string,
            is_reading boolean, event_id bigint, stops boolean"""
        self.held = Snapshots(spark, f"{root}/held", event_schema)

    def paired_events(
        self, readings_df: DataFrame, commands_df: DataFrame
    ) -> DataFrame:
        flagged_df = temperature_alert(filter_valid_readings(readings_df))
        return build_switch_events(
            flagged_df.select("reading_id", "device_id", "idx", "temperature_alert"),
            commands_df,
        )

    def process_until(
        self, events_df: DataFrame, batch_id: int, watermark: Column
    ) -> None:
        pending_df = events_df.unionByName(self.held.before(batch_id))
        is_ready = (F.col("idx") < watermark).eqNullSafe(True)
        self.carry_on(pending_df.filter(is_ready), batch_id)
        self.held.save(pending_df.filter(~is_ready), batch_id)

    def scan(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        is_sent = (F.col("is_reading") & ~F.col("stopped")).cast("bigint")
        switch_state_df = with_switch_state(df, timeline).withColumn(
            "sent", F.coalesce("sent", is_sent)
        )
        return timeline.look_back(switch_state_df, number=total("sent"))

    def emit(self, events_df: DataFrame, batch_id: int) -> None:
        sent_df = events_df.filter("sent = 1").withColumn(
            "message_id", format_id(MESSAGE_PREFIX, "number")
        )
        self.outbox.write_batch(sent_df, batch_id)

    def remember(self) -> list[Column]:
        return [self.last("stops"), F.sum("sent").alias("sent")]

    def result(self) -> DataFrame:
        """Return the messages in the outbox."""
        return self.outbox.read()


class HeatAlerts(SequenceJob):
    """Raise and clear alerts as a device crosses the heat limit, ignoring late and duplicate readings."""

    order = ["reading_id"]
    state_schema = "idx timestamp, hot boolean, raised bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limit: float = HEAT_LIMIT,
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.limit = limit
        schema = """
            reading_id bigint, device_id string, idx timestamp, temp_out double, transition string, alert_no bigint"""
        self.notifications = self.table("notifications", schema, "idx")

    def events(self, readings_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_readings(readings_df).filter(
            F.col("temp_out").isNotNull()
        )
        return valid_df.select(
            "reading_id",
            "device_id",
            "idx",
            "temp_out",
            is_hot(limit=self.limit).alias("hot"),
        )

    def scan(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        in_order_df = timeline.look_back(df, reached=highest("idx")).filter(
            "reached IS NULL OR idx > reached"
        )
        flagged_df = timeline.look_back(in_order_df, was_hot=nearest("hot")).withColumn(
            "changed", F.col("hot") != F.col("was_hot").eqNullSafe(True)
        )
        raised_count = F.coalesce(
            "raised", (F.col("changed") & F.col("hot")).cast("bigint")
        )
        return timeline.look_back(
            flagged_df.withColumn("raised", raised_count), raised_before=total("raised")
        )

    def emit(self, events_df: DataFrame, batch_id: int) -> None:
        transitions_df = events_df.filter("changed").withColumns(
            {
                "transition": F.when(F.col("hot"), "raised").otherwise("cleared"),
                "alert_no": F.col("raised_before") + F.col("raised"),
            }
        )
        self.notifications.write_batch(transitions_df, batch_id)

    def remember(self) -> list[Column]:
        return [
            F.max("idx").alias("idx"),
            F.max_by("hot", "idx").alias("hot"),
            F.sum("raised").alias("raised"),
        ]

    def result(self) -> DataFrame:
        """Return the alert notifications."""
        return self.notifications.read()


class RainToday(SequenceJob):
    """Compute each reading's cumulative device rainfall since local midnight, accounting for counter resets.

    Both `step` (the increment) and `midnight` (the running total at the start of the day) are in hundredths.
    The state row stores the day's total as its `step`, so that day's baseline is zero.
    """

    order = ["idx", "reading_id"]
    state_schema = "rain double, local_day date, step bigint"

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        schema = """
            reading_id bigint, device_id string, local_day date, rain_step decimal(10,1), rain_today decimal(18,1)"""
        self.totals = self.table("totals", schema, utc_midnight("local_day"))

    def events(self, readings_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_readings(readings_df).filter(F.col("rain").isNotNull())
        return valid_df.select(
            "device_id",
            *self.order,
            "rain",
            F.col("rec_time").cast("date").alias("local_day"),
        )

    def scan(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        lagged_df = timeline.look_back(
            df, last_rain=nearest("rain"), last_day=nearest("local_day")
        )
        increments_df = lagged_df.withColumn(
            "step", F.coalesce("step", counter_increment("rain", "last_rain"))
        )
        cumulative_df = timeline.look_back(
            increments_df, level=total("step")
        ).withColumn(
            "midnight",
            F.when(~F.col("local_day").eqNullSafe(F.col("last_day")), F.col("level")),
        )
        return timeline.look_back(
            cumulative_df, last_midnight=nearest("midnight")
        ).withColumn(
            "today",
            F.col("level") + F.col("step") - F.coalesce("midnight", "last_midnight"),
        )

    def emit(self, events_df: DataFrame, batch_id: int) -> None:
        rain_cols = {
            "rain_step": from_hundredths("step"),
            "rain_today": from_hundredths("today", "decimal(18,1)"),
        }
        self.totals.write_batch(events_df.withColumns(rain_cols), batch_id)

    def remember(self) -> list[Column]:
        return [
            self.last("rain"),
            self.last("local_day"),
            self.last("today").alias("step"),
        ]

    def result(self) -> DataFrame:
        """Return the running rainfall totals."""
        return self.totals.read()


class LateReadingRouter(SequenceJob):
    """Route readings more than `limit` behind their device's latest to `late`, and the rest to `timely`."""

    order = ["reading_id"]
    state_schema = "idx timestamp"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limit: timedelta = timedelta(minutes=10),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.limit = to_micros(limit)
        self.timely = self.table("timely", TABLES["station_readings"], "idx")
        self.late = self.table(
            "late", f"{TABLES['station_readings']}, lateness_us bigint", "idx"
        )

    def scan(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        running_max_df = timeline.look_back(df, reached=highest("idx"))
        return running_max_df.withColumn(
            "lateness_us", F.unix_micros("reached") - F.unix_micros("idx")
        )

    def emit(self, events_df: DataFrame, batch_id: int) -> None:
        is_late = (F.col("lateness_us") > self.limit).eqNullSafe(True)
        self.timely.write_batch(events_df.filter(~is_late), batch_id)
        self.late.write_batch(events_df.filter(is_late), batch_id)

    def remember(self) -> list[Column]:
        return [F.max("idx").alias("idx")]

    def result(self) -> DataFrame:
        """Return the device-hours with late readings, which the cold path must recompute."""
        timely_df = self.timely.read(self.late.partitions())
        hourly_df = (
            self.late.read()
            .unionByName(timely_df, allowMissingColumns=True)
            .groupBy("device_id", hour_ending("idx").alias("hour_end"))
            .agg(
                F.count("lateness_us").alias("late_readings"),
                F.count_if(F.isnull("lateness_us")).alias("timely_readings"),
                floor_div(F.max("lateness_us"), MICROS_PER_SECOND).alias(
                    "max_lateness_s"
                ),
            )
        )
        return hourly_df.filter(F.col("late_readings") > 0)
