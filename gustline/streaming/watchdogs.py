"""Streaming jobs that detect missing events: inactive stations and start commands with no response.

Timeouts use the stream's latest event time, never the wall clock, so a replay produces the same alarms.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    to_micros,
    period_index,
    add_micros,
)
from gustline.functions.numbers import floor_div
from gustline.operators.publishing import filter_valid_readings
from gustline.operators.switch import (
    EVENT_ORDER,
    START,
    build_event_timeline,
    build_switch_events,
)
from gustline.operators.timeline import nearest
from gustline.streaming.job import MicroBatchJob, Period, Snapshots
from gustline.streaming.paired import PairedStreamJob
from gustline.workspace import cached


class SilenceAlarms(MicroBatchJob):
    """Open an alarm when a device is inactive for longer than `limit`, and close it when the device reports again.

    Expects messages to arrive in `enqueued_utc` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limit: timedelta = timedelta(minutes=30),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.limit = to_micros(limit)
        state_schema = "device_id string, last_heard timestamp"
        self.last_heard = Snapshots(spark, f"{root}/last_heard", state_schema)
        self.alarms = self.table(
            "alarms", f"{state_schema}, heard_again timestamp", "last_heard"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.last_heard.before(batch_id)
        # A gap within a bucket of width `limit` cannot exceed the limit, so only each bucket's min and max matter.
        time_buckets = (
            previous_state.union(batch.select("device_id", "enqueued_utc"))
            .groupBy(
                "device_id", period_index("last_heard", self.limit).alias("period_no")
            )
            .agg(
                F.min("last_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
        )
        next_event_time = F.lead("first_heard").over(
            Window.partitionBy("device_id").orderBy("period_no")
        )
        with cached(
            time_buckets.select(
                "device_id", "last_heard", next_event_time.alias("heard_again")
            )
        ) as gaps:
            is_open = F.col("heard_again").isNull()
            self.last_heard.save(gaps.filter(is_open), batch_id)
            was_overdue = self._overdue_at(
                _get_max_event_time(previous_state)
            ).eqNullSafe(True)
            is_new_alarm = (
                is_open & self._overdue_at(_get_max_event_time(gaps)) & ~was_overdue
            )
            self.alarms.upsert(
                gaps.filter(is_new_alarm | self._overdue_at(F.col("heard_again"))),
                previous_state.columns,
            )

    def result(self) -> DataFrame:
        """Return the alarms, each with its duration of inactivity so far."""
        end_time = F.coalesce(
            "heard_again", _get_max_event_time(self.last_heard.latest())
        )
        silent_s = floor_div(
            F.unix_micros(end_time) - F.unix_micros("last_heard"), MICROS_PER_SECOND
        )
        return self.alarms.read().withColumn("silent_s", silent_s)

    def _overdue_at(self, event_time: Column) -> Column:
        return event_time > add_micros("last_heard", self.limit)


class CommandResponses(PairedStreamJob):
    """Match each start command to its device's first valid reading within `timeout`.

    A command is immediately written as unanswered and stays in state while a reading could still change its
    outcome. A reading stays in state while a matching command could still arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout: timedelta = timedelta(minutes=20),
        partition_by: Period = "day",
    ) -> None:
        super().__init__(spark, root, partition_by)
        self.patience = to_micros(timeout)
        state_schema = (
            "device_id string, idx timestamp, is_reading boolean, event_id bigint"
        )
        self.waiting = Snapshots(spark, f"{root}/waiting", state_schema)
        outcomes_schema = """
            command_id bigint, device_id string, ts timestamp, answered boolean, reading_id bigint,
            answered_at timestamp"""
        self.outcomes = self.table("outcomes", outcomes_schema, "ts")

    def paired_events(self, readings: DataFrame, commands: DataFrame) -> DataFrame:
        start_commands = commands.filter(F.col("method_name") == START)
        return build_switch_events(
            filter_valid_readings(readings), start_commands
        ).select("device_id", *EVENT_ORDER)

    def process_until(
        self, events: DataFrame, batch_id: int, watermark: Column
    ) -> None:
        events = events.unionByName(self.waiting.before(batch_id))
        deadline = add_micros("idx", self.patience)
        matched = (
            build_event_timeline(events)
            .look_ahead(
                events,
                reading=nearest(
                    F.when(F.col("is_reading"), F.struct("idx", "event_id"))
                ),
            )
            .withColumn(
                "answer", F.when(F.col("reading.idx") <= deadline, F.col("reading"))
            )
        )
        # The next micro-batch may have more events at the latest timestamp, so results that depend on it are not final.
        finalized_at = F.when(F.col("is_reading"), F.col("idx")).otherwise(
            F.coalesce("answer.idx", deadline)
        )
        is_pending = ~(finalized_at < add_micros(watermark, -1)).eqNullSafe(True)
        with cached(
            matched.filter(~F.col("is_reading") | is_pending)
        ) as relevant_events:
            self.outcomes.upsert(
                _to_command_outcomes(relevant_events.filter(~F.col("is_reading"))),
                ["command_id"],
            )
            self.waiting.save(relevant_events.filter(is_pending), batch_id)

    def result(self) -> DataFrame:
        """Return the outcome of every start command so far."""
        return self.outcomes.read()


def _to_command_outcomes(commands: DataFrame) -> DataFrame:
    return commands.select(
        F.col("event_id").alias("command_id"),
        "device_id",
        F.col("idx").alias("ts"),
        F.col("answer").isNotNull().alias("answered"),
        F.col("answer.event_id").alias("reading_id"),
        F.col("answer.idx").alias("answered_at"),
    )


def _get_max_event_time(df: DataFrame) -> Column:
    """Return the maximum `last_heard` in `df` as a literal, or null if `df` is empty."""
    return timestamp_literal(df.agg(F.max(F.unix_micros("last_heard"))).first()[0])
