"""Fleet availability metrics: restarts, lost messages, missing hours and daily uptime."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    parse_local_time,
    period_index,
    utc_day,
)
from gustline.functions.message_ids import message_number
from gustline.functions.numbers import floor_div
from gustline.operators.messages import deduplicate_messages
from gustline.operators.timeline import Timeline
from gustline.workspace import materialize

DEFAULT_INTERVAL_S = 48
MIN_VALID_CLOCK_YEAR = 2000


def sessionize_messages(messages: DataFrame) -> DataFrame:
    """Split each device's messages into sessions at counter resets, and count lost and resent messages in each.

    A reset is a drop to less than half of the previous number; smaller drops are treated as out-of-order messages.
    """
    parsed = messages.withColumns(
        {"sent_at": parse_local_time(), "number": message_number("message_id")}
    )
    valid_messages = parsed.filter(
        F.col("number").isNotNull() & (F.year("sent_at") >= MIN_VALID_CLOCK_YEAR)
    )
    sessionized = Timeline.fit(
        parsed, ["device_id"], ["sent_at", "number", "hub_seq"]
    ).number_runs(
        deduplicate_messages(valid_messages, "sent_at", "number"),
        "run_no",
        "number",
        lambda previous: previous.isNull() | (F.col("number") * 2 < previous),
    )
    return sessionized.groupBy("device_id", "run_no").agg(
        F.min("sent_at").alias("first_rec_time"),
        F.max("sent_at").alias("last_rec_time"),
        F.min("number").alias("low_number"),
        F.max("number").alias("high_number"),
        F.count("*").alias("messages"),
        (F.count("*") - F.count_distinct("number")).alias("resent"),
        (F.max("number") - F.min("number") + 1 - F.count_distinct("number")).alias(
            "lost"
        ),
    )


def find_missing_hour_ranges(history: DataFrame) -> DataFrame:
    """Find gaps in each device's hourly history and count the hours in each gap that are missing fleet-wide.

    Hours missing fleet-wide indicate a problem with the load job rather than the station. The fleet's loaded
    hours are broadcast as one bitmask per calendar day and joined to the days that each gap spans.
    """
    device_hours = history.select(
        "device_id", period_index("enq_utctime", MICROS_PER_HOUR).alias("hour")
    ).distinct()
    fleet_day_masks = device_hours.groupBy(
        floor_div(F.col("hour"), 24).alias("day")
    ).agg(F.bit_or(_hour_bit(F.col("hour"))).alias("loaded"))
    next_hour = F.lead("hour").over(Window.partitionBy("device_id").orderBy("hour"))
    gaps = device_hours.select(
        "device_id", (F.col("hour") + 1).alias("first"), (next_hour - 1).alias("last")
    )
    gap_days = gaps.filter(F.col("first") <= F.col("last")).withColumn(
        "day",
        F.explode(
            F.sequence(floor_div(F.col("first"), 24), floor_div(F.col("last"), 24))
        ),
    )
    first_of_day = F.greatest("first", F.col("day") * 24)
    last_of_day = F.least("last", F.col("day") * 24 + 23)
    gap_mask = _hour_bit(last_of_day) * 2 - _hour_bit(first_of_day)
    fleet_missing_hours = F.bit_count(
        gap_mask.bitwiseAND(F.bitwise_not(F.zeroifnull("loaded")))
    )
    return (
        gap_days.join(F.broadcast(fleet_day_masks), "day", "left")
        .groupBy("device_id", "first", "last")
        .agg(F.sum(fleet_missing_hours).alias("fleet_wide_hours"))
        .select(
            "device_id",
            F.timestamp_micros(F.col("first") * MICROS_PER_HOUR).alias("first_missing"),
            F.timestamp_micros(F.col("last") * MICROS_PER_HOUR).alias("last_missing"),
            (F.col("last") - F.col("first") + 1).alias("missing_hours"),
            "fleet_wide_hours",
        )
    )


def station_uptime_daily(
    messages: DataFrame,
    stations: DataFrame,
    default_interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Compare actual and expected daily message counts for every known device, including days with no messages."""
    daily_counts = materialize(
        deduplicate_messages(messages, "enqueued_utc")
        .groupBy("device_id", utc_day("enqueued_utc").alias("utc_day"))
        .agg(
            F.count("*").alias("messages"),
            F.bit_count(
                F.bit_or(_hour_bit(period_index("enqueued_utc", MICROS_PER_HOUR)))
            ).alias("hours_heard"),
        )
    )
    all_days = daily_counts.agg(F.sequence(F.min("utc_day"), F.max("utc_day"))).scalar()
    registry = stations.select(
        "device_id", "interval_s", F.lit(True).alias("registered")
    )
    devices = (
        daily_counts.select("device_id").distinct().join(registry, "device_id", "full")
    )
    date_spine = devices.withColumn("days", all_days).withColumn(
        "utc_day", F.explode("days")
    )
    interval = F.when(F.col("interval_s") > 0, F.col("interval_s")).otherwise(
        default_interval_s
    )
    return date_spine.join(daily_counts, ["device_id", "utc_day"], "left").select(
        "device_id",
        "utc_day",
        F.col("registered").isNotNull().alias("registered"),
        F.zeroifnull("messages").alias("messages"),
        F.zeroifnull("hours_heard").cast("bigint").alias("hours_heard"),
        (
            F.zeroifnull("messages").cast("double")
            * interval
            / (MICROS_PER_DAY // MICROS_PER_SECOND)
        ).alias("completeness"),
    )


def _hour_bit(hour_index: Column) -> Column:
    """Return the bit that represents an hour in a daily bitmask."""
    return F.call_function(
        "shiftleft", F.lit(1), F.pmod(hour_index, F.lit(24)).cast("int")
    )
