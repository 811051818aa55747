"""Compute rainfall from cumulative station counters, and find rain events and dry spells in the hourly history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_HOUR,
    hour_ending,
    local_day_of_hour,
    to_micros,
    period_index,
    add_micros,
    utc_day_of_hour,
)
from gustline.functions.numbers import exact_difference, from_hundredths, to_hundredths
from gustline.functions.weather import is_valid_status
from gustline.operators.facts import rainfall
from gustline.operators.messages import deduplicate_messages
from gustline.operators.periods import total_rainfall
from gustline.operators.timeline import Timeline, highest, lowest, nearest, total


def rain_last_hour(messages: DataFrame) -> DataFrame:
    """Compute the device's rain counter range (max - min) over each message's trailing hour, bounds inclusive.

    A sliding window frame would rescan the hour for every message, which is quadratic for a busy device.
    A trailing hour is the current clock hour up to some offset plus the previous hour from that offset on,
    so aligning both hours by offset lets two running aggregates cover it in linear time.
    """
    timeline = Timeline.fit(
        _expand_to_adjacent_hours(messages),
        ["device_id", "hour"],
        ["offset", "role", "hub_seq"],
    )
    expanded = _expand_to_adjacent_hours(
        deduplicate_messages(messages, "enqueued_utc", "rain_total")
    )
    current_hour, previous_hour = (
        F.when(F.col("role") == role, F.col("rain_total")) for role in (-1, 1)
    )
    running_stats = timeline.look_around(
        expanded,
        back={
            "top": highest(current_hour),
            "bottom": lowest(current_hour),
            "seen": total(current_hour.isNotNull()),
        },
        ahead={
            "earlier_top": highest(previous_hour),
            "earlier_bottom": lowest(previous_hour),
            "earlier_seen": total(previous_hour.isNotNull()),
        },
    )
    counter_range = exact_difference(
        F.greatest("top", "earlier_top"), F.least("bottom", "earlier_bottom")
    )
    return running_stats.filter(F.col("role") == 0).select(
        "hub_seq",
        "device_id",
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR + F.col("offset")).alias(
            "enqueued_utc"
        ),
        (F.col("seen") + F.col("earlier_seen")).alias("readings"),
        counter_range.alias("rain_last_hour"),
    )


def _expand_to_adjacent_hours(messages: DataFrame) -> DataFrame:
    """Explode each message into an output row (role 0) and counter rows for its own hour (-1) and the next (1)."""
    roles = F.when(F.col("rain_total").isNull(), F.lit([0])).otherwise(
        F.lit([-1, 0, 1])
    )
    return messages.withColumn("role", F.explode(roles)).select(
        "device_id",
        (
            period_index("enqueued_utc", MICROS_PER_HOUR) + F.greatest("role", F.lit(0))
        ).alias("hour"),
        F.pmod(F.unix_micros("enqueued_utc"), F.lit(MICROS_PER_HOUR)).alias("offset"),
        "role",
        "hub_seq",
        "rain_total",
    )


def counter_increment(counter: str, previous: str) -> Column:
    """Return the rain counter's increase in hundredths, or 0 for a first reading or a decrease (reset)."""
    return F.greatest(to_hundredths(counter) - to_hundredths(previous), F.lit(0))


def compute_reset_aware_rainfall(readings: DataFrame) -> DataFrame:
    """Compute hourly rainfall as the sum of counter increments, along with the counter range and reset count.

    Unlike the range, the sum includes rain between readings in different hours and ignores resets.
    """
    rain_readings = readings.filter(is_valid_status() & F.col("rain").isNotNull())
    timeline = Timeline.fit(readings, ["device_id"], ["idx", "reading_id"])
    return (
        timeline.look_back(rain_readings, previous=nearest("rain"))
        .groupBy("device_id", hour_ending("idx").alias("hour_end"))
        .agg(
            from_hundredths(
                F.sum(counter_increment("rain", "previous")), "decimal(18,1)"
            ).alias("rainfall"),
            rainfall("rain").alias("plain_rainfall"),
            F.count_if(F.col("rain") < F.col("previous")).alias("resets"),
        )
    )


def find_rain_events(
    hourly: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Sessionize each device's wet hours into rain events, starting a new event when a gap exceeds `max_gap`."""
    device_window = Window.partitionBy("device_id").orderBy("enq_utctime")
    is_new_event = add_micros(
        F.lag("enq_utctime").over(device_window), to_micros(max_gap)
    ) < F.col("enq_utctime")
    peak = F.min(F.struct(-F.col("rainfall_hour"), "enq_utctime"))
    return (
        hourly.filter(F.col("rainfall_hour") > 0)
        .withColumn("after_a_gap", is_new_event)
        .withColumn("event", F.count_if("after_a_gap").over(device_window))
        .groupBy("device_id", "event")
        .agg(
            add_micros(F.min("enq_utctime"), -MICROS_PER_HOUR).alias("began_at"),
            F.max("enq_utctime").alias("ended_at"),
            F.count("*").alias("wet_hours"),
            total_rainfall(),
            F.max("rainfall_hour").alias("peak_rainfall"),
            peak["enq_utctime"].alias("peak_hour_end"),
        )
        .drop("event")
    )


def find_dry_spells(hourly: DataFrame, min_gauged_hours: int = 20) -> DataFrame:
    """Find each device's runs of dry local days. A day with too few measured hours is unknown and ends the run."""
    daily = (
        hourly.filter(F.col("rec_datetime").isNotNull())
        .groupBy("device_id", local_day_of_hour().alias("day"))
        .agg(
            (F.count_if(F.col("rainfall_hour") > 0) > 0).alias("wet"),
            F.count("rainfall_hour").alias("gauged"),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("day")
    next_wet_day = F.lead(F.when(F.col("wet"), F.col("day"))).over(device_window)
    spells = (
        daily.withColumn("rain_follows", next_wet_day.eqNullSafe(F.date_add("day", 1)))
        .filter(~F.col("wet") & (F.col("gauged") >= min_gauged_hours))
        .withColumn("spell", F.unix_date("day") - F.row_number().over(device_window))
        .groupBy("device_id", "spell")
        .agg(
            F.min("day").alias("first_dry_day"),
            F.max("day").alias("last_dry_day"),
            F.count("*").alias("dry_days"),
            F.bool_or("rain_follows").alias("ended_by_rain"),
        )
    )
    length_window = Window.partitionBy("device_id").orderBy(
        F.desc("dry_days"), "first_dry_day"
    )
    return spells.withColumn("longest", F.row_number().over(length_window) == 1).drop(
        "spell"
    )


def rolling_rain_totals(hourly: DataFrame) -> DataFrame:
    """Compute trailing 24-hour, trailing 168-hour and UTC month-to-date rainfall for each device and hour.

    The trailing totals are differences of one cumulative sum, so their cost is independent of the window length.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour")
    month_window = Window.partitionBy("device_id", "month").orderBy("hour")

    def trailing_total(window_hours: int, aggregate: Column) -> Column:
        prior_total = aggregate.over(
            device_window.rangeBetween(Window.unboundedPreceding, -window_hours)
        )
        return aggregate.over(device_window) - F.zeroifnull(prior_total)

    def trailing_rainfall(window_hours: int) -> Column:
        amount = F.when(
            trailing_total(window_hours, F.count("rain")) > 0,
            trailing_total(window_hours, F.sum("rain")),
        )
        return from_hundredths(amount, "decimal(18,1)")

    return hourly.withColumns(
        {
            "hour": period_index("enq_utctime", MICROS_PER_HOUR),
            "month": F.trunc(utc_day_of_hour(), "month"),
            "rain": to_hundredths("rainfall_hour"),
        }
    ).select(
        "device_id",
        "enq_utctime",
        trailing_total(24, F.count("rain")).alias("hours_24h"),
        trailing_rainfall(24).alias("rain_24h"),
        trailing_rainfall(7 * 24).alias("rain_7d"),
        from_hundredths(F.sum("rain").over(month_window), "decimal(18,1)").alias(
            "rain_month"
        ),
    )
