"""Map stations' naive local timestamps to UTC, using registered time zones or inferred offsets."""

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    parse_local_time,
    add_micros,
    utc_day,
    ntz_to_micros,
)
from gustline.functions.numbers import floor_div
from gustline.operators.messages import deduplicate_messages
from gustline.operators.sites import with_station_setting
from gustline.operators.timeline import Timeline, total
from gustline.workspace import materialize

ZONE_STEP_S = 15 * 60


def resolve_local_times(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert each message's local time to UTC using its station's time zone, and compute its delay.

    A nonexistent time in a DST gap resolves to null. An ambiguous time in a DST overlap resolves to the
    instant closer to the hub's enqueue time.
    """
    parsed = messages.withColumn(
        "wall", F.timestamp_micros(ntz_to_micros(parse_local_time()))
    )
    deduplicated = deduplicate_messages(parsed, "enqueued_utc", "wall")
    with_time_zone = with_station_setting(
        deduplicated,
        _filter_valid_time_zones(stations),
        "time_zone",
        spread_by="hub_seq",
    )
    local_time = F.col("wall")
    early_utc = F.col("early")
    late_utc = F.col("late")
    # Spark resolves an ambiguous time to the earlier instant. The next day's UTC offset gives the later one.
    next_day = add_micros(early_utc, MICROS_PER_DAY)
    candidates = with_time_zone.withColumn(
        "early", F.to_utc_timestamp(local_time, F.col("time_zone"))
    ).withColumn(
        "late",
        add_micros(
            local_time,
            F.unix_micros(next_day) - F.unix_micros(_to_local_time(next_day)),
        ),
    )
    resolution = (
        F.when(local_time.isNull(), "bad_time")
        .when(F.col("time_zone").isNull(), "no_zone")
        .when(late_utc == early_utc, "unique")
        .when(_to_local_time(early_utc) != local_time, "skipped")
        .when(_to_local_time(late_utc) == local_time, "repeated")
        .otherwise("unique")
    )
    resolved_utc = F.when(
        (F.col("resolution") == "repeated")
        & (F.abs(_delay_micros(late_utc)) < F.abs(_delay_micros(early_utc))),
        late_utc,
    ).when(F.col("resolution").isin("unique", "repeated"), early_utc)
    return (
        candidates.withColumn("resolution", resolution)
        .withColumn("rec_utc", resolved_utc)
        .select(
            "hub_seq",
            "device_id",
            "resolution",
            "rec_utc",
            _delay_micros(F.col("rec_utc")).alias("delay_us"),
        )
    )


def audit_clock_offsets(
    messages: DataFrame, outlier_threshold_s: int = 600
) -> DataFrame:
    """Infer each device's daily UTC offset and clock error from how far its clock is ahead of the hub's.

    The exact median is computed from a histogram of whole seconds, so no task holds all of a device's messages.
    """
    group_keys = ["device_id", "utc_day"]
    lead_s = floor_div(
        ntz_to_micros(parse_local_time()) - F.unix_micros("enqueued_utc"),
        MICROS_PER_SECOND,
    )
    with_lead = messages.withColumns(
        {"utc_day": utc_day("enqueued_utc"), "lead": lead_s}
    )
    histogram = materialize(
        deduplicate_messages(with_lead, "utc_day", "lead")
        .groupBy(*group_keys, "lead")
        .agg(F.count("*").alias("count"))
    ).filter(F.col("lead").isNotNull())
    cumulative_counts = Timeline.fit(histogram, group_keys, ["lead"]).look_around(
        histogram, back={"below": total("count")}, ahead={"above": total("count")}
    )
    medians = (
        cumulative_counts.filter(F.col("below") + F.col("count") >= F.col("above"))
        .groupBy(group_keys)
        .agg(F.min("lead").alias("median_lead_s"))
    )
    median = F.col("median_lead_s")
    is_outlier = F.abs(F.col("lead") - median) > outlier_threshold_s
    offset_s = floor_div(median + ZONE_STEP_S // 2, ZONE_STEP_S) * ZONE_STEP_S
    return (
        histogram.join(medians, group_keys)
        .groupBy(*group_keys, median)
        .agg(
            F.sum("count").alias("messages"),
            F.sum(is_outlier.cast("int") * F.col("count")).alias("strays"),
        )
        .select(
            *group_keys,
            "messages",
            median,
            floor_div(offset_s, 60).alias("utc_offset_min"),
            (median - offset_s).alias("clock_error_s"),
            F.col("strays").alias("stray_messages"),
        )
    )


def _filter_valid_time_zones(stations: DataFrame) -> DataFrame:
    """Keep stations whose time zone is an IANA name known to the JVM. Spark alone would also accept '+02:00'."""
    iana_names = ", ".join(map(repr, sorted(zoneinfo.available_timezones())))
    iana_stations = stations.filter(f"time_zone IN ({iana_names})")
    return iana_stations.filter(
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    )


def _to_local_time(instant: Column) -> Column:
    return F.from_utc_timestamp(instant, F.col("time_zone"))


def _delay_micros(instant: Column) -> Column:
    return F.unix_micros("enqueued_utc") - F.unix_micros(instant)
