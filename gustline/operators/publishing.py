"""Convert raw sensor readings into the sequentially numbered JSON messages that stations send."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import format_iso_timestamp, utc_seconds_text
from gustline.functions.message_ids import CORRELATION_PREFIX, MESSAGE_PREFIX, format_id
from gustline.functions.numbers import round_like_printf
from gustline.functions.weather import (
    HEAT_LIMIT,
    KPH_PER_MPS,
    PRESSURE_OFFSET,
    compass_point,
    is_hot,
    is_valid_status,
)
from gustline.operators.switch import (
    build_event_timeline,
    build_switch_events,
    with_switch_state,
)
from gustline.operators.timeline import Timeline, total
from gustline.schemas import MESSAGE_BODY, MESSAGE_FIELDS

# The message property that carries the heat alert.
ALERT_PROPERTY = "temperatureAlert"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings whose status indicates a lost sensor connection or missing data."""
    return readings.filter(is_valid_status())


def calibrate_pressure(
    readings: DataFrame, offset: float | Column = PRESSURE_OFFSET
) -> DataFrame:
    """Add `abs_pres`: the barometer reading plus the site's offset in hPa."""
    return readings.withColumn("abs_pres", F.col("abs_pressure") + offset)


def wind_to_kph(readings: DataFrame) -> DataFrame:
    """Convert gust and average wind speed from m/s to km/h, as `wind_gust` and `wind_avg`."""
    return readings.withColumns(
        {
            "wind_gust": F.col("wind_gust") * KPH_PER_MPS,
            "wind_avg": F.col("wind_ave") * KPH_PER_MPS,
        }
    )


def temperature_alert(readings: DataFrame, limit: float = HEAT_LIMIT) -> DataFrame:
    """Add `temperature_alert` as the string 'true' or 'false'. Call this before rounding temperatures."""
    return readings.withColumn("temperature_alert", is_hot(limit=limit).cast("string"))


def format_times(readings: DataFrame) -> DataFrame:
    """Format the local `rec_time` to the microsecond, and add the sensor's `utc_time` to the second."""
    return readings.withColumns(
        {
            "rec_time": format_iso_timestamp("rec_time"),
            "utc_time": utc_seconds_text("idx"),
        }
    )


def to_message_fields(
    readings: DataFrame, pressure_offset: float | Column = PRESSURE_OFFSET
) -> DataFrame:
    """Map readings to the message schema, converting units and rounding doubles to one decimal place."""
    converted = format_times(
        wind_to_kph(calibrate_pressure(readings, pressure_offset))
    ).withColumns({"wind_pos": compass_point("wind_dir"), "rain_total": F.col("rain")})
    return converted.withColumns(
        {
            name: (
                round_like_printf(name)
                if data_type == "double"
                else F.col(name).cast(data_type)
            )
            for name, data_type in MESSAGE_FIELDS.items()
        }
    )


def assign_message_ids(
    readings: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Add `message_id` and `correlation_id`, numbering each device's readings from 0 in time order."""
    timeline = timeline or Timeline.fit(readings, ["device_id"], ["idx", "reading_id"])
    return timeline.look_back(readings, number=total(F.lit(1))).select(
        *readings.columns,
        format_id(MESSAGE_PREFIX, "number").alias("message_id"),
        format_id(CORRELATION_PREFIX, "number").alias("correlation_id"),
    )


def publish(
    readings: DataFrame,
    commands: DataFrame,
    pressure_offset: float = PRESSURE_OFFSET,
    heat_limit: float = HEAT_LIMIT,
) -> DataFrame:
    """Build one message per valid reading, excluding readings suppressed by a stop command."""
    events = build_switch_events(filter_valid_readings(readings), commands)
    timeline = build_event_timeline(events)
    publishable = with_switch_state(events, timeline).filter(
        F.col("is_reading") & ~F.col("stopped")
    )
    flagged = temperature_alert(assign_message_ids(publishable, timeline), heat_limit)
    return to_message_fields(flagged, pressure_offset).select(
        "reading_id",
        "device_id",
        "message_id",
        "correlation_id",
        "temperature_alert",
        "utc_time",
        *MESSAGE_FIELDS,
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize published messages as a twelve-field JSON body, two ids and a property map."""
    body = F.struct(F.col("device_id").alias("deviceId"), *MESSAGE_FIELDS)
    return messages.select(
        "reading_id",
        "message_id",
        "correlation_id",
        F.create_map(F.lit(ALERT_PROPERTY), "temperature_alert").alias("properties"),
        "utc_time",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    )


def decode_messages(encoded: DataFrame) -> DataFrame:
    """Deserialize the output of `encode_messages`."""
    return encoded.select(
        "*", F.inline(F.array(F.from_json("body", MESSAGE_BODY)))
    ).select(
        "reading_id",
        F.col("deviceId").alias("device_id"),
        "message_id",
        "correlation_id",
        F.col("properties")[ALERT_PROPERTY].alias("temperature_alert"),
        "utc_time",
        *MESSAGE_FIELDS,
    )
