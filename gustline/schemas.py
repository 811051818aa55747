"""Explicit schemas for the inputs and the hourly facts. Readers never use schema inference.

A `timestamp` is an absolute point in time; a `timestamp_ntz` is a device's local time, without a time zone.
"""

# Message payload fields that follow the device ID, in serialization order.
MESSAGE_FIELDS = {
    "rec_time": "string",
    "hum_out": "bigint",
    "temp_out": "double",
    "hum_in": "bigint",
    "temp_in": "double",
    "abs_pres": "double",
    "wind_gust": "double",
    "wind_avg": "double",
    "wind_dir": "bigint",
    "wind_pos": "string",
    "rain_total": "double",
}

# One row per device and hour; both timestamps mark the end of the hour.
FACT_FIELDS = {
    "device_id": "string",
    "rec_datetime": "timestamp_ntz",
    "enq_utctime": "timestamp",
    "rainfall_hour": "decimal(10,1)",
    "temp_min": "double",
    "temp_max": "double",
    "wind_gust_max": "double",
    "wind_avg": "decimal(10,1)",
    "humidity_min": "bigint",
    "humidity_max": "bigint",
    "air_pressure_min": "double",
    "air_pressure_max": "double",
}
HOUR_KEY = ["device_id", "enq_utctime"]


def to_ddl(fields: dict[str, str]) -> str:
    """Format field names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


HOURLY_FACTS = to_ddl(FACT_FIELDS)

# Mergeable partial aggregate of the messages for one device and hour.
HOUR_SUMMARY = """
    device_id string, enq_utctime timestamp, messages bigint, rec_time_max timestamp_ntz,
    rain_min double, rain_max double, temp_min double, temp_max double, humidity_min bigint, humidity_max bigint,
    air_pressure_min double, air_pressure_max double, wind_gust_max double, wind_sum bigint, wind_count bigint"""

MESSAGE_BODY = f"deviceId string, {to_ddl(MESSAGE_FIELDS)}"
ARCHIVE_RECORD = (
    f"{MESSAGE_BODY}, EventEnqueuedUtcTime string, IoTHub struct<MessageID: string>"
)
ARCHIVED_MESSAGE = f"device_id string, {to_ddl(MESSAGE_FIELDS)}, enqueued_utc timestamp, message_id string"

TABLES = {
    "station_readings": """
        reading_id bigint, device_id string, rec_time timestamp_ntz, idx timestamp,
        status struct<lost_connection: boolean>, hum_out int, temp_out double, hum_in int, temp_in double,
        abs_pressure double, wind_gust double, wind_ave double, wind_dir int, rain double""",
    "device_commands": """
        command_id bigint, device_id string, ts timestamp, method_name string, payload string""",
    "hub_messages": f"""
        hub_seq bigint, device_id string, {to_ddl(MESSAGE_FIELDS)}, enqueued_utc timestamp,
        envelope struct<message_id: string, temperature_alert: string>""",
    "archive_lines": "file_path string, line_no bigint, line_text string",
    "hourly_history": f"row_id bigint, {HOURLY_FACTS}",
    "rain_scores": """
        device_id string, enqueued_utc timestamp, temp_out double, hum_out bigint, abs_pres double,
        rain_probability double""",
    "stations": """
        device_id string, district string, time_zone string, latitude double, longitude double,
        pressure_offset double, interval_s int""",
}
