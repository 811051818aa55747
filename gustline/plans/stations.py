"""Queries on how station clients process readings and commands."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import pressure, publishing, switch
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    COMPASS,
    READINGS_WITH_SWITCH_STATE,
    USABLE_READINGS,
    utc_day_sql,
)
from gustline.sources.tables import save_table
from gustline.workspace import make_unique_path

SENT_READINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx, reading_id) - 1 AS number,
           coalesce(temp_out > 40, false)::VARCHAR AS temperature_alert
    FROM {READINGS_WITH_SWITCH_STATE} WHERE NOT status.lost_connection AND NOT is_stopped)"""

CONVERTED_FIELDS = f"""
    strftime(rec_time, '%Y-%m-%dT%H:%M:%S.%f') AS rec_time,
    hum_out::BIGINT AS hum_out, printf('%.1f', temp_out)::DOUBLE AS temp_out,
    hum_in::BIGINT AS hum_in, printf('%.1f', temp_in)::DOUBLE AS temp_in,
    printf('%.1f', abs_pressure + 9.6)::DOUBLE AS abs_pres,
    printf('%.1f', wind_gust * 3.6)::DOUBLE AS wind_gust, printf('%.1f', wind_ave * 3.6)::DOUBLE AS wind_avg,
    wind_dir::BIGINT AS wind_dir,
    CASE WHEN wind_dir BETWEEN 0 AND 15 THEN {COMPASS}[wind_dir + 1]
         WHEN wind_dir IS NOT NULL THEN 'None' END AS wind_pos,
    printf('%.1f', rain)::DOUBLE AS rain_total"""


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, convert and number raw readings, write them to an outbox as JSON and return them decoded."""
    published = publishing.publish(
        inputs.readings(spark, data_dir), inputs.read_commands(spark, data_dir)
    )
    outbox = save_table(
        publishing.encode_messages(published), make_unique_path(spark, "outbox")
    )
    return publishing.decode_messages(outbox)


PUBLISH_READINGS_SQL = f"""
    SELECT reading_id, device_id, 'message_' || number AS message_id,
           'correlation_' || number AS correlation_id, temperature_alert,
           strftime(make_timestamp(epoch_us(idx)), '%Y-%m-%d %H:%M:%S') AS utc_time, {CONVERTED_FIELDS}
    FROM {SENT_READINGS}"""


def gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings taken while each station was switched on, including unusable ones."""
    started = switch.filter_started_readings(
        inputs.readings(spark, data_dir), inputs.read_commands(spark, data_dir)
    )
    return started.select("*", "status.lost_connection").drop("status")


GATED_READINGS_SQL = f"""
    SELECT * EXCLUDE (status, is_stopped), status.lost_connection FROM {READINGS_WITH_SWITCH_STATE} WHERE NOT is_stopped"""


def command_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each remote command and whether the command changed the station's state."""
    return switch.derive_command_replies(inputs.read_commands(spark, data_dir))


COMMAND_REPLIES_SQL = f"""
    SELECT command_id, device_id, ts, method_name, 200 AS status,
           coalesce(MAP {switch.REPLIES}[method_name], '{switch.DEFAULT_REPLY}') AS reply,
           CASE method_name WHEN coalesce(last(switch IGNORE NULLS) OVER earlier, 'start') THEN 'repeated'
                WHEN 'stop' THEN 'stopped' WHEN 'start' THEN 'started' ELSE 'ignored' END AS effect
    FROM (SELECT *, if(method_name IN ('start', 'stop'), method_name, NULL) AS switch FROM device_commands)
    WINDOW earlier AS (PARTITION BY device_id ORDER BY ts, command_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per device and day by outcome: sent, stopped, lost connection or no data."""
    return switch.count_reading_outcomes(
        inputs.readings(spark, data_dir), inputs.read_commands(spark, data_dir)
    )


READING_OUTCOMES_SQL = f"""
    SELECT device_id, {utc_day_sql("idx")} AS utc_day, count(*) AS readings,
           count(*) FILTER (is_stopped) AS stopped,
           count(*) FILTER (NOT is_stopped AND status.lost_connection) AS lost_connection,
           count(*) FILTER (NOT is_stopped AND status.lost_connection IS NULL) AS no_data,
           count(*) FILTER (NOT is_stopped AND NOT status.lost_connection) AS sent,
           count(*) FILTER (NOT is_stopped AND NOT status.lost_connection AND temp_out > 40) AS alerts
    FROM {READINGS_WITH_SWITCH_STATE} GROUP BY ALL"""


def stopped_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's stopped intervals with the number of readings withheld in each."""
    return switch.find_stopped_intervals(
        inputs.readings(spark, data_dir), inputs.read_commands(spark, data_dir)
    )


STOPPED_INTERVALS_SQL = f"""
    WITH changes AS (
        SELECT * FROM device_commands WHERE method_name IN ('start', 'stop')
        QUALIFY method_name <> lag(method_name, 1, 'start') OVER (
            PARTITION BY device_id ORDER BY ts, command_id)
    ), periods AS (
        SELECT command_id, device_id, ts AS stopped_at,
               lead(ts) OVER (PARTITION BY device_id ORDER BY ts, command_id) AS started_at
        FROM changes QUALIFY method_name = 'stop')
    SELECT p.*, count(reading_id) AS withheld
    FROM periods p LEFT JOIN {USABLE_READINGS} r
      ON r.device_id = p.device_id AND idx >= stopped_at AND idx < coalesce(started_at, 'infinity')
    GROUP BY ALL"""


def site_calibrated_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate pressure with per-site offsets instead of a single fleet-wide constant."""
    return pressure.calibrate_pressure_by_site(
        inputs.readings(spark, data_dir), inputs.stations(spark, data_dir)
    )


SITE_CALIBRATED_PRESSURE_SQL = f"""
    SELECT reading_id, device_id, idx, coalesce(s.pressure_offset, 9.6) AS pressure_offset,
           if(s.pressure_offset IS NULL, 'default', 'site') AS offset_source,
           abs_pressure + coalesce(s.pressure_offset, 9.6) AS abs_pres
    FROM {USABLE_READINGS} LEFT JOIN stations s USING (device_id)"""
