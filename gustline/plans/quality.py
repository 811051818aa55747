"""Data quality queries for the fleet: sensor faults, gaps, restarts and clock errors."""

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import quarantine
from gustline.models import sensor_health
from gustline.operators import availability, baselines, clocks, sensor_faults
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    LOCAL_TIME,
    DEDUPLICATED_MESSAGES,
    USABLE_READINGS,
    hour_end_sql,
    utc_day_sql,
)
from gustline.sources.tables import read_table
from gustline.workspace import make_unique_path


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message's timestamp, id and measurements, and quarantine the invalid messages."""
    hub_messages = read_table(spark, data_dir, "hub_messages")
    return quarantine.quarantine_invalid_messages(
        hub_messages,
        make_unique_path(spark, "clean"),
        make_unique_path(spark, "quarantine"),
    )


VALIDATE_MESSAGES_SQL = f"""
    SELECT hub_seq, device_id, concat_ws(',',
        CASE WHEN ({LOCAL_TIME}) IS NULL THEN 'rec_time' END,
        CASE WHEN regexp_full_match(envelope.message_id, 'message_[0-9]+') IS NOT TRUE THEN 'message_id' END,
        CASE WHEN hum_out + temp_out + hum_in + temp_in + abs_pres + wind_gust + wind_avg + wind_dir
                  + rain_total IS NULL THEN 'missing' END,
        CASE WHEN least(temp_out, temp_in) < -40 OR greatest(temp_out, temp_in) > 65 THEN 'temperature' END,
        CASE WHEN least(hum_out, hum_in) < 1 OR greatest(hum_out, hum_in) > 100 THEN 'humidity' END,
        CASE WHEN abs_pres < 850 OR abs_pres > 1100 THEN 'pressure' END,
        CASE WHEN least(wind_avg, wind_gust) < 0 OR greatest(wind_avg, wind_gust) > 250
                  OR wind_gust < wind_avg THEN 'wind' END,
        CASE WHEN wind_dir < 0 OR wind_dir > 15 THEN 'direction' END,
        CASE WHEN rain_total < 0 THEN 'rain' END) AS faults, faults = '' AS accepted
    FROM {DEDUPLICATED_MESSAGES}"""


def client_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect client restarts from the message counter, and count the messages lost in each run."""
    return availability.sessionize_messages(inputs.messages(spark, data_dir))


CLIENT_RUNS_SQL = f"""
    WITH counted AS (
        SELECT device_id, hub_seq, {LOCAL_TIME} AS sent_at, try_cast(envelope.message_id[9:] AS BIGINT) AS n
        FROM {DEDUPLICATED_MESSAGES}
        WHERE regexp_full_match(envelope.message_id, 'message_[0-9]{{1,18}}') AND year(sent_at) >= 2000
    ), marked AS (
        SELECT *, 2 * n < lag(n) OVER (PARTITION BY device_id ORDER BY sent_at, n, hub_seq) AS restarted
        FROM counted)
    SELECT device_id, run_no, min(sent_at) AS first_rec_time, max(sent_at) AS last_rec_time,
           min(n) AS low_number, max(n) AS high_number, count(*) AS messages,
           count(*) - count(DISTINCT n) AS resent, max(n) - min(n) + 1 - count(DISTINCT n) AS lost
    FROM (SELECT *, 1 + count(*) FILTER (restarted) OVER (
                        PARTITION BY device_id ORDER BY sent_at, n, hub_seq) AS run_no
          FROM marked)
    GROUP BY ALL"""


def missing_hour_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each device's history, distinguishing device outages from hours that were never loaded."""
    return availability.find_missing_hour_ranges(inputs.history(spark, data_dir))


MISSING_HOUR_RANGES_SQL = """
    WITH present AS (
        SELECT DISTINCT device_id, epoch(enq_utctime)::BIGINT AS ending FROM hourly_history
    ), absent AS (
        SELECT device_id, ending AS hole, unnest(range(ending + 3600, next_ending, 3600)) AS lacking
        FROM (SELECT *, lead(ending) OVER (PARTITION BY device_id ORDER BY ending) AS next_ending FROM present))
    SELECT device_id, to_timestamp(min(lacking)) AS first_missing, to_timestamp(max(lacking)) AS last_missing,
           count(*) AS missing_hours,
           count(*) FILTER (lacking NOT IN (SELECT ending FROM present)) AS fleet_wide_hours
    FROM absent GROUP BY device_id, hole"""


def station_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's daily message count with its expected rate, including stations with no messages."""
    return availability.station_uptime_daily(
        inputs.messages(spark, data_dir), inputs.stations(spark, data_dir)
    )


STATION_UPTIME_DAILY_SQL = f"""
    WITH heard AS (
        SELECT *, {utc_day_sql("enqueued_utc")} AS utc_day FROM {DEDUPLICATED_MESSAGES}
    ), calendar AS (
        SELECT device_id,
               unnest((SELECT generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY) FROM heard))::DATE
                   AS utc_day
        FROM (SELECT device_id FROM heard UNION SELECT device_id FROM stations))
    SELECT device_id, utc_day, count(s.device_id) > 0 AS registered, count(hub_seq) AS messages,
           count(DISTINCT {hour_end_sql("enqueued_utc")}) AS hours_heard,
           count(hub_seq) * max(if(interval_s > 0, interval_s, 48)) / 86400 AS completeness
    FROM calendar LEFT JOIN heard USING (device_id, utc_day) LEFT JOIN stations s USING (device_id)
    GROUP BY ALL"""


def lost_connection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which a device had no usable sensor connection, and when it recovered."""
    return sensor_faults.find_lost_connection_episodes(inputs.readings(spark, data_dir))


LOST_CONNECTION_EPISODES_SQL = """
    SELECT device_id, first(reading_id ORDER BY idx, reading_id) AS first_reading_id,
           min(idx) AS began_at, max(idx) AS last_failed_at,
           last(next_idx ORDER BY idx, reading_id) AS recovered_at,
           count(lost) AS lost_readings, count(*) - count(lost) AS empty_readings
    FROM (SELECT *, status.lost_connection AS lost, lead(idx) OVER polls AS next_idx,
                 count(*) FILTER (NOT status.lost_connection) OVER polls AS usable_so_far
          FROM station_readings WINDOW polls AS (PARTITION BY device_id ORDER BY idx, reading_id))
    WHERE lost IS NOT FALSE GROUP BY device_id, usable_so_far"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of readings in which an outdoor thermometer is stuck at a constant value."""
    return sensor_faults.find_stuck_sensor_runs(inputs.readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
    SELECT device_id, min(idx) AS began_at, max(idx) AS ended_at, count(*) AS readings, temp_out
    FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx, reading_id)
                    - row_number() OVER (PARTITION BY device_id, temp_out ORDER BY idx, reading_id) AS run
          FROM {USABLE_READINGS} WHERE temp_out IS NOT NULL)
    GROUP BY device_id, temp_out, run
    HAVING readings >= 10 AND epoch_us(ended_at) - epoch_us(began_at) >= 3600000000"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag isolated temperature spikes, which would distort hourly extremes and trigger false alerts."""
    return sensor_faults.find_temperature_spikes(inputs.readings(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
    SELECT reading_id, device_id, idx, temp_out,
           lag(temp_out) OVER in_time AS temp_before, lead(temp_out) OVER in_time AS temp_after
    FROM (SELECT * FROM {USABLE_READINGS} WHERE temp_out IS NOT NULL
          QUALIFY reading_id = min(reading_id) OVER (PARTITION BY device_id, idx))
    WINDOW in_time AS (PARTITION BY device_id ORDER BY idx)
    QUALIFY epoch_us(idx) - lag(epoch_us(idx)) OVER in_time <= 1800000000
        AND lead(epoch_us(idx)) OVER in_time - epoch_us(idx) <= 1800000000
        AND ((temp_out - greatest(temp_before, temp_after))::DECIMAL(10, 2) > 8
             OR (least(temp_before, temp_after) - temp_out)::DECIMAL(10, 2) > 8)"""


def resolve_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's local time to UTC, accounting for daylight saving, and compute its delay."""
    return clocks.resolve_local_times(
        inputs.messages(spark, data_dir), inputs.stations(spark, data_dir)
    )


RESOLVE_LOCAL_TIMES_SQL = f"""
    WITH zoned AS (
        SELECT hub_seq, device_id, enqueued_utc, {LOCAL_TIME} AS wall,
               CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone END AS zone_name
        FROM {DEDUPLICATED_MESSAGES} LEFT JOIN stations USING (device_id)
    ), guesses AS (
        SELECT DISTINCT hub_seq, enqueued_utc, wall, zone_name,
               make_timestamptz(epoch_us(timezone(zone_name, wall + to_days(away))) - away * 86400000000)
                   AS instant
        FROM (SELECT *, unnest([-2, 2]) AS away FROM zoned)
    ), instants AS (
        SELECT hub_seq, count(*) AS matches,
               first(instant ORDER BY abs(epoch_us(instant) - epoch_us(enqueued_utc)), instant) AS rec_utc
        FROM guesses WHERE timezone(zone_name, instant) = wall GROUP BY ALL)
    SELECT hub_seq, device_id,
           CASE WHEN wall IS NULL THEN 'bad_time' WHEN zone_name IS NULL THEN 'no_zone'
                WHEN matches = 1 THEN 'unique' WHEN matches = 2 THEN 'repeated' ELSE 'skipped' END AS resolution,
           rec_utc, epoch_us(enqueued_utc) - epoch_us(rec_utc) AS delay_us
    FROM zoned LEFT JOIN instants USING (hub_seq)"""


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's daily UTC offset and clock error using only its local and enqueue timestamps."""
    return clocks.audit_clock_offsets(inputs.messages(spark, data_dir))


CLOCK_OFFSET_AUDIT_SQL = f"""
    WITH leads AS (
        SELECT device_id, {utc_day_sql("enqueued_utc")} AS utc_day,
               floor((epoch_us({LOCAL_TIME}) - epoch_us(enqueued_utc))::DECIMAL(24) * 0.000001)::BIGINT AS lead_s
        FROM {DEDUPLICATED_MESSAGES} WHERE lead_s IS NOT NULL
    ), medians AS (
        SELECT device_id, utc_day, list(lead_s ORDER BY lead_s)[(count(*) + 1) // 2] AS median_lead_s
        FROM leads GROUP BY ALL)
    SELECT device_id, utc_day, count(*) AS messages, median_lead_s,
           floor(median_lead_s / 900 + 0.5)::BIGINT * 15 AS utc_offset_min,
           median_lead_s - utc_offset_min * 60 AS clock_error_s,
           count(*) FILTER (abs(lead_s - median_lead_s) > 600) AS stray_messages
    FROM leads JOIN medians USING (device_id, utc_day) GROUP BY device_id, utc_day, median_lead_s"""


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's baseline range by iteratively removing outliers until none remain."""
    return baselines.clipped_sensor_baselines(inputs.messages(spark, data_dir))


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stations for maintenance by sensor drift, stuck values and dropouts."""
    return sensor_health.rank_for_maintenance(
        inputs.stored_hours(spark, data_dir),
        inputs.messages(spark, data_dir),
        inputs.stations(spark, data_dir),
    )
