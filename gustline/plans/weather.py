"""Weather analytics queries: rain, wind, pressure and temperature."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import baselines, dashboard, pressure, rain, temperature, wind
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    COMPASS,
    HOUR_DAY,
    LOCAL_DAY,
    DEDUPLICATED_MESSAGES,
    STORED_HOURS,
    TOTAL_RAINFALL,
    USABLE_READINGS,
    hour_end_sql,
    ratio_sql,
    spread_sql,
    utc_day_sql,
)

RAIN_STEPS = f"""(
    SELECT *, coalesce(rain::DECIMAL(9, 1) - lag(rain::DECIMAL(9, 1)) OVER polls, 0) AS change,
           rec_time::DATE IS DISTINCT FROM lag(rec_time::DATE) OVER polls AS new_day
    FROM {USABLE_READINGS} WHERE rain IS NOT NULL
    WINDOW polls AS (PARTITION BY device_id ORDER BY idx, reading_id))"""

MID_TEMPERATURES = f"""(
    SELECT device_id, enq_utctime, epoch(enq_utctime)::BIGINT // 3600 AS hour_no,
           ((temp_min::DECIMAL(9, 1) + temp_max::DECIMAL(9, 1)) * 0.5)::DECIMAL(10, 2) AS temp_mid
    FROM {STORED_HOURS} WHERE temp_mid IS NOT NULL)"""

CHART_POINTS = f"""(
    SELECT device_id, series, hub_seq, enqueued_utc, reading FROM {DEDUPLICATED_MESSAGES}
    UNPIVOT (reading FOR series IN (temp_out AS temperature, abs_pres AS pressure, wind_gust AS gust)))"""


def trailing_hour_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-hour rainfall for each message, matching the live tile's value at that time."""
    return rain.rain_last_hour(inputs.messages(spark, data_dir))


TRAILING_HOUR_RAIN_SQL = f"""
    SELECT hub_seq, device_id, enqueued_utc, count(rain_total) OVER last_hour AS readings,
           {spread_sql("rain_total", "OVER last_hour")} AS rain_last_hour
    FROM {DEDUPLICATED_MESSAGES}
    WINDOW last_hour AS (PARTITION BY device_id ORDER BY epoch_us(enqueued_utc) RANGE 3600000000 PRECEDING)"""


def reset_aware_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rainfall corrected for counter resets, alongside the uncorrected value."""
    return rain.compute_reset_aware_rainfall(inputs.readings(spark, data_dir))


RESET_AWARE_RAINFALL_SQL = f"""
    SELECT device_id, {hour_end_sql("idx")} AS hour_end, sum(greatest(change, 0))::DECIMAL(18, 1) AS rainfall,
           {spread_sql("rain")} AS plain_rainfall, count(*) FILTER (change < 0) AS resets
    FROM {RAIN_STEPS} GROUP BY ALL"""


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's wet hours into rain events with their total, duration and peak."""
    return rain.find_rain_events(inputs.stored_hours(spark, data_dir))


RAIN_EVENTS_SQL = f"""
    WITH wet AS (
        SELECT *, epoch(enq_utctime) - lag(epoch(enq_utctime)) OVER (
                      PARTITION BY device_id ORDER BY enq_utctime) > 6 * 3600 AS after_a_gap
        FROM {STORED_HOURS} WHERE rainfall_hour > 0
    ), events AS (
        SELECT *, count(*) FILTER (after_a_gap) OVER (PARTITION BY device_id ORDER BY enq_utctime) AS event_no
        FROM wet)
    SELECT device_id, min(enq_utctime) - INTERVAL 1 HOUR AS began_at, max(enq_utctime) AS ended_at,
           count(*) AS wet_hours, {TOTAL_RAINFALL}, max(rainfall_hour) AS peak_rainfall,
           first(enq_utctime ORDER BY rainfall_hour DESC, enq_utctime) AS peak_hour_end
    FROM events GROUP BY device_id, event_no"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's runs of consecutive days without rain."""
    return rain.find_dry_spells(inputs.stored_hours(spark, data_dir))


DRY_SPELLS_SQL = f"""
    WITH days AS (
        SELECT device_id, {LOCAL_DAY} AS local_day, max(rainfall_hour) AS peak, count(rainfall_hour) AS gauged
        FROM {STORED_HOURS} WHERE rec_datetime IS NOT NULL GROUP BY ALL
    ), spells AS (
        SELECT device_id, min(local_day) AS first_dry_day, max(local_day) AS last_dry_day, count(*) AS dry_days
        FROM (SELECT *, local_day - row_number() OVER (PARTITION BY device_id ORDER BY local_day)::INT AS spell
              FROM days WHERE peak <= 0 AND gauged >= 20)
        GROUP BY device_id, spell)
    SELECT s.*, coalesce(peak > 0, false) AS ended_by_rain,
           row_number() OVER (PARTITION BY s.device_id ORDER BY dry_days DESC, first_dry_day) = 1 AS longest
    FROM spells s LEFT JOIN days d ON d.device_id = s.device_id AND local_day = last_dry_day + 1"""


def rolling_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour, 7-day and month-to-date rainfall totals for each hourly record."""
    return rain.rolling_rain_totals(inputs.stored_hours(spark, data_dir))


ROLLING_RAIN_TOTALS_SQL = f"""
    SELECT device_id, enq_utctime, count(rainfall_hour) OVER one_day AS hours_24h,
           (sum(rainfall_hour) OVER one_day)::DECIMAL(18, 1) AS rain_24h,
           (sum(rainfall_hour) OVER one_week)::DECIMAL(18, 1) AS rain_7d,
           (sum(rainfall_hour) OVER this_month)::DECIMAL(18, 1) AS rain_month
    FROM {STORED_HOURS}
    WINDOW one_day AS (PARTITION BY device_id ORDER BY epoch(enq_utctime) / 3600 RANGE 23 PRECEDING),
           one_week AS (PARTITION BY device_id ORDER BY epoch(enq_utctime) / 3600 RANGE 167 PRECEDING),
           this_month AS (PARTITION BY device_id, date_trunc('month', {HOUR_DAY}) ORDER BY enq_utctime)"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's wind observations by compass point and speed band."""
    return wind.compute_wind_rose(inputs.messages(spark, data_dir))


WIND_ROSE_SQL = f"""
    SELECT device_id, {COMPASS}[wind_dir + 1] AS wind_pos, band_from, count(*) AS messages,
           count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS share, max(wind_gust) AS wind_gust_max
    FROM (SELECT *, list_max([band FOR band IN [0, 2, 12, 20, 39, 62] IF band <= wind_avg]) AS band_from
          FROM {DEDUPLICATED_MESSAGES} WHERE wind_dir BETWEEN 0 AND 15 AND wind_avg >= 0)
    GROUP BY device_id, wind_dir, band_from"""


def hourly_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind direction and mean wind vector per device and hour."""
    return wind.compute_hourly_wind_vector(inputs.messages(spark, data_dir))


HOURLY_WIND_VECTOR_SQL = f"""
    SELECT device_id, enq_utctime, count(*) AS messages,
           first(wind_dir ORDER BY frequency DESC, wind_dir) AS prevailing_dir,
           avg(wind_avg * sin(radians(180 + 22.5 * wind_dir))) AS from_east,
           avg(wind_avg * cos(radians(180 + 22.5 * wind_dir))) AS from_north,
           sqrt(from_east ^ 2 + from_north ^ 2) / avg(wind_avg) AS steadiness
    FROM (SELECT *, {hour_end_sql("enqueued_utc")} AS enq_utctime,
                 count(*) OVER (PARTITION BY device_id, enq_utctime, wind_dir) AS frequency
          FROM {DEDUPLICATED_MESSAGES} WHERE wind_dir BETWEEN 0 AND 15 AND wind_avg > 0)
    GROUP BY device_id, enq_utctime"""


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pressure reading's three-hour change and classify it as rising, falling or steady."""
    return pressure.compute_pressure_tendency(inputs.messages(spark, data_dir))


PRESSURE_TENDENCY_SQL = f"""
    WITH measured AS (
        SELECT hub_seq, device_id, enqueued_utc, abs_pres FROM {DEDUPLICATED_MESSAGES} WHERE abs_pres IS NOT NULL
    ), compared AS (
        SELECT *, max({{'at': enqueued_utc, 'seq': hub_seq, 'pressure': abs_pres}}) OVER (
                      PARTITION BY device_id ORDER BY epoch_us(enqueued_utc)
                      RANGE BETWEEN 12600000000 PRECEDING AND 10800000000 PRECEDING) AS baseline
        FROM measured)
    SELECT * EXCLUDE (baseline), baseline.seq AS baseline_seq,
           (abs_pres - baseline.pressure)::DECIMAL(10, 1) AS change_3h,
           CASE WHEN change_3h >= 1 THEN 'rising' WHEN change_3h <= -1 THEN 'falling'
                WHEN change_3h IS NOT NULL THEN 'steady' END AS tendency
    FROM compared"""


def heat_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's temperature alerts into episodes with their duration and peak."""
    return temperature.find_heat_alert_episodes(inputs.messages(spark, data_dir))


HEAT_ALERT_EPISODES_SQL = f"""
    WITH alerts AS (
        SELECT *, lag(envelope.temperature_alert, 1, 'false') OVER in_time = 'false'
                  OR epoch_us(enqueued_utc) - lag(epoch_us(enqueued_utc)) OVER in_time > 1800000000 AS begins
        FROM {DEDUPLICATED_MESSAGES} WHERE envelope.temperature_alert IN ('true', 'false')
        WINDOW in_time AS (PARTITION BY device_id ORDER BY enqueued_utc, hub_seq)
        QUALIFY envelope.temperature_alert = 'true')
    SELECT device_id, episode_no, min(enqueued_utc) AS began_at, max(enqueued_utc) AS ended_at,
           count(*) AS alerts, max(temp_out) AS peak_temp,
           first(enqueued_utc ORDER BY temp_out DESC, enqueued_utc) FILTER (temp_out IS NOT NULL) AS peak_at
    FROM (SELECT *, count(*) FILTER (begins) OVER (
                        PARTITION BY device_id ORDER BY enqueued_utc, hub_seq) AS episode_no
          FROM alerts)
    GROUP BY ALL"""


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device's all-time weather records, when they were set and how often they were broken."""
    return baselines.station_records(inputs.stored_hours(spark, data_dir))


STATION_RECORDS_SQL = f"""
    WITH figures AS (
        SELECT device_id, enq_utctime, temp_max AS hottest, temp_min AS coldest,
               rainfall_hour::DOUBLE AS wettest_hour, wind_gust_max AS strongest_gust,
               air_pressure_max AS highest_pressure, air_pressure_min AS lowest_pressure
        FROM {STORED_HOURS}
    ), attempts AS (
        SELECT *, record_name IN ('coldest', 'lowest_pressure') AS is_low,
               if(is_low, min(figure) OVER earlier, max(figure) OVER earlier) AS standing
        FROM figures UNPIVOT (figure FOR record_name IN (
            hottest, coldest, wettest_hour, strongest_gust, highest_pressure, lowest_pressure))
        WINDOW earlier AS (PARTITION BY device_id, record_name ORDER BY enq_utctime
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT device_id, record_name, last(figure ORDER BY enq_utctime) AS record_value,
           max(enq_utctime) AS set_at, last(standing ORDER BY enq_utctime) AS previous_value,
           count(*) - 1 AS times_broken
    FROM attempts WHERE standing IS NULL OR if(is_low, figure < standing, figure > standing) GROUP BY ALL"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's temperature deviation from the device's recent baseline for that hour of day."""
    return temperature.compute_temperature_anomalies(
        inputs.stored_hours(spark, data_dir)
    )


TEMPERATURE_ANOMALIES_SQL = f"""
    WITH mids AS {MID_TEMPERATURES}
    SELECT h.device_id, h.enq_utctime, h.temp_mid, count(b.temp_mid) AS baseline_days,
           CASE WHEN baseline_days >= 7 THEN {ratio_sql("sum(b.temp_mid)", "count(b.temp_mid)", 2)}
           END AS normal_temp,
           (h.temp_mid - normal_temp)::DECIMAL(10, 2) AS anomaly
    FROM (SELECT *, hour_no - 24 * unnest(range(1, 15)) AS wanted FROM mids) h
    LEFT JOIN mids b ON b.device_id = h.device_id AND b.hour_no = wanted
    GROUP BY h.device_id, h.enq_utctime, h.temp_mid"""


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate short gaps in each device's hourly temperatures so charts stay continuous."""
    return temperature.fill_missing_hours(inputs.stored_hours(spark, data_dir))


FILL_MISSING_HOURS_SQL = f"""
    WITH mids AS {MID_TEMPERATURES}, holes AS (
        SELECT *, lead(hour_no) OVER in_time - hour_no AS steps, lead(temp_mid) OVER in_time AS next_mid
        FROM mids WINDOW in_time AS (PARTITION BY device_id ORDER BY hour_no) QUALIFY steps BETWEEN 2 AND 7)
    SELECT device_id, enq_utctime, temp_mid, false AS filled FROM mids
    UNION ALL
    SELECT device_id, to_timestamp((hour_no + step) * 3600),
           {ratio_sql("temp_mid * (steps - step) + next_mid * step", "steps", 2)}, true
    FROM (SELECT *, unnest(range(1, steps)) AS step FROM holes)"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the temperature, pressure and gust series for line charts, preserving their peaks."""
    return dashboard.downsample_chart(inputs.messages(spark, data_dir))


CHART_DOWNSAMPLE_SQL = f"""
    SELECT device_id, series, to_timestamp(floor(epoch(enqueued_utc) / 900) * 900) AS bucket_start,
           count(*) AS points, first(reading ORDER BY enqueued_utc, hub_seq) AS open_value,
           last(reading ORDER BY enqueued_utc, hub_seq) AS close_value,
           min(reading) AS low_value, max(reading) AS high_value,
           first(enqueued_utc ORDER BY reading, enqueued_utc) AS low_at,
           first(enqueued_utc ORDER BY reading DESC, enqueued_utc) AS high_at
    FROM {CHART_POINTS} GROUP BY ALL"""


def indoor_outdoor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily indoor and outdoor conditions: temperature gap, dew points and ventilation opportunities."""
    return temperature.compare_indoor_outdoor_daily(inputs.messages(spark, data_dir))


INDOOR_OUTDOOR_DAILY_SQL = f"""
    SELECT device_id, {utc_day_sql("enqueued_utc")} AS utc_day, count(*) AS messages,
           avg(temp_in - temp_out) AS temp_gap, avg(inside) AS dew_in, avg(outside) AS dew_out,
           count(*) FILTER (outside < inside) AS drier_outside
    FROM (SELECT *, ln(hum_in / 100) + 17.62 * temp_in / (243.12 + temp_in) AS g_in,
                 ln(hum_out / 100) + 17.62 * temp_out / (243.12 + temp_out) AS g_out,
                 243.12 * g_in / (17.62 - g_in) AS inside, 243.12 * g_out / (17.62 - g_out) AS outside
          FROM {DEDUPLICATED_MESSAGES}
          WHERE temp_in BETWEEN -40 AND 65 AND temp_out BETWEEN -40 AND 65
            AND hum_in BETWEEN 1 AND 100 AND hum_out BETWEEN 1 AND 100)
    GROUP BY ALL"""
