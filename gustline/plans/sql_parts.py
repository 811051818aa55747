"""Shared SQL fragments for the queries, in the DuckDB dialect."""

from gustline.functions.weather import COMPASS_POINTS


def hour_end_sql(timestamp: str) -> str:
    """Return SQL for the end of the UTC hour containing a timestamp."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600 + 3600)"


def utc_day_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for exact decimal division, rounded half away from zero to `scale` places."""
    dividend = f"(({numerator}) * {100 * 10**scale})::HUGEINT"
    divisor = f"(({denominator}) * 100)"
    quotient = f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"
    return f"({quotient}::DECIMAL(18, 0) * {10**-scale})::DECIMAL(10, {scale})"


def spread_sql(counter: str, over_clause: str = "") -> str:
    """Return SQL for the range (max minus min) of a rain counter."""
    return (
        f"(max({counter}) {over_clause} - min({counter}) {over_clause})::DECIMAL(10, 1)"
    )


def distance_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance in whole metres between two rows with latitude and longitude."""
    return f"""round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)))))::BIGINT"""


def hourly_facts_sql(source: str, extra_columns: str = "") -> str:
    """Return SQL that aggregates the messages in `source` into hourly facts.

    `extra_columns` lists additional grouping keys or aggregates, each followed by a comma.
    """
    return f"""
        SELECT {extra_columns} device_id, date_trunc('hour', max({LOCAL_TIME})) + INTERVAL 1 HOUR AS rec_datetime,
               {hour_end_sql("enqueued_utc")} AS enq_utctime, {spread_sql("rain_total")} AS rainfall_hour,
               {WEATHER_AGGREGATES}
        FROM {source} GROUP BY ALL"""


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

LOCAL_TIME = rf"""
    CASE WHEN regexp_full_match(rec_time, '{_TIMESTAMP_PATTERN}\.\d{{6}}') AND rec_time >= '0001'
         THEN try_cast(rec_time AS TIMESTAMP) END"""
HOUR_DAY = utc_day_sql("enq_utctime - INTERVAL 1 HOUR")
LOCAL_DAY = "(rec_datetime - INTERVAL 1 HOUR)::DATE"
COMPASS = str(list(COMPASS_POINTS))
DISTRICT = "coalesce(district, '(unknown)')"

DEDUPLICATED_MESSAGES = "(SELECT DISTINCT * FROM hub_messages)"
USABLE_READINGS = "(SELECT * FROM station_readings WHERE NOT status.lost_connection)"
GEOLOCATED_STATIONS = (
    "(SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"
)
STORED_HOURS = """(
    SELECT * FROM hourly_history
    QUALIFY row_number() OVER (PARTITION BY device_id, enq_utctime ORDER BY row_id DESC) = 1)"""
READINGS_WITH_SWITCH_STATE = """(
    SELECT r.*, coalesce(c.stops, false) AS is_stopped
    FROM station_readings r ASOF LEFT JOIN (
        SELECT device_id, ts, arg_max(method_name, command_id) = 'stop' AS stops
        FROM device_commands WHERE method_name IN ('start', 'stop') GROUP BY ALL
    ) c ON r.device_id = c.device_id AND r.idx >= c.ts)"""

WEATHER_AGGREGATES = f"""
    min(temp_out) AS temp_min, max(temp_out) AS temp_max, max(wind_gust) AS wind_gust_max,
    {ratio_sql("sum(wind_avg::DECIMAL(18, 2))", "count(wind_avg)", 1)} AS wind_avg,
    min(hum_out) AS humidity_min, max(hum_out) AS humidity_max,
    min(abs_pres) AS air_pressure_min, max(abs_pres) AS air_pressure_max"""
HOUR_EXTREMES = "min(temp_min) AS temp_min, max(temp_max) AS temp_max, max(wind_gust_max) AS wind_gust_max"
TOTAL_RAINFALL = "sum(rainfall_hour)::DECIMAL(18, 1) AS rainfall"

JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(line_text) THEN
              CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS doc
    FROM archive_lines)"""
CLASSIFIED_LINES = rf"""(
    SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'
                   WHEN NOT well_typed THEN 'wrong_type' WHEN device_id IS NULL THEN 'no_device'
                   WHEN enqueued_utc IS NULL THEN 'no_time' ELSE 'good' END AS outcome
    FROM (
        SELECT *, doc->>'deviceId' AS device_id, doc->>'rec_time' AS rec_time,
            try_cast(doc->>'hum_out' AS BIGINT) AS hum_out, try_cast(doc->>'temp_out' AS DOUBLE) AS temp_out,
            try_cast(doc->>'hum_in' AS BIGINT) AS hum_in, try_cast(doc->>'temp_in' AS DOUBLE) AS temp_in,
            try_cast(doc->>'abs_pres' AS DOUBLE) AS abs_pres,
            try_cast(doc->>'wind_gust' AS DOUBLE) AS wind_gust,
            try_cast(doc->>'wind_avg' AS DOUBLE) AS wind_avg,
            try_cast(doc->>'wind_dir' AS BIGINT) AS wind_dir, doc->>'wind_pos' AS wind_pos,
            try_cast(doc->>'rain_total' AS DOUBLE) AS rain_total,
            CASE WHEN regexp_full_match(doc->>'EventEnqueuedUtcTime', '{_TIMESTAMP_PATTERN}(\.\d+)?Z')
                 THEN try_cast(doc->>'EventEnqueuedUtcTime' AS TIMESTAMPTZ) END AS enqueued_utc,
            doc->>'$.IoTHub.MessageID' AS message_id,
            list_has_all(['NULL', 'VARCHAR'], json_type(doc, [
                '$.deviceId', '$.rec_time', '$.wind_pos', '$.EventEnqueuedUtcTime', '$.IoTHub.MessageID']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(doc, [
                '$.hum_out', '$.hum_in', '$.wind_dir']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, [
                '$.temp_out', '$.temp_in', '$.abs_pres', '$.wind_gust', '$.wind_avg', '$.rain_total']))
            AND list_has_all(['NULL', 'OBJECT'], json_type(doc, ['$.IoTHub'])) AS well_typed
        FROM {JSON_OBJECTS}))"""
VALID_LINES = f"(SELECT * FROM {CLASSIFIED_LINES} WHERE outcome = 'good')"
FINISHED_VALID_LINES = f"(SELECT * FROM {VALID_LINES} WHERE suffix(file_path, '.json'))"
