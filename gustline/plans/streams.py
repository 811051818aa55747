"""Queries that run a streaming job over all available data in the stored tables and return its output.

Order-independent jobs stream the table's files directly. The others replay their input in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.lines import MESSAGE_COLUMNS
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    CLASSIFIED_LINES,
    DISTRICT,
    DEDUPLICATED_MESSAGES,
    USABLE_READINGS,
    hour_end_sql,
    hourly_facts_sql,
    spread_sql,
)
from gustline.plans.stations import SENT_READINGS
from gustline.plans.weather import CHART_POINTS, RAIN_STEPS
from gustline.sources.archive import stream_lines
from gustline.sources.serving import Target
from gustline.sources.tables import read_table, stream_table
from gustline.streaming.clustering import is_clustered
from gustline.streaming.dashboard import LatestConditions, LiveCharts, LiveTiles
from gustline.streaming.ingest import ArchiveIngest, MessageDeduplicator
from gustline.streaming.readings import (
    HeatAlerts,
    LateReadingRouter,
    RainToday,
    ReadingPublisher,
)
from gustline.streaming.replay import Feed, replay_in_order
from gustline.streaming.retraining import SelfTrainingRainScorer
from gustline.streaming.routing import MessageArchiver, MessageRouter, RainScorer
from gustline.streaming.serving import HubToServing
from gustline.streaming.watchdogs import CommandResponses, SilenceAlarms
from gustline.streaming.windows import (
    DistrictConditions,
    HourlyFactsUpdater,
    SlidingRain,
)
from gustline.workspace import make_unique_path, make_unique_name


def route_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the message stream to the hot path, the full archive and the rain-scoring feed."""
    job = MessageRouter(
        spark,
        make_unique_path(spark, "router"),
        clustered=_hub_is_clustered(spark, data_dir),
    )
    return job.catch_up(_stream_hub_messages(spark, data_dir)).result()


ROUTE_MESSAGE_STREAM_SQL = """
    SELECT sink, hub_seq, device_id, enqueued_utc, temp_out, hum_out, abs_pres,
           if(sink <> 'scoring', wind_avg, NULL) AS wind_avg, if(sink <> 'scoring', wind_gust, NULL) AS wind_gust,
           if(sink <> 'scoring', rain_total, NULL) AS rain_total, if(sink = 'archive', temp_in, NULL) AS temp_in,
           if(sink = 'archive', envelope.message_id, NULL) AS message_id
    FROM (SELECT *, unnest(['hot', 'archive', 'scoring']) AS sink FROM hub_messages)"""


def archive_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full message stream as JSON files partitioned by year, month, day and hour."""
    job = MessageArchiver(
        spark,
        make_unique_path(spark, "archiver"),
        clustered=_hub_is_clustered(spark, data_dir),
    )
    return job.catch_up(_stream_hub_messages(spark, data_dir)).result()


ARCHIVE_MESSAGE_STREAM_SQL = """
    SELECT strftime(make_timestamp(epoch_us(enqueued_utc)), '%Y/%m/%d/%H') AS folder,
           * EXCLUDE (hub_seq, envelope), envelope.message_id
    FROM hub_messages"""


def score_rain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rain probability for each streamed message using a model trained on the hourly history."""
    job = RainScorer(
        spark,
        make_unique_path(spark, "scorer"),
        inputs.train_and_save_rain_model(spark, data_dir),
    )
    return job.catch_up(_stream_hub_messages(spark, data_dir)).result()


def hub_to_serving_stream(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Run the hot and cold paths as one job, from the hub to the dashboard tiles and both serving tables."""
    model_path = inputs.train_and_save_rain_model(spark, data_dir)
    root = make_unique_path(spark, "hub-to-serving")
    clustered = _hub_is_clustered(spark, data_dir)
    job = HubToServing(
        spark,
        root,
        model_path,
        target,
        make_unique_name("weather"),
        clustered=clustered,
    )
    return job.catch_up(_stream_hub_messages(spark, data_dir)).result()


def refresh_rain_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream while retraining on subsequently observed rain, promoting each improved model."""
    model_path = inputs.train_and_save_rain_model(spark, data_dir)
    hourly_facts = inputs.stored_hours(spark, data_dir)
    job = SelfTrainingRainScorer(
        spark, make_unique_path(spark, "self-training"), model_path, hourly_facts
    )
    return replay_in_order(job, _build_hub_feed(spark, data_dir)).result()


def latest_conditions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each device's latest temperature, humidity, pressure, wind and gust."""
    return (
        LatestConditions(spark, make_unique_path(spark, "conditions"))
        .catch_up(_stream_hub_messages(spark, data_dir))
        .result()
    )


LATEST_CONDITIONS_STREAM_SQL = """
    SELECT device_id, enqueued_utc, hub_seq, temp_out, hum_out, abs_pres, wind_avg, wind_gust FROM hub_messages
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY enqueued_utc DESC, hub_seq DESC) = 1"""


def live_tiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each device's dashboard tiles with its latest conditions and trailing-hour rainfall."""
    return (
        LiveTiles(spark, make_unique_path(spark, "tiles"))
        .catch_up(_stream_hub_messages(spark, data_dir))
        .result()
    )


LIVE_TILES_STREAM_SQL = f"""
    SELECT device_id, enqueued_utc, temp_out, hum_out, abs_pres, wind_avg, wind_gust,
           {spread_sql("rain_total", "OVER last_hour")} AS rain_last_hour
    FROM hub_messages
    WINDOW last_hour AS (PARTITION BY device_id ORDER BY epoch_us(enqueued_utc) RANGE 3600000000 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY enqueued_utc DESC, hub_seq DESC) = 1"""


def live_chart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last 24 hours of points per device for the live temperature, pressure and gust charts."""
    return (
        LiveCharts(spark, make_unique_path(spark, "charts"))
        .catch_up(_stream_hub_messages(spark, data_dir))
        .result()
    )


LIVE_CHART_STREAM_SQL = f"""
    SELECT device_id, series,
           row_number() OVER (PARTITION BY device_id, series ORDER BY enqueued_utc, hub_seq) AS point_no,
           hub_seq, enqueued_utc, reading
    FROM {CHART_POINTS}
    WHERE epoch_us(enqueued_utc) > (SELECT max(epoch_us(enqueued_utc)) FROM hub_messages) - 86400000000"""


def hourly_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly facts incrementally from the stream, revising hours that receive late messages."""
    return (
        HourlyFactsUpdater(spark, make_unique_path(spark, "live-facts"))
        .catch_up(_stream_hub_messages(spark, data_dir))
        .result()
    )


HOURLY_FACTS_STREAM_SQL = f"""
    SELECT * EXCLUDE (messages), messages FROM ({hourly_facts_sql(DEDUPLICATED_MESSAGES, "count(*) AS messages,")})"""


def sliding_rain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and peak gust over one-hour windows that slide by ten minutes."""
    return (
        SlidingRain(spark, make_unique_path(spark, "sliding-rain"))
        .catch_up(_stream_hub_messages(spark, data_dir))
        .result()
    )


SLIDING_RAIN_STREAM_SQL = f"""
    SELECT device_id, to_timestamp(slide * 600) AS window_start, to_timestamp(slide * 600 + 3600) AS window_end,
           {spread_sql("rain_total")} AS rainfall, max(wind_gust) AS wind_gust_max
    FROM (SELECT *, floor(epoch(enqueued_utc) / 600) - unnest(range(6)) AS slide FROM hub_messages)
    GROUP BY ALL"""


def district_conditions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream to the station registry and aggregate conditions per district and 15-minute window."""
    job = DistrictConditions(
        spark, make_unique_path(spark, "districts"), inputs.stations(spark, data_dir)
    )
    return job.catch_up(_stream_hub_messages(spark, data_dir)).result()


DISTRICT_CONDITIONS_STREAM_SQL = f"""
    SELECT {DISTRICT} AS district, to_timestamp(floor(epoch(enqueued_utc) / 900) * 900) AS window_start,
           count(*) AS messages, count(DISTINCT device_id) AS devices,
           count(DISTINCT device_id) FILTER (envelope.temperature_alert = 'true') AS alerting_devices,
           min(temp_out) AS temp_min, max(temp_out) AS temp_max, max(wind_gust) AS wind_gust_max
    FROM {DEDUPLICATED_MESSAGES} LEFT JOIN stations USING (device_id) GROUP BY ALL"""


def ingest_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive files as they arrive, parsing valid lines and quarantining invalid ones."""
    lines = stream_lines(spark, inputs.restore_archive(spark, data_dir))
    return (
        ArchiveIngest(spark, make_unique_path(spark, "ingest")).catch_up(lines).result()
    )


INGEST_ARCHIVE_STREAM_SQL = f"""
    WITH lines AS (SELECT * FROM {CLASSIFIED_LINES} WHERE suffix(file_path, '.json'))
    SELECT file_path, outcome, {", ".join(MESSAGE_COLUMNS)} FROM lines WHERE outcome = 'good'
    UNION ALL BY NAME
    SELECT file_path, outcome, line_text AS raw_line FROM lines WHERE outcome NOT IN ('good', 'blank')"""


def dedupe_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by removing hub redeliveries and device resends."""
    job = MessageDeduplicator(spark, make_unique_path(spark, "deduplicator"))
    return replay_in_order(job, _build_hub_feed(spark, data_dir)).result()


DEDUPE_MESSAGE_STREAM_SQL = f"""
    SELECT hub_seq, device_id, envelope.message_id AS message_id, rec_time, enqueued_utc, temp_out, rain_total
    FROM {DEDUPLICATED_MESSAGES}
    QUALIFY message_id IS NULL OR rec_time IS NULL
         OR row_number() OVER (PARTITION BY device_id, message_id, rec_time ORDER BY enqueued_utc, hub_seq) = 1"""


def silent_station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm when a device stops reporting, and clear it when reporting resumes."""
    heartbeats = Feed(
        inputs.messages(spark, data_dir).select("device_id", "enqueued_utc"),
        "enqueued_utc",
    )
    return replay_in_order(
        SilenceAlarms(spark, make_unique_path(spark, "silence")), heartbeats
    ).result()


SILENT_STATION_STREAM_SQL = """
    SELECT device_id, last_heard, heard_again, silent_us // 1000000 AS silent_s
    FROM (SELECT device_id, enqueued_utc AS last_heard,
                 lead(enqueued_utc) OVER (PARTITION BY device_id ORDER BY enqueued_utc) AS heard_again,
                 epoch_us(coalesce(heard_again, max(enqueued_utc) OVER ())) - epoch_us(last_heard) AS silent_us
          FROM hub_messages)
    WHERE silent_us > 1800000000"""


def publish_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish streamed readings, tracking each station's start/stop state and message counter."""
    job = ReadingPublisher(spark, make_unique_path(spark, "publisher"))
    return replay_in_order(
        job,
        _build_readings_feed(spark, data_dir, "idx", "temp_out"),
        _build_commands_feed(spark, data_dir),
    ).result()


PUBLISH_READINGS_STREAM_SQL = f"""
    SELECT reading_id, device_id, idx, 'message_' || number AS message_id, temperature_alert
    FROM {SENT_READINGS}"""


def command_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each start command to its device's next usable reading, or mark it unanswered on timeout."""
    job = CommandResponses(spark, make_unique_path(spark, "responses"))
    return replay_in_order(
        job,
        _build_readings_feed(spark, data_dir, "idx"),
        _build_commands_feed(spark, data_dir),
    ).result()


COMMAND_RESPONSE_STREAM_SQL = f"""
    SELECT command_id, c.device_id, ts, reading_id IS NOT NULL AS answered, reading_id, idx AS answered_at
    FROM device_commands c LEFT JOIN {USABLE_READINGS} r
      ON r.device_id = c.device_id AND idx BETWEEN ts AND ts + INTERVAL 20 MINUTE
    WHERE method_name = 'start'
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY idx, reading_id) = 1"""


def heat_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event when a device's temperature exceeds 40 degrees and one when the alert clears."""
    job = HeatAlerts(spark, make_unique_path(spark, "heat-alerts"))
    return replay_in_order(
        job, _build_readings_feed(spark, data_dir, "reading_id", "temp_out")
    ).result()


HEAT_ALERT_STREAM_SQL = f"""
    WITH advancing AS (
        SELECT *, temp_out > 40 AS hot FROM {USABLE_READINGS} WHERE temp_out IS NOT NULL
        QUALIFY (idx > max(idx) OVER (PARTITION BY device_id ORDER BY reading_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
    ), changes AS (
        SELECT * FROM advancing
        QUALIFY hot <> lag(hot, 1, false) OVER (PARTITION BY device_id ORDER BY reading_id))
    SELECT reading_id, device_id, idx, temp_out, if(hot, 'raised', 'cleared') AS transition,
           count(*) FILTER (hot) OVER (PARTITION BY device_id ORDER BY reading_id) AS alert_no
    FROM changes"""


def rain_today_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's running rainfall total since local midnight, handling counter resets."""
    job = RainToday(spark, make_unique_path(spark, "rain-today"))
    return replay_in_order(
        job, _build_readings_feed(spark, data_dir, "idx", "rec_time", "rain")
    ).result()


RAIN_TODAY_STREAM_SQL = f"""
    SELECT reading_id, device_id, rec_time::DATE AS local_day, greatest(change, 0)::DECIMAL(10, 1) AS rain_step,
           (sum(rain_step) OVER (PARTITION BY device_id, day_no ORDER BY idx, reading_id))::DECIMAL(18, 1)
               AS rain_today
    FROM (SELECT *, count(*) FILTER (new_day) OVER (PARTITION BY device_id ORDER BY idx, reading_id) AS day_no
          FROM {RAIN_STEPS})"""


def late_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late-arriving readings out of the live path and list the hours to recompute."""
    job = LateReadingRouter(spark, make_unique_path(spark, "late-readings"))
    return replay_in_order(
        job, Feed(inputs.readings(spark, data_dir), "reading_id")
    ).result()


LATE_READING_STREAM_SQL = f"""
    SELECT device_id, {hour_end_sql("idx")} AS hour_end,
           count(*) FILTER (lateness_us > 600000000) AS late_readings,
           count(*) - late_readings AS timely_readings, max(lateness_us) // 1000000 AS max_lateness_s
    FROM (SELECT *, max(epoch_us(idx)) OVER (PARTITION BY device_id ORDER BY reading_id) - epoch_us(idx)
                        AS lateness_us
          FROM station_readings)
    GROUP BY device_id, hour_end HAVING late_readings > 0"""


def _stream_hub_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "hub_messages")


def _hub_is_clustered(spark: SparkSession, data_dir: str) -> bool:
    return is_clustered(read_table(spark, data_dir, "hub_messages"), "enqueued_utc")


def _build_hub_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read_table(spark, data_dir, "hub_messages"), "enqueued_utc")


def _build_readings_feed(
    spark: SparkSession, data_dir: str, arrival: str, *measures: str
) -> Feed:
    readings = inputs.readings(spark, data_dir)
    return Feed(
        readings.select("reading_id", "device_id", "idx", "status", *measures), arrival
    )


def _build_commands_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(inputs.read_commands(spark, data_dir).drop("payload"), "ts")
