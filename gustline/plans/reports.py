"""Queries that summarise the hub messages."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import facts
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    LOCAL_TIME,
    WEATHER_AGGREGATES,
    hourly_facts_sql,
    spread_sql,
)

SEQUENCE = "string_split(envelope.message_id, '_')[2]"


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: weather aggregates per device-hour over the full message history."""
    return facts.hourly_facts(inputs.messages(spark, data_dir))


HOURLY_FACTS_SQL = hourly_facts_sql("hub_messages")


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each device over all of its messages."""
    return facts.device_summary(inputs.messages(spark, data_dir))


DEVICE_SUMMARY_SQL = f"""
    SELECT device_id, max({SEQUENCE}) AS last_sequence, {spread_sql("rain_total")} AS rainfall,
           {WEATHER_AGGREGATES}
    FROM hub_messages GROUP BY ALL"""


def last_message_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lexicographic and numeric maximum message id for each local hour and each UTC hour."""
    return facts.last_message_per_hour(inputs.messages(spark, data_dir))


LAST_MESSAGE_PER_HOUR_SQL = f"""
    SELECT clock, date_trunc('hour', wall) + INTERVAL 1 HOUR AS hour_end, max(piece) AS last_text,
           max(CASE WHEN regexp_full_match(piece, '[0-9]{{1,18}}') THEN piece::BIGINT END) AS last_number
    FROM (SELECT 'local' AS clock, {LOCAL_TIME} AS wall, {SEQUENCE} AS piece FROM hub_messages
          UNION ALL SELECT 'utc', make_timestamp(epoch_us(enqueued_utc)), {SEQUENCE} FROM hub_messages)
    WHERE wall IS NOT NULL GROUP BY ALL"""
