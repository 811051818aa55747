"""Queries that maintain the serving table and its downstream views and exports."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import maintenance, merging
from gustline.jobs.daily_view import DailyView
from gustline.jobs.history import HourlyHistory, read_views
from gustline.operators import history, periods
from gustline.plans import inputs
from gustline.plans.reports import HOURLY_FACTS_SQL
from gustline.plans.sql_parts import (
    DISTRICT,
    FINISHED_VALID_LINES,
    HOUR_DAY,
    HOUR_EXTREMES,
    LOCAL_DAY,
    STORED_HOURS,
    TOTAL_RAINFALL,
    hourly_facts_sql,
    ratio_sql,
)
from gustline.sources.csv_export import read_monthly_csv, write_monthly_csv
from gustline.sources.serving import Target
from gustline.sources.tables import save_table
from gustline.streaming.replay import Feed, compute_delivery_boundaries
from gustline.workspace import make_unique_path, make_unique_name

LOADS_RESUME = datetime(2023, 1, 1, 18, tzinfo=UTC)


def serving_period_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each device's weather by local hour, day, week and month as four views."""
    return read_views(
        spark, HourlyHistory(spark, data_dir).publish_views(make_unique_name("weather"))
    )


SERVING_PERIOD_VIEWS_SQL = f"""
    SELECT grain, device_id, date_trunc(grain, rec_datetime - INTERVAL 1 HOUR)::TIMESTAMP AS period_start,
           count(*) AS hours, {TOTAL_RAINFALL}, {HOUR_EXTREMES},
           {ratio_sql("sum(wind_avg)", "count(wind_avg)", 1)} AS wind_avg,
           min(humidity_min) AS humidity_min, max(humidity_max) AS humidity_max,
           min(air_pressure_min) AS air_pressure_min, max(air_pressure_max) AS air_pressure_max
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {STORED_HOURS})
    WHERE rec_datetime IS NOT NULL GROUP BY ALL"""


def maintain_serving_table(
    spark: SparkSession,
    data_dir: str,
    resume_after: datetime = LOADS_RESUME,
    target: Target | None = None,
) -> DataFrame:
    """Recover a serving table copy from an outage, refresh derived outputs, and read its views in a new session."""
    archive_root = inputs.restore_archive(spark, data_dir)
    target = target or make_unique_path(spark, "serving")
    serving_table = HourlyHistory(spark, target)
    serving_table.adopt(
        inputs.stored_hours(spark, data_dir, history.by_time), clustered=True
    )
    views = serving_table.create().publish_views(make_unique_name("weather"))
    loader = maintenance.recover(spark, archive_root, target, resume_after)
    # After a restart, the scheduler retries the run at which it stopped.
    loader.load_previous_hour(archive_root, resume_after + timedelta(hours=1))
    maintenance.refresh_derived_outputs(
        serving_table, make_unique_path(spark, "products")
    )
    output_cols = (
        "grain",
        "device_id",
        "period_start",
        "hours",
        "rainfall",
        "temp_min",
        "temp_max",
        "wind_gust_max",
    )
    return read_views(spark.newSession(), views).select(*output_cols)


MAINTAIN_SERVING_TABLE_SQL = f"""
    WITH archived AS ({hourly_facts_sql(FINISHED_VALID_LINES)}), served AS (
        SELECT * FROM (SELECT *, 1 AS precedence FROM {STORED_HOURS} UNION ALL BY NAME
                       SELECT *, if(enq_utctime > '2023-01-01 18:00:00+00', 2, 0) AS precedence FROM archived)
        QUALIFY row_number() OVER (PARTITION BY device_id, enq_utctime ORDER BY precedence DESC) = 1)
    SELECT grain, device_id, date_trunc(grain, rec_datetime - INTERVAL 1 HOUR)::TIMESTAMP AS period_start,
           count(*) AS hours, {TOTAL_RAINFALL}, {HOUR_EXTREMES}
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM served)
    WHERE rec_datetime IS NOT NULL GROUP BY ALL"""


def dedupe_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated serving table that keeps only the latest version of each device-hour."""
    deduplicated = history.reconcile_versions(inputs.history(spark, data_dir))
    return save_table(deduplicated, make_unique_path(spark, "repaired"))


DEDUPE_SERVING_TABLE_SQL = f"""
    SELECT * FROM {STORED_HOURS} JOIN (
        SELECT device_id, enq_utctime, sum(copies)::BIGINT AS versions, count(*) > 1 AS conflicting
        FROM (SELECT * EXCLUDE (row_id), count(*) AS copies FROM hourly_history GROUP BY ALL) GROUP BY ALL
    ) USING (device_id, enq_utctime)"""


def upsert_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly facts from the hub messages into a copy of the stored history, replacing stale rows."""
    table = merging.get_merged_table(spark, make_unique_path(spark, "merged"))
    merging.init_from_history(inputs.history(spark, data_dir), table)
    merging.merge_messages(inputs.messages(spark, data_dir), table)
    return table.read()


UPSERT_HOURLY_FACTS_SQL = f"""
    WITH fresh AS ({HOURLY_FACTS_SQL}), kept AS {STORED_HOURS}
    SELECT fresh.*, if(row_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM fresh LEFT JOIN kept USING (device_id, enq_utctime)
    UNION ALL SELECT * EXCLUDE (row_id), 'kept' FROM kept ANTI JOIN fresh USING (device_id, enq_utctime)"""


def refresh_daily_view(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Build the materialized daily view incrementally, rewriting only the days affected by each load."""
    view = DailyView(spark, make_unique_path(spark, "daily-view"))
    hourly_history = inputs.history(spark, data_dir)
    for max_row_id in compute_delivery_boundaries(
        Feed(hourly_history, "row_id"), at_least=loads
    ):
        view.refresh(hourly_history.filter(hourly_history.row_id <= max_row_id))
    view.refresh(hourly_history)
    return view.read()


REFRESH_DAILY_VIEW_SQL = f"""
    SELECT device_id, {LOCAL_DAY} AS local_day, count(*) AS hours, {TOTAL_RAINFALL}, {HOUR_EXTREMES}
    FROM {STORED_HOURS} WHERE rec_datetime IS NOT NULL GROUP BY ALL"""


def export_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly facts as CSV files partitioned by month, and read the export back."""
    export_root = make_unique_path(spark, "export")
    write_monthly_csv(
        inputs.stored_hours(spark, data_dir, history.by_time),
        export_root,
        clustered=True,
    )
    return read_monthly_csv(spark, export_root)


EXPORT_HOURLY_CSV_SQL = f"""
    SELECT strftime({HOUR_DAY}, '%Y-%m') AS export_month, * EXCLUDE (row_id) FROM {STORED_HOURS}"""


def merged_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily dashboard view that combines stored hours with live hours not yet loaded."""
    return periods.build_merged_daily_view(
        inputs.stored_hours(spark, data_dir), inputs.messages(spark, data_dir)
    )


MERGED_DAILY_VIEW_SQL = f"""
    SELECT device_id, {HOUR_DAY} AS utc_day, count(row_id) AS stored_hours,
           count(*) - count(row_id) AS live_hours, {TOTAL_RAINFALL}, {HOUR_EXTREMES}
    FROM (SELECT * FROM {STORED_HOURS} UNION ALL BY NAME
          SELECT * FROM ({HOURLY_FACTS_SQL}) ANTI JOIN hourly_history USING (device_id, enq_utctime))
    GROUP BY ALL"""


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly facts by district and day, with subtotals and a fleet-wide total."""
    return periods.rollup_by_district(
        inputs.stored_hours(spark, data_dir), inputs.stations(spark, data_dir)
    )


DISTRICT_ROLLUP_SQL = f"""
    SELECT ['district_day', 'district', 'day', 'fleet'][grouping(district, utc_day) + 1] AS rollup_level,
           district, utc_day, count(DISTINCT device_id) AS devices, count(*) AS device_hours,
           {HOUR_EXTREMES}, avg(rainfall_hour) AS mean_hourly_rain
    FROM (SELECT h.*, {DISTRICT} AS district, {HOUR_DAY} AS utc_day
          FROM {STORED_HOURS} h LEFT JOIN stations USING (device_id))
    GROUP BY CUBE (district, utc_day) HAVING count(*) > 0"""


def daily_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest, wettest and gustiest devices."""
    return periods.daily_top_stations(inputs.stored_hours(spark, data_dir))


DAILY_TOP_STATIONS_SQL = f"""
    WITH days AS (
        SELECT {HOUR_DAY} AS utc_day, device_id, max(temp_max) AS hottest, min(temp_min) AS coldest,
               CASE WHEN sum(rainfall_hour) > 0 THEN sum(rainfall_hour)::DOUBLE END AS wettest,
               max(wind_gust_max) AS gustiest
        FROM {STORED_HOURS} GROUP BY ALL)
    SELECT utc_day, category,
           row_number() OVER (PARTITION BY utc_day, category
                              ORDER BY if(category = 'coldest', score, -score), device_id)::INT AS place,
           device_id, score
    FROM days UNPIVOT (score FOR category IN (hottest, coldest, wettest, gustiest)) QUALIFY place <= 10"""
