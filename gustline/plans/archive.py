"""Queries that audit the archive, compact it, and load it into the serving table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import cold_path, compaction
from gustline.jobs.loading import ArchiveLoader
from gustline.operators import archive_audit, facts
from gustline.operators.lines import (
    KNOWN_FIELDS,
    MESSAGE_COLUMNS,
    extract_valid_messages,
)
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    CLASSIFIED_LINES,
    FINISHED_VALID_LINES,
    VALID_LINES,
    JSON_OBJECTS,
    LOCAL_TIME,
    USABLE_READINGS,
    WEATHER_AGGREGATES,
    hour_end_sql,
    hourly_facts_sql,
    spread_sql,
    utc_day_sql,
)
from gustline.plans.stations import CONVERTED_FIELDS
from gustline.sources.archive import filter_finished_files
from gustline.streaming.backfill import Backfill
from gustline.workspace import make_unique_path, make_unique_name

NEW_YEAR_RUN = datetime(2023, 1, 1, 0, 5, tzinfo=UTC)


def scheduled_hourly_load(
    spark: SparkSession, data_dir: str, run_time: datetime = NEW_YEAR_RUN
) -> DataFrame:
    """Run the hourly job: load the archive partition for the hour before `run_time` into a serving table."""
    loader = ArchiveLoader(spark, make_unique_path(spark, "serving"))
    loader.load_previous_hour(inputs.restore_archive(spark, data_dir), run_time)
    return loader.history.current().drop("row_id")


SCHEDULED_HOURLY_LOAD_SQL = hourly_facts_sql(
    f"{FINISHED_VALID_LINES} WHERE prefix(file_path, '2022/12/31/23/')"
)


def backfill_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a serving table from the whole archive, with separate hourly rows for each file."""
    job = Backfill(
        spark, make_unique_path(spark, "backfill"), make_unique_path(spark, "serving")
    )
    job.load(inputs.restore_archive(spark, data_dir))
    return job.result()


BACKFILL_ARCHIVE_FILES_SQL = hourly_facts_sql(VALID_LINES, "file_path,")


def catch_up_missed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the archived device-hours missing from a copy of the stored history, and return them."""
    loader = ArchiveLoader(spark, make_unique_path(spark, "serving"))
    loader.history.adopt(inputs.history(spark, data_dir))
    return loader.catch_up(inputs.restore_archive(spark, data_dir)).drop("row_id")


CATCH_UP_MISSED_HOURS_SQL = f"""
    SELECT * FROM ({hourly_facts_sql(FINISHED_VALID_LINES)})
    ANTI JOIN hourly_history USING (device_id, enq_utctime)"""


def readings_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cold path end to end: readings, messages, archive, hourly facts and period views."""
    archive_root = make_unique_path(spark, "archive")
    target = make_unique_path(spark, "serving")
    return cold_path.run_cold_path(
        inputs.readings(spark, data_dir),
        archive_root,
        target,
        make_unique_name("weather"),
    )


READINGS_TO_SERVING_SQL = hourly_facts_sql(
    f"(SELECT device_id, idx AS enqueued_utc, {CONVERTED_FIELDS} FROM {USABLE_READINGS})"
)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's JSON files into a deduplicated Parquet table partitioned by day."""
    archive_root = inputs.restore_archive(spark, data_dir)
    return compaction.compact_archive(
        spark, archive_root, make_unique_path(spark, "compacted")
    ).read()


COMPACT_ARCHIVE_SQL = f"""
    SELECT {utc_day_sql("enqueued_utc")} AS utc_day, {", ".join(MESSAGE_COLUMNS)}, count(*) AS copies
    FROM {FINISHED_VALID_LINES} GROUP BY ALL"""


def message_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy hourly report, which joins devices to hours on the maximum message id alone."""
    return facts.legacy_hourly_report(
        extract_valid_messages(
            filter_finished_files(inputs.archive_lines(spark, data_dir))
        )
    )


def message_join_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy backfill: the legacy hourly report per file, with no file name filter."""
    return facts.legacy_hourly_report(
        extract_valid_messages(inputs.archive_lines(spark, data_dir)), unit="file_path"
    )


def _join_report_sql(source: str, unit: str) -> str:
    return f"""
        WITH lines AS (
            SELECT *, file_path[:13] AS folder, string_split(message_id, '_')[2] AS piece,
                   date_trunc('hour', {LOCAL_TIME}) + INTERVAL 1 HOUR AS rec_datetime,
                   {hour_end_sql("enqueued_utc")} AS enq_utctime
            FROM {source}
        ), devices AS (
            SELECT {unit}, max(piece) AS link, device_id, {spread_sql("rain_total")} AS rainfall_hour,
                   {WEATHER_AGGREGATES}
            FROM lines GROUP BY ALL)
        SELECT {unit}, device_id, rec_datetime, enq_utctime, devices.* EXCLUDE ({unit}, link, device_id)
        FROM devices
        JOIN (SELECT {unit}, max(piece) AS link, rec_datetime FROM lines GROUP BY ALL) USING ({unit}, link)
        JOIN (SELECT {unit}, max(piece) AS link, enq_utctime FROM lines GROUP BY ALL) USING ({unit}, link)"""


MESSAGE_JOIN_REPORT_SQL = _join_report_sql(FINISHED_VALID_LINES, "folder")
MESSAGE_JOIN_REPORT_BY_FILE_SQL = _join_report_sql(VALID_LINES, "file_path")


def legacy_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the device-hours the legacy report drops, duplicates or mislabels, to scope the repair of old loads."""
    return facts.diff_legacy_report(
        extract_valid_messages(
            filter_finished_files(inputs.archive_lines(spark, data_dir))
        )
    )


LEGACY_REPORT_DIFFERENCES_SQL = f"""
    WITH truth AS ({hourly_facts_sql(FINISHED_VALID_LINES, "count(*) AS lines,")}),
         legacy AS ({MESSAGE_JOIN_REPORT_SQL}),
         same AS (SELECT * EXCLUDE (lines) FROM truth INTERSECT SELECT * EXCLUDE (folder) FROM legacy),
         tally AS (
             SELECT device_id, enq_utctime, count(*) AS copies, min(rec_datetime) AS label, sum(rainfall_hour) AS rain
             FROM legacy GROUP BY ALL)
    SELECT device_id, enq_utctime,
           CASE WHEN copies IS NULL THEN 'dropped' WHEN lines IS NULL THEN 'phantom' WHEN copies > 1 THEN 'repeated'
                WHEN label IS DISTINCT FROM rec_datetime THEN 'mislabelled' ELSE 'wrong_figures' END AS difference,
           coalesce(copies, 0) AS legacy_rows, coalesce(lines, 0) AS good_lines, rec_datetime, rainfall_hour,
           rain::DECIMAL(18, 1) AS legacy_rainfall
    FROM (SELECT * FROM truth FULL JOIN tally USING (device_id, enq_utctime)) hours
    WHERE copies > 1
       OR NOT EXISTS (FROM same WHERE same.device_id = hours.device_id AND same.enq_utctime = hours.enq_utctime)"""


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive file for malformed lines, duplicates and lines in the wrong hourly partition."""
    return archive_audit.audit_files(inputs.archive_lines(spark, data_dir))


ARCHIVE_FILE_AUDIT_SQL = f"""
    SELECT file_path, count(*) AS line_count, count(*) FILTER (outcome = 'blank') AS blank_lines,
           count(*) FILTER (good) AS good_lines, line_count - blank_lines - good_lines AS bad_lines,
           good_lines - count(DISTINCT line_text) FILTER (good) AS repeated_lines,
           count(*) FILTER (good AND own_folder <> file_path[:13]) AS misfiled_lines,
           count(DISTINCT device_id) FILTER (good) AS devices,
           min(enqueued_utc) FILTER (good) AS first_enqueued, max(enqueued_utc) FILTER (good) AS last_enqueued
    FROM (SELECT *, outcome = 'good' AS good,
                 strftime(make_timestamp(epoch_us(enqueued_utc)), '%Y/%m/%d/%H') AS own_folder
          FROM {CLASSIFIED_LINES})
    GROUP BY file_path"""


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in the archive."""
    return archive_audit.profile_fields(inputs.archive_lines(spark, data_dir))


ARCHIVE_FIELD_PROFILE_SQL = f"""
    WITH mentions AS (
        SELECT file_path, line_no, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind,
               generate_subscripts(json_keys(doc), 1) AS place
        FROM {JSON_OBJECTS}
    ), fields AS (
        SELECT file_path, line_no, field_name, arg_max(kind, place) AS kind FROM mentions GROUP BY ALL)
    SELECT field_name,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'integer'
                     WHEN 'UBIGINT' THEN 'integer' ELSE lower(kind) END AS json_type,
           count(*) AS line_count, count(DISTINCT file_path) AS file_count,
           min(file_path) AS first_file, max(file_path) AS last_file, field_name IN {KNOWN_FIELDS} AS known
    FROM fields GROUP BY ALL"""
