"""End-to-end cold path: raw readings to messages, archive, hourly facts and serving views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.jobs.history import HourlyHistory
from gustline.operators.facts import hourly_facts
from gustline.operators.publishing import (
    assign_message_ids,
    to_message_fields,
    filter_valid_readings,
)
from gustline.schemas import FACT_FIELDS
from gustline.sources.archive import read_messages, write_archive
from gustline.sources.folders import Location
from gustline.sources.serving import Target

STARTED_MARKER = "_COLD_PATH_BEGUN"
ARCHIVED_MARKER = "_COLD_PATH_ARCHIVED"


def run_cold_path(
    readings: DataFrame, archive_root: str, target: Target, view_prefix: str = "weather"
) -> DataFrame:
    """Process a batch of readings, publish the serving views, and return the current hourly facts.

    Use a new `archive_root` for each batch. Reruns are idempotent: a completed archive is
    not rewritten, and only new or changed facts are appended to the serving table.
    """
    spark = readings.sparkSession
    _ensure_archived(readings, Location(spark, archive_root))
    history = HourlyHistory(spark, target)
    history.revise(hourly_facts(read_messages(spark, archive_root)))
    history.create().publish_views(view_prefix)
    return history.current().select(*FACT_FIELDS)


def _ensure_archived(readings: DataFrame, archive: Location) -> None:
    """Archive the readings as messages, overwriting only partial output from an interrupted run."""
    entries = archive.names()
    if ARCHIVED_MARKER in entries:
        return
    if entries and STARTED_MARKER not in entries:
        raise FileExistsError(f"{archive.path} already holds files from elsewhere")
    (archive / STARTED_MARKER).touch()
    messages = to_message_fields(assign_message_ids(filter_valid_readings(readings)))
    write_archive(
        messages.withColumn("enqueued_utc", F.col("idx")),
        archive.path,
        "overwrite" if entries else "append",
    )
    (archive / ARCHIVED_MARKER).touch()
