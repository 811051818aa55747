"""Column expressions for archive paths of the form YYYY/MM/DD/HH/name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.clock import parse_utc_time, utc_hour_text
from gustline.functions.columns import ColumnOrName

FOLDER_LEVELS = ("year", "month", "day", "hour")


def extract_partition_path(file_path: ColumnOrName = "file_path") -> Column:
    """Extract the YYYY/MM/DD/HH prefix of a path."""
    return F.substring_index(file_path, "/", len(FOLDER_LEVELS))


def format_partition_path(instant: ColumnOrName) -> Column:
    """Return the partition path for a message enqueued at `instant`."""
    return F.translate(utc_hour_text(instant), "-", "/")


def parse_partition_hour(file_path: ColumnOrName = "file_path") -> Column:
    """Return the start timestamp of a file's hourly partition, or null if the path has no valid hour."""
    return parse_utc_time(
        F.regexp_replace(
            extract_partition_path(file_path),
            "(.+)/(.+)/(.+)/(.+)",
            "$1-$2-$3T$4:00:00Z",
        )
    )
