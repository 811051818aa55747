"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from gustline.models.rain import RainModel, build_rain_examples
from gustline.operators.history import Partitioner, by_device, get_latest_hours
from gustline.operators.messages import flatten_envelopes
from gustline.sources.restore import restore_files
from gustline.sources.tables import read_table
from gustline.workspace import make_unique_path


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hub messages and flatten their envelopes."""
    return flatten_envelopes(read_table(spark, data_dir, "hub_messages"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sensor readings."""
    return read_table(spark, data_dir, "station_readings")


def read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the remote commands sent to the stations."""
    return read_table(spark, data_dir, "device_commands")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry."""
    return read_table(spark, data_dir, "stations")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly history, including every loaded version of each device-hour."""
    return read_table(spark, data_dir, "hourly_history")


def stored_hours(
    spark: SparkSession, data_dir: str, layout: Partitioner | None = None
) -> DataFrame:
    """Return the latest version of each stored device-hour."""
    return get_latest_hours(history(spark, data_dir), layout)


def rain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rain probabilities predicted by a retired external model."""
    return read_table(spark, data_dir, "rain_scores")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's contents as a table with one row per line."""
    return read_table(spark, data_dir, "archive_lines")


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the archive files from `archive_lines` into the workspace, and return the archive root."""
    archive_root = make_unique_path(spark, "archive")
    restore_files(archive_lines(spark, data_dir), archive_root)
    return archive_root


def train_and_save_rain_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the rain model to the stored hours, save it in the workspace, and return its path."""
    path = make_unique_path(spark, "rain-model")
    RainModel.fit(build_rain_examples(stored_hours(spark, data_dir, by_device))).save(
        spark, path
    )
    return path
