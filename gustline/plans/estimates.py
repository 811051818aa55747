"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import sketches
from gustline.plans import inputs
from gustline.sources.tables import save_table
from gustline.workspace import make_unique_path


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, pressure and gust percentiles per district from stored daily sketches."""
    daily = sketches.build_daily_quantile_sketches(
        inputs.messages(spark, data_dir), inputs.stations(spark, data_dir)
    )
    return sketches.estimate_percentiles(
        save_table(daily, make_unique_path(spark, "quantile-sketches"))
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active devices per hour, day, week and month from stored hourly sketches."""
    hourly = sketches.build_hourly_device_sketches(inputs.history(spark, data_dir))
    return sketches.estimate_active_devices(
        save_table(hourly, make_unique_path(spark, "device-sketches"))
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter devices by message count, with memory use independent of fleet size."""
    return sketches.find_heavy_hitters(inputs.messages(spark, data_dir))
