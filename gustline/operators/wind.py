"""Wind direction statistics, which the hourly facts do not include."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import hour_ending
from gustline.functions.numbers import to_hundredths, snap_to_zero
from gustline.functions.weather import bearing, compass_point, is_valid_wind_direction
from gustline.operators.messages import deduplicate_messages

# Lower bounds of the wind rose's speed bands, in km/h.
SPEED_BANDS = (0, 2, 12, 20, 39, 62)


def compute_wind_rose(
    messages: DataFrame, bands: Sequence[int] = SPEED_BANDS
) -> DataFrame:
    """Compute each device's message count, share and maximum gust by compass point and speed band."""
    valid_messages = messages.filter(
        is_valid_wind_direction("wind_dir") & (F.col("wind_avg") >= min(bands))
    )
    band = F.coalesce(
        *(
            F.when(F.col("wind_avg") >= bound, bound)
            for bound in sorted(bands, reverse=True)
        )
    )
    bin_stats = (
        deduplicate_messages(valid_messages, "wind_dir", "wind_avg", "wind_gust")
        .groupBy("device_id", "wind_dir", band.alias("band_from"))
        .agg(F.count("*").alias("messages"), F.max("wind_gust").alias("wind_gust_max"))
    )
    return bin_stats.select(
        "device_id",
        compass_point("wind_dir").alias("wind_pos"),
        "band_from",
        "messages",
        (
            F.col("messages") / F.sum("messages").over(Window.partitionBy("device_id"))
        ).alias("share"),
        "wind_gust_max",
    )


def compute_hourly_wind_vector(messages: DataFrame) -> DataFrame:
    """Compute the prevailing direction, mean wind vector and steadiness per device-hour, excluding calms.

    Steadiness is 1 for a constant direction, and near 0 when the wind vectors cancel out.
    """
    non_calm_messages = messages.filter(
        is_valid_wind_direction("wind_dir") & (F.col("wind_avg") > 0)
    )
    by_direction = (
        deduplicate_messages(non_calm_messages, "enqueued_utc", "wind_dir", "wind_avg")
        .groupBy(
            "device_id", hour_ending("enqueued_utc").alias("enq_utctime"), "wind_dir"
        )
        .agg(
            F.count("*").alias("count"),
            (F.sum(to_hundredths("wind_avg")) / 100).alias("speeds"),
        )
    )
    east = F.sum(F.col("speeds") * F.sin(bearing("wind_dir")))
    north = F.sum(F.col("speeds") * F.cos(bearing("wind_dir")))
    frequency_sort_key = F.col("count") * 16 - F.col("wind_dir")
    return by_direction.groupBy("device_id", "enq_utctime").agg(
        F.sum("count").alias("messages"),
        F.max_by("wind_dir", frequency_sort_key).alias("prevailing_dir"),
        snap_to_zero(east / F.sum("count")).alias("from_east"),
        snap_to_zero(north / F.sum("count")).alias("from_north"),
        snap_to_zero(F.least(F.hypot(east, north) / F.sum("speeds"), F.lit(1.0))).alias(
            "steadiness"
        ),
    )
