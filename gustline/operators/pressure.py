"""Air pressure: calibration by site and the three-hour tendency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros, add_micros
from gustline.functions.numbers import exact_difference
from gustline.functions.weather import PRESSURE_OFFSET
from gustline.operators.messages import deduplicate_messages
from gustline.operators.publishing import calibrate_pressure, filter_valid_readings
from gustline.operators.sites import with_station_setting
from gustline.operators.timeline import Timeline, nearest


def calibrate_pressure_by_site(
    readings: DataFrame, stations: DataFrame, default_offset: float = PRESSURE_OFFSET
) -> DataFrame:
    """Calibrate each valid reading with its site's pressure offset, falling back to `default_offset`."""
    offset = F.coalesce("pressure_offset", F.lit(default_offset))
    joined = with_station_setting(
        filter_valid_readings(readings),
        stations,
        "pressure_offset",
        spread_by="reading_id",
    )
    return calibrate_pressure(joined, offset).select(
        "reading_id",
        "device_id",
        "idx",
        offset.alias("pressure_offset"),
        F.when(F.col("pressure_offset").isNull(), "default")
        .otherwise("site")
        .alias("offset_source"),
        "abs_pres",
    )


def compute_pressure_tendency(
    messages: DataFrame,
    lookback: timedelta = timedelta(hours=3),
    tolerance: timedelta = timedelta(minutes=30),
    steady_below: float = 1.0,
) -> DataFrame:
    """Compare each pressure reading with the device's latest one from `lookback` to `lookback + tolerance` earlier.

    This implements an as-of join without generating row pairs: each message is duplicated and shifted
    forward by `lookback` to serve as the baseline for subsequent rows.
    """

    def with_baselines(df: DataFrame) -> DataFrame:
        duplicated = df.withColumn("is_current", F.explode(F.lit([False, True])))
        shift_micros = F.when(F.col("is_current"), 0).otherwise(to_micros(lookback))
        return duplicated.withColumn("at", add_micros("enqueued_utc", shift_micros))

    pressure_messages = messages.filter(F.col("abs_pres").isNotNull())
    timeline = Timeline.fit(
        with_baselines(messages), ["device_id"], ["at", "is_current", "hub_seq"]
    )
    matched = timeline.look_back(
        with_baselines(
            deduplicate_messages(pressure_messages, "enqueued_utc", "abs_pres")
        ),
        earlier=nearest(
            F.when(~F.col("is_current"), F.struct("at", "hub_seq", "abs_pres"))
        ),
    )
    baseline = F.when(
        F.col("at") <= add_micros("earlier.at", to_micros(tolerance)), F.col("earlier")
    )
    change = F.col("change_3h")
    tendency = (
        F.when(change >= steady_below, "rising")
        .when(change <= -steady_below, "falling")
        .when(change.isNotNull(), "steady")
    )
    return (
        matched.filter("is_current")
        .select(
            "hub_seq",
            "device_id",
            F.col("at").alias("enqueued_utc"),
            "abs_pres",
            baseline["hub_seq"].alias("baseline_seq"),
            exact_difference("abs_pres", baseline["abs_pres"]).alias("change_3h"),
        )
        .withColumn("tendency", tendency)
    )
