"""Temperature analysis: heat alert episodes, anomalies, gap filling and indoor/outdoor comparison."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    to_micros,
    period_index,
    add_micros,
    utc_day,
)
from gustline.functions.numbers import (
    exact_ratio,
    from_hundredths,
    to_hundredths,
    snap_to_zero,
)
from gustline.functions.weather import dew_point, midpoint
from gustline.operators.messages import deduplicate_messages
from gustline.operators.timeline import Timeline
from gustline.operators.validation import SensorLimits


def find_heat_alert_episodes(
    messages: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each device's alerts into episodes, which end when the alert clears or a gap exceeds `max_gap`."""
    flagged = messages.filter(
        F.col("temperature_alert").isin("true", "false")
    ).withColumn("alert", F.col("temperature_alert") == "true")

    def is_episode_start(previous: Column) -> Column:
        within_max_gap = F.col("enqueued_utc") <= add_micros(
            previous["enqueued_utc"], to_micros(max_gap)
        )
        return F.col("alert") & ~(previous["alert"] & within_max_gap).eqNullSafe(True)

    with_episode_ids = Timeline.fit(
        messages, ["device_id"], ["enqueued_utc", "hub_seq"]
    ).number_runs(
        deduplicate_messages(flagged, "enqueued_utc", "alert", "temp_out"),
        "episode_no",
        F.struct("enqueued_utc", "alert"),
        is_episode_start,
    )
    peak = F.min(
        F.when(
            F.col("temp_out").isNotNull(), F.struct(-F.col("temp_out"), "enqueued_utc")
        )
    )
    return (
        with_episode_ids.filter("alert")
        .groupBy("device_id", "episode_no")
        .agg(
            F.min("enqueued_utc").alias("began_at"),
            F.max("enqueued_utc").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.max("temp_out").alias("peak_temp"),
            peak["enqueued_utc"].alias("peak_at"),
        )
    )


def compute_midrange_temperatures(hours: DataFrame) -> DataFrame:
    """Add the `hour` index and midrange temperature `mid` in hundredths, dropping hours without both temperatures."""
    with_midrange = hours.withColumns(
        {
            "hour": period_index("enq_utctime", MICROS_PER_HOUR),
            "mid": to_hundredths(midpoint("temp")),
        }
    )
    return with_midrange.filter(F.col("mid").isNotNull())


def compute_temperature_anomalies(
    hours: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compare each hour's temperature with the device's rolling mean for the same hour on preceding days."""
    baseline_window = (
        Window.partitionBy("device_id", F.pmod("hour", F.lit(24)))
        .orderBy(period_index("enq_utctime", MICROS_PER_DAY))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = compute_midrange_temperatures(hours).select(
        "device_id",
        "enq_utctime",
        from_hundredths("mid", "decimal(10,2)").alias("temp_mid"),
        F.count("mid").over(baseline_window).alias("baseline_days"),
        F.sum("mid").over(baseline_window).alias("baseline_sum"),
    )
    baseline_mean = exact_ratio(
        F.col("baseline_sum"), F.col("baseline_days") * 100, "decimal(10,2)"
    )
    return (
        with_baseline.withColumn(
            "normal_temp", F.when(F.col("baseline_days") >= min_days, baseline_mean)
        )
        .withColumn(
            "anomaly", (F.col("temp_mid") - F.col("normal_temp")).cast("decimal(10,2)")
        )
        .drop("baseline_sum")
    )


def fill_missing_hours(hours: DataFrame, max_hole: int = 6) -> DataFrame:
    """Return each device's hourly temperatures, linearly interpolating gaps of up to `max_hole` hours."""
    device_window = Window.partitionBy("device_id").orderBy("hour")
    hours_to_next = F.lead("hour").over(device_window) - F.col("hour")
    segments = compute_midrange_temperatures(hours).select(
        "device_id",
        "hour",
        "mid",
        F.when(hours_to_next <= max_hole + 1, hours_to_next)
        .otherwise(1)
        .alias("steps"),
        F.zeroifnull(F.lead("mid").over(device_window) - F.col("mid")).alias("rise"),
    )
    interpolation_numerator = F.col("mid") * F.col("steps") + F.col("rise") * F.col(
        "step"
    )
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1))
    ).select(
        "device_id",
        F.timestamp_micros((F.col("hour") + F.col("step")) * MICROS_PER_HOUR).alias(
            "enq_utctime"
        ),
        exact_ratio(
            interpolation_numerator, F.col("steps") * 100, "decimal(10,2)"
        ).alias("temp_mid"),
        (F.col("step") > 0).alias("filled"),
    )


def compare_indoor_outdoor_daily(
    messages: DataFrame, limits: SensorLimits = SensorLimits()
) -> DataFrame:
    """Compare indoor and outdoor temperature and dew point per device and UTC day.

    `drier_outside` counts messages with a lower dew point outdoors, when ventilation would reduce indoor humidity.
    """
    valid_messages = messages.filter(
        F.col("temp_in").between(*limits.temperature)
        & F.col("temp_out").between(*limits.temperature)
        & F.col("hum_in").between(*limits.humidity)
        & F.col("hum_out").between(*limits.humidity)
    )
    return (
        deduplicate_messages(
            valid_messages, "enqueued_utc", "temp_in", "temp_out", "hum_in", "hum_out"
        )
        .withColumns(
            {
                "inside": dew_point("temp_in", "hum_in"),
                "outside": dew_point("temp_out", "hum_out"),
            }
        )
        .groupBy("device_id", utc_day("enqueued_utc").alias("utc_day"))
        .agg(
            F.count("*").alias("messages"),
            snap_to_zero(
                F.avg(to_hundredths("temp_in") - to_hundredths("temp_out")) / 100
            ).alias("temp_gap"),
            snap_to_zero(F.avg("inside")).alias("dew_in"),
            snap_to_zero(F.avg("outside")).alias("dew_out"),
            F.count_if(F.col("outside") < F.col("inside")).alias("drier_outside"),
        )
    )
