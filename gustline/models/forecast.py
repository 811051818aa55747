"""Forecast each device's temperature a few hours ahead."""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import from_hundredths, array_median
from gustline.operators.temperature import compute_midrange_temperatures
from gustline.workspace import materialize

BASELINE_DAYS = 14
# Physical plausibility limits in degrees: for deviation from the rolling median, and for temperature differences.
SPIKE_THRESHOLD = 7.0
MAX_TEMP_CHANGE = 15.0


def forecast_temperature(
    hours: DataFrame, cutoff: datetime, lead_hours: int = 3
) -> DataFrame:
    """Produce a forecast for every hour from `cutoff` onwards, using a model trained only on earlier data.

    A single fleet-wide linear model predicts the temperature change from a device's average change at that
    time of day, its current trend and its deviation from its baseline.
    """
    if not 0 < lead_hours <= 24:
        raise ValueError("lead_hours must be from 1 to 24")
    examples = materialize(_build_features(hours, lead_hours))
    label_before_cutoff = (
        F.unix_seconds("enq_utctime") + lead_hours * 3600 < cutoff.timestamp()
    )
    predicted_change = _fit_change_model(
        examples.filter(label_before_cutoff & F.col("change").isNotNull())
    )
    return examples.filter(F.unix_seconds("enq_utctime") >= cutoff.timestamp()).select(
        "device_id",
        "enq_utctime",
        from_hundredths("mid", "decimal(10,2)").alias("temp_mid"),
        from_hundredths("mid_ahead", "decimal(10,2)").alias("actual_temp"),
        (F.col("calm") + predicted_change).alias("forecast_temp"),
    )


def _build_features(hours: DataFrame, lead_hours: int) -> DataFrame:
    """Compute each hour's despiked temperature (`calm`), its `change` over the lead time and its `features`."""
    device_window = Window.partitionBy("device_id").orderBy("hour")
    baseline_window = (
        Window.partitionBy("device_id", F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rangeBetween(-24 * BASELINE_DAYS, -24)
    )

    def value_at_offset(name: str, offset_hours: int) -> Column:
        return F.max(name).over(device_window.rangeBetween(offset_hours, offset_hours))

    last_three = F.array(
        "mid",
        *(
            F.coalesce(F.lag("mid", offset).over(device_window), "mid")
            for offset in (1, 2)
        ),
    )
    is_spike = F.abs(F.col("mid") - F.col("typical")) > SPIKE_THRESHOLD * 100
    changes = (
        compute_midrange_temperatures(hours)
        .withColumn("last_three", last_three)
        .withColumn("typical", array_median("last_three"))
        .withColumn(
            "calm", F.when(is_spike, F.col("typical")).otherwise(F.col("mid")) / 100
        )
        .withColumns(
            {
                "mid_ahead": value_at_offset("mid", lead_hours),
                "change": _clip_change(
                    value_at_offset("calm", lead_hours) - F.col("calm")
                ),
                "trend": _clip_change(F.col("calm") - value_at_offset("calm", -1)),
            }
        )
        .withColumns(
            {
                f"usual_{name}": F.avg(name).over(baseline_window)
                for name in ("change", "trend", "calm")
            }
        )
    )
    # Fall back to a cyclical time-of-day encoding until the device has a baseline.
    angle = F.when(
        F.col("usual_change").isNull(), F.hour("rec_datetime") * (math.tau / 24)
    )
    features = {
        "habit": F.col("usual_change"),
        "trend": F.col("trend"),
        "unusual_trend": F.col("trend") - F.col("usual_trend"),
        "departure": _clip_change(F.col("calm") - F.col("usual_calm")),
        "morning": F.sin(angle),
        "midnight": F.cos(angle),
    }
    imputed_features = F.struct(
        *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items())
    )
    return changes.select(
        "device_id",
        "enq_utctime",
        "mid",
        "mid_ahead",
        "calm",
        "change",
        imputed_features.alias("features"),
    )


def _fit_change_model(training: DataFrame) -> Column:
    """Fit the model and return its prediction expression. With no training data, use the device's baseline change."""
    if training.isEmpty():
        return F.col("features.habit")
    flattened = training.select("features.*", F.col("change").alias("label"))
    feature_cols = flattened.columns[:-1]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        flattened
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    terms = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(f"features.{name}") * weight for name, weight in terms),
        F.lit(model.intercept),
    )


def _clip_change(change: Column) -> Column:
    return F.when(
        F.abs(change) > MAX_TEMP_CHANGE, F.signum(change) * MAX_TEMP_CHANGE
    ).otherwise(change)
