"""Rank stations for maintenance by how far their sensors deviate from their historical baselines.

The same statistics are computed for each sensor from the stored history and from recent messages.
Readings are measured relative to the median of neighbouring stations, so neither a regional event such as
a heat wave nor a constant site bias is flagged as a fault.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import hour_ending
from gustline.functions.numbers import array_median
from gustline.functions.weather import midpoint
from gustline.operators.messages import deduplicate_messages
from gustline.operators.neighbours import find_nearest_stations, with_neighbour_values
from gustline.operators.sites import with_district
from gustline.operators.timeline import Timeline, total
from gustline.operators.validation import nullify_invalid_air_measures
from gustline.schemas import HOUR_KEY
from gustline.workspace import materialize


@dataclass(frozen=True)
class Sensor:
    """A sensor's message field and the lower bound on its scatter relative to its neighbours."""

    field: str
    least_scatter: float


SENSORS = {
    "temp": Sensor("temp_out", 0.5),
    "humidity": Sensor("hum_out", 3.0),
    "air_pressure": Sensor("abs_pres", 0.5),
}

# Thresholds at which a symptom reaches severity 1 and warrants a maintenance visit.
DRIFT_THRESHOLD_SIGMAS = 3.0
SCATTER_RATIO_THRESHOLD = 3.0
EXCESS_FROZEN_RATE_THRESHOLD = 0.15
ANOMALY_RATE_THRESHOLD = 0.25
DROPOUT_RATE_THRESHOLD = 0.10
# Minimum number of hours or messages required to score a symptom.
MIN_OBSERVATIONS = 6
IQR_PER_SIGMA = 1.349


def rank_for_maintenance(
    hours: DataFrame, messages: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per reporting device with its worst sensor and symptom and its maintenance priority."""
    worst_symptoms = materialize(
        score_sensor_symptoms(hours, messages, stations)
        .groupBy("device_id")
        .agg(
            F.max(F.struct("severity", "sensor", "symptom")).alias("worst"),
            F.count_if(F.col("severity") >= 1).alias("findings"),
        )
        .select(
            "device_id",
            "worst.*",
            "findings",
            (-F.col("worst.severity")).alias("urgency"),
        )
    )
    ranked = Timeline.fit(worst_symptoms, [], ["urgency", "device_id"]).look_back(
        worst_symptoms, ahead=total(F.lit(1))
    )
    return with_district(ranked, stations).select(
        (F.col("ahead") + 1).alias("priority"),
        "device_id",
        "district",
        (F.col("findings") > 0).alias("needs_visit"),
        "findings",
        *(
            F.when(F.col("severity") > 0, F.col(name)).alias(name)
            for name in ("sensor", "symptom")
        ),
        "severity",
    )


def score_sensor_symptoms(
    hours: DataFrame, messages: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the `severity` per device, `sensor` and `symptom` where there are enough observations.

    'drift': the offset from neighbours has shifted. 'erratic': the scatter relative to them has increased.
    'frozen': more hours have a constant value. 'out_of_character': readings are far outside the sensor's
    historical range (requires no neighbours). 'dropouts': values are null or invalid.
    """
    fields = [sensor.field for sensor in SENSORS.values()]
    recent = materialize(
        _aggregate_recent_hours(
            deduplicate_messages(
                nullify_invalid_air_measures(messages), "enqueued_utc", *fields
            )
        )
    )
    profiles = _profile_sensors(
        _merge_hours(hours, recent), find_nearest_stations(stations)
    )
    baseline, current = F.col("past"), F.col("now")
    severities = {
        "drift": F.abs(current["offset"] - baseline["offset"])
        / baseline["scatter"]
        / DRIFT_THRESHOLD_SIGMAS,
        "erratic": (current["scatter"] / baseline["scatter"] - 1)
        / (SCATTER_RATIO_THRESHOLD - 1),
        "frozen": (current["frozen"] - F.coalesce(baseline["frozen"], F.lit(0.0)))
        / EXCESS_FROZEN_RATE_THRESHOLD,
        "out_of_character": F.try_divide(
            F.greatest(
                current["often_above"] - baseline["top"],
                baseline["bottom"] - current["often_below"],
            ),
            baseline["top"] - baseline["bottom"],
        ),
    }
    deviation_scores = profiles.withColumns(severities).unpivot(
        ["device_id", "sensor"], list(severities), "symptom", "severity"
    )
    symptoms = deviation_scores.unionByName(_score_dropouts(recent)).dropna(
        subset=["severity"]
    )
    return symptoms.withColumn(
        "severity", F.round(F.greatest("severity", F.lit(0.0)), 3)
    )


def _aggregate_recent_hours(messages: DataFrame) -> DataFrame:
    """Compute the message count and each sensor's min, max and non-null count per device and hour."""
    sensor_aggs = [
        agg_func(sensor.field).alias(f"{name}_{suffix}")
        for name, sensor in SENSORS.items()
        for suffix, agg_func in (("min", F.min), ("max", F.max), ("values", F.count))
    ]
    grouped = messages.groupBy(
        "device_id", hour_ending("enqueued_utc").alias("enq_utctime")
    )
    return grouped.agg(F.count("*").alias("messages"), *sensor_aggs)


def _merge_hours(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Union the recent hours that have enough messages with the stored hours that are absent from `recent`."""
    eligible_recent = recent.filter(F.col("messages") >= MIN_OBSERVATIONS)
    return eligible_recent.unionByName(
        stored.join(recent, HOUR_KEY, "anti"), allowMissingColumns=True
    ).select(
        *HOUR_KEY,
        F.isnotnull("messages").alias("is_recent"),
        *(midpoint(name).alias(name) for name in SENSORS),
        *(
            F.expr(f"{name}_min = {name}_max").alias(f"{name}_frozen")
            for name in SENSORS
        ),
    )


def _residual(sensor: str) -> Column:
    """Return a value's difference from the median of its neighbours, or null with fewer than two neighbours.

    For an even count, the nearer middle value is used so that one faulty neighbour cannot cause a false positive.
    """
    value = F.col(sensor)
    neighbour_values = F.col(f"{sensor}_nearby")
    samples = F.when(
        F.size(neighbour_values) % 2 == 0, F.array_append(neighbour_values, value)
    ).otherwise(neighbour_values)
    return F.when(F.size(neighbour_values) >= 2, value - array_median(samples))


def _profile_sensors(hours: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute baseline (`past`) and recent (`now`) statistics per device and sensor."""
    readings = [
        F.struct(
            F.lit(name).alias("sensor"),
            F.lit(sensor.least_scatter).alias("least_scatter"),
            F.col(name).alias("value"),
            F.col(f"{name}_frozen").cast("int").alias("frozen"),
            _residual(name).alias("residual"),
        )
        for name, sensor in SENSORS.items()
    ]
    period_stats = (
        with_neighbour_values(hours, neighbours, *SENSORS)
        .select("device_id", "is_recent", F.inline(F.array(*readings)))
        .groupBy("device_id", "sensor", "least_scatter", "is_recent")
        .agg(_robust_stats_agg().alias("description"))
    )
    return period_stats.groupBy("device_id", "sensor").agg(
        F.max(F.when(~F.col("is_recent"), F.col("description"))).alias("past"),
        F.max(F.when(F.col("is_recent"), F.col("description"))).alias("now"),
    )


def _robust_stats_agg() -> Column:
    """Build an aggregate of sensor statistics, using quantiles rather than means for robustness to outliers."""

    def require_min_observations(column: str, statistic: Column) -> Column:
        return F.when(F.count(column) >= MIN_OBSERVATIONS, statistic)

    quartiles = F.percentile("residual", [0.25, 0.5, 0.75])
    scatter = F.greatest(
        (quartiles[2] - quartiles[0]) / IQR_PER_SIGMA, F.col("least_scatter")
    )
    quantiles = F.percentile(
        "value", [0.02, ANOMALY_RATE_THRESHOLD, 1 - ANOMALY_RATE_THRESHOLD, 0.98]
    )
    quantile_names = ["bottom", "often_below", "often_above", "top"]
    return F.struct(
        require_min_observations("residual", quartiles[1]).alias("offset"),
        require_min_observations("residual", scatter).alias("scatter"),
        require_min_observations("frozen", F.avg("frozen")).alias("frozen"),
        *(
            require_min_observations("value", quantiles[i]).alias(name)
            for i, name in enumerate(quantile_names)
        ),
    )


def _score_dropouts(recent: DataFrame) -> DataFrame:
    """Score dropouts, the only symptom scored for every reporting device. Severity is 0 with too few messages."""
    message_count = F.sum("messages")
    weight = F.when(
        message_count >= MIN_OBSERVATIONS, 1 / DROPOUT_RATE_THRESHOLD
    ).otherwise(0)
    severities = recent.groupBy("device_id", F.lit("dropouts").alias("symptom")).agg(
        *(
            ((1 - F.sum(f"{name}_values") / message_count) * weight).alias(name)
            for name in SENSORS
        )
    )
    return severities.unpivot(
        ["device_id", "symptom"], list(SENSORS), "sensor", "severity"
    )
