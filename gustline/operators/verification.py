"""Forecast verification: evaluating stored rain probabilities against observed rainfall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, hour_ending, add_micros
from gustline.operators.timeline import Timeline, total
from gustline.schemas import HOUR_KEY
from gustline.workspace import materialize


def extract_forecasts(scores: DataFrame) -> DataFrame:
    """Return the deduplicated scores with a non-null probability, keyed by target hour (the hour after the score's)."""
    valid_scores = scores.filter(F.col("rain_probability").isNotNull()).distinct()
    target_hour = add_micros(hour_ending("enqueued_utc"), MICROS_PER_HOUR)
    return valid_scores.select(
        "device_id", target_hour.alias("enq_utctime"), "rain_probability"
    )


def join_forecasts_to_observations(scores: DataFrame, hours: DataFrame) -> DataFrame:
    """Aggregate forecast probabilities per device and hour, and full outer join them to observed rainfall."""
    forecasts = (
        extract_forecasts(scores)
        .groupBy(HOUR_KEY)
        .agg(
            F.count("*").alias("scores"),
            F.avg("rain_probability").alias("mean_probability"),
            F.max("rain_probability").alias("max_probability"),
        )
    )
    observations = hours.select(
        *HOUR_KEY, F.lit(True).alias("observed"), "rainfall_hour"
    )
    return forecasts.join(observations, HOUR_KEY, "full").select(
        *HOUR_KEY,
        F.zeroifnull("scores").alias("scores"),
        "mean_probability",
        "max_probability",
        F.col("observed").isNotNull().alias("observed"),
        "rainfall_hour",
    )


def count_outcomes_by_probability(scores: DataFrame, hours: DataFrame) -> DataFrame:
    """For each probability, count the forecasts with a rainfall observation and those for which it rained."""
    observations = hours.filter(F.col("rainfall_hour").isNotNull()).select(
        *HOUR_KEY, "rainfall_hour"
    )
    # Pre-aggregate so the join sees one row per device, hour and probability, however often the hour was scored.
    forecast_counts = (
        extract_forecasts(scores).groupBy(*HOUR_KEY, "rain_probability").count()
    )
    return (
        forecast_counts.join(observations, HOUR_KEY)
        .groupBy("rain_probability")
        .agg(
            F.sum("count").alias("cases"),
            F.sum(
                F.when(F.col("rainfall_hour") > 0, F.col("count")).otherwise(0)
            ).alias("wet_cases"),
        )
    )


def compute_reliability_curve(outcomes: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute the observed rain frequency and Brier score for each forecast probability bin."""
    probability = F.col("rain_probability") / 100
    wet_cases = F.col("wet_cases")
    squared_errors = (
        wet_cases * (1 - probability) ** 2
        + (F.col("cases") - wet_cases) * probability**2
    )
    bin_start = (
        F.least(F.floor(F.col("rain_probability") / bin_width), F.lit(99 // bin_width))
        * bin_width
    )
    return outcomes.groupBy(bin_start.cast("int").alias("bin_from")).agg(
        F.sum("cases").alias("cases"),
        F.sum(wet_cases).alias("wet_cases"),
        (F.sum(F.col("rain_probability") * F.col("cases")) / F.sum("cases")).alias(
            "mean_probability"
        ),
        (F.sum(wet_cases) * 100 / F.sum("cases")).alias("observed_percent"),
        (F.sum(squared_errors) / F.sum("cases")).alias("brier"),
    )


def evaluate_warning_thresholds(outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix at each probability threshold and flag the best by critical success index."""
    thresholds = materialize(
        outcomes.withColumnRenamed("rain_probability", "threshold")
    )
    wet_cases = F.col("wet_cases")
    dry_cases = F.col("cases") - F.col("wet_cases")
    cumulative_counts = Timeline.fit(thresholds, [], ["threshold"]).look_around(
        thresholds,
        back={"misses": total(wet_cases), "correct_dry": total(dry_cases)},
        ahead={"wet_above": total(wet_cases), "dry_above": total(dry_cases)},
    )
    metrics = cumulative_counts.select(
        "threshold",
        (wet_cases + F.col("wet_above")).alias("hits"),
        (dry_cases + F.col("dry_above")).alias("false_alarms"),
        "misses",
        "correct_dry",
    ).withColumn(
        "success_index",
        F.col("hits") / (F.col("hits") + F.col("false_alarms") + F.col("misses")),
    )
    best_threshold = metrics.agg(
        F.max(F.struct("success_index", "threshold"))["threshold"]
    ).scalar()
    return metrics.withColumn("best", F.col("threshold") == best_threshold)
