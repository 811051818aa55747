"""Queries for model training and rain forecast verification."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.models import calibration, climates, forecast, rain
from gustline.operators import verification
from gustline.plans import inputs
from gustline.plans.sql_parts import STORED_HOURS, hour_end_sql
from gustline.sources.tables import save_table
from gustline.workspace import make_unique_path

FORECAST_CUTOFF = datetime(2023, 3, 24, tzinfo=UTC)

OUTLOOKS = f"""(
    SELECT DISTINCT *, {hour_end_sql("enqueued_utc")} + INTERVAL 1 HOUR AS enq_utctime
    FROM rain_scores WHERE rain_probability IS NOT NULL)"""

CASES = f"""(
    SELECT rain_probability, rainfall_hour > 0 AS wet
    FROM {OUTLOOKS} JOIN {STORED_HOURS} USING (device_id, enq_utctime) WHERE rainfall_hour IS NOT NULL)"""


def rain_outlook_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hour's observed rainfall to the rain probabilities predicted in the previous hour."""
    return verification.join_forecasts_to_observations(
        inputs.rain_scores(spark, data_dir), inputs.stored_hours(spark, data_dir)
    )


RAIN_OUTLOOK_VS_OBSERVED_SQL = f"""
    SELECT device_id, enq_utctime, count(rain_probability) AS scores, avg(rain_probability) AS mean_probability,
           max(rain_probability) AS max_probability, row_id IS NOT NULL AS observed, rainfall_hour
    FROM {OUTLOOKS} FULL JOIN {STORED_HOURS} USING (device_id, enq_utctime) GROUP BY ALL"""


def rain_score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability curve of the stored rain scores: observed rain frequency per probability bin."""
    return verification.compute_reliability_curve(
        _load_forecast_outcomes(spark, data_dir)
    )


RAIN_SCORE_RELIABILITY_SQL = f"""
    SELECT least(floor(rain_probability / 10) * 10, 90)::INT AS bin_from, count(*) AS cases,
           count(*) FILTER (wet) AS wet_cases, avg(rain_probability) AS mean_probability,
           100 * avg(wet::INT) AS observed_percent, avg((rain_probability / 100 - wet::INT) ^ 2) AS brier
    FROM {CASES} GROUP BY ALL"""


def rain_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and false alarms at each candidate rain warning threshold."""
    return verification.evaluate_warning_thresholds(
        _load_forecast_outcomes(spark, data_dir)
    )


RAIN_SCORE_THRESHOLDS_SQL = f"""
    SELECT *, hits / (hits + false_alarms + misses) AS success_index,
           row_number() OVER (ORDER BY success_index DESC, threshold DESC) = 1 AS best
    FROM (SELECT DISTINCT rain_probability AS threshold, count(*) FILTER (wet) OVER warned AS hits,
                 count(*) FILTER (NOT wet) OVER warned AS false_alarms,
                 count(*) FILTER (wet) OVER () - hits AS misses,
                 count(*) FILTER (NOT wet) OVER () - false_alarms AS correct_dry
          FROM {CASES} WINDOW warned AS (ORDER BY rain_probability DESC))"""


def recalibrate_rain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the calibration from predicted rain probabilities to observed frequencies."""
    return save_table(
        calibration.fit_calibration(_load_forecast_outcomes(spark, data_dir)),
        make_unique_path(spark, "calibration"),
    )


def calibrated_rain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each stored rain score to the rain frequency observed at its predicted probability."""
    return calibration.apply_calibration(
        inputs.rain_scores(spark, data_dir), recalibrate_rain_scores(spark, data_dir)
    )


def train_rain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model to predict next-hour rain, save it for the scoring jobs, and return its weights."""
    return rain.RainModel.load(
        spark, inputs.train_and_save_rain_model(spark, data_dir)
    ).as_table(spark)


def backtest_rain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month with a rain model trained on earlier months, and save a report of the errors."""
    scored = rain.backtest(
        rain.build_rain_examples(inputs.stored_hours(spark, data_dir))
    )
    save_table(rain.backtest_report(scored), make_unique_path(spark, "backtest-report"))
    return scored


def district_rain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a separate rain model for each district's climate."""
    examples = rain.build_rain_examples(inputs.stored_hours(spark, data_dir))
    models = rain.district_models(examples, inputs.stations(spark, data_dir))
    return save_table(models, make_unique_path(spark, "district-models"))


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each device's temperature three hours ahead, for every hour from `cutoff` on."""
    return forecast.forecast_temperature(inputs.stored_hours(spark, data_dir), cutoff)


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the devices into four groups by climate profile."""
    return climates.cluster_climates(
        climates.build_climate_profiles(inputs.stored_hours(spark, data_dir))
    )


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = inputs.rain_scores(spark, data_dir)
    hourly_facts = inputs.stored_hours(spark, data_dir)
    return verification.count_outcomes_by_probability(scores, hourly_facts)
