"""Tests that validate models against reference implementations and held-out data."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import batched
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.models import calibration, climates, forecast, logistic, rain
from gustline.models.rain import FEATURES, WEIGHTS, RainModel
from gustline.models.sensor_health import rank_for_maintenance
from gustline.plans import inputs, learning, quality, streams
from gustline.plans.sql_parts import STORED_HOURS
from gustline.streaming.replay import Feed, replay_in_order
from gustline.streaming.retraining import RetrainingSchedule, SelfTrainingRainScorer
from gustline.workspace import materialize
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.faults import simulate_crash_before_commit
from tests.inbox import MESSAGES, StreamingInput
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_message,
    create_messages_df,
    collect_dicts,
    make_station,
    values,
)
from tests.running import run_cases_concurrently

EXAMPLES_SQL = f"""
    SELECT h.device_id, district, h.enq_utctime, (h.temp_min + h.temp_max) / 2 AS temp_out,
           (h.humidity_min + h.humidity_max) / 2 AS hum_out,
           (h.air_pressure_min + h.air_pressure_max) / 2 AS abs_pres, n.rainfall_hour > 0 AS wet
    FROM {STORED_HOURS} h LEFT JOIN stations USING (device_id)
    JOIN {STORED_HOURS} n ON n.device_id = h.device_id AND n.enq_utctime = h.enq_utctime + INTERVAL 1 HOUR
    WHERE temp_out + hum_out + abs_pres + n.rainfall_hour IS NOT NULL"""


def compute_log_loss(examples: pd.DataFrame, weights: list[float]) -> float:
    log_odds = weights[0] + examples[list(FEATURES)].to_numpy() @ weights[1:]
    return float(np.logaddexp(0, np.where(examples.wet, -log_odds, log_odds)).mean())


def compute_reference_loss(examples: pd.DataFrame) -> float:
    """Return the log loss of a reference logistic regression fitted with batch gradient descent."""
    features = examples[list(FEATURES)].to_numpy()
    design = np.column_stack(
        [np.ones(len(features)), (features - features.mean(0)) / features.std(0)]
    )
    weights = np.zeros(4)
    labels = examples.wet.to_numpy()
    for _ in range(3000):
        weights -= (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / len(labels)
        )
    return float(np.logaddexp(0, np.where(labels, -1, 1) * (design @ weights)).mean())


def assert_best_fit(model: dict, examples: pd.DataFrame) -> None:
    assert (model["examples"], model["wet_examples"]) == (
        len(examples),
        examples.wet.sum(),
    )
    assert model["log_loss"] == pytest.approx(
        compute_log_loss(examples, [model[name] for name in WEIGHTS]), abs=1e-9
    )
    assert model["log_loss"] <= compute_reference_loss(examples) + 1e-5


def test_fleet_model_minimizes_log_loss(spark, medium_dir):
    (model,) = collect_dicts(learning.train_rain_model(spark, medium_dir))
    assert_best_fit(model, run_sql(EXAMPLES_SQL, medium_dir).to_pandas())


def test_fits_optimal_model_for_each_district_with_enough_examples_per_class(
    spark, medium_dir
):
    districts = run_sql(EXAMPLES_SQL, medium_dir).to_pandas().groupby("district")
    models = {
        model["district"]: model
        for model in collect_dicts(learning.district_rain_models(spark, medium_dir))
    }
    assert models.keys() == {
        name
        for name, group in districts
        if min(group.wet.sum(), (~group.wet).sum()) >= 20
    }
    for name, model in models.items():
        assert_best_fit(model, districts.get_group(name))


def test_batched_group_fits_converge_on_separable_constant_and_outlier_data(
    spark, monkeypatch
):
    rng = Random(6)
    noisy_examples = [
        (x, rng.random() < 1 / (1 + math.exp(-x)))
        for x in (rng.gauss(0, 2) for _ in range(200))
    ]
    groups = {
        "separable": [(1000.0 + step / 10, step >= 30) for step in range(60)],
        "constant": [(7.1, step % 4 == 0) for step in range(60)],
        "plain": noisy_examples,
        "wild": [*noisy_examples, (99_999.0, True)],
        "one-sided": [(1.0, True), (2.0, True)],
    }
    rows = [
        (name, *example) for name, examples in groups.items() for example in examples
    ]
    monkeypatch.setattr(logistic, "MAX_GROUPS_AT_ONCE", 3)
    examples = materialize(
        spark.createDataFrame(pd.DataFrame(rows, columns=["name", "x", "wet"]))
    )
    models = {
        row["name"]: row
        for row in collect_dicts(logistic.fit_per_group(examples, "name", ["x"], "wet"))
    }
    assert models.keys() == groups.keys() - {"one-sided"}
    assert models["separable"]["log_loss"] < 1e-5
    assert models["constant"]["log_loss"] == pytest.approx(
        -(0.25 * math.log(0.25) + 0.75 * math.log(0.75))
    )
    assert models["wild"]["weights"] == pytest.approx(
        models["plain"]["weights"], abs=0.01
    )


def test_model_without_positive_examples_has_no_weights_but_still_scores(spark):
    model = RainModel.fit(
        rain.build_rain_examples(
            create_hourly_df(
                spark,
                [make_hourly_record(enq_utctime=time_at(hours=n)) for n in range(5)],
            )
        )
    )
    assert model == RainModel(examples=4, wet_examples=0)
    scored = rain.rain_probability(
        create_messages_df(spark, [make_message(), make_message(hum_out=None)]), model
    )
    assert values(scored, "rain_probability") == [(None,), (pytest.approx(10.0),)]


def test_streamed_messages_before_rain_score_higher(spark, medium_dir):
    scored = streams.score_rain_stream(spark, medium_dir).toArrow().to_pandas()
    labels_sql = """
        SELECT hub_seq, coalesce(rain_total < max(rain_total) OVER (
            PARTITION BY device_id ORDER BY epoch(enqueued_utc) RANGE BETWEEN CURRENT ROW AND 3600 FOLLOWING
        ), false) AS rained FROM hub_messages"""
    labels = run_sql(labels_sql, medium_dir).to_pandas()
    assert sorted(scored.hub_seq) == sorted(labels.hub_seq)
    assert scored.rain_probability.isna().equals(
        scored[list(FEATURES)].isna().any(axis=1)
    )
    assert scored.rain_probability.dropna().between(0, 100).all()
    means = (
        scored.merge(labels.drop_duplicates()).groupby("rained").rain_probability.mean()
    )
    assert means[True] > means[False] + 5


def test_backtest_trains_only_on_prior_months_and_beats_base_rate(spark, medium_dir):
    examples = run_sql(EXAMPLES_SQL, medium_dir).to_pandas()
    scored = learning.backtest_rain_model(spark, medium_dir)
    expected = []
    for month in (1, 2, 3):
        train_examples = examples[
            examples.enq_utctime < datetime(2023, month, 1, tzinfo=UTC)
        ]
        test_count = int((examples.enq_utctime.dt.month == month).sum())
        expected.append(
            (date(2023, month, 1), float(100 * train_examples.wet.mean()), test_count)
        )
    assert_same_rows(
        values(scored.groupBy("test_month", "base_percent").count()), expected
    )
    assert all(
        month["model_error"] < month["baseline_error"]
        for month in collect_dicts(rain.backtest_report(scored))
    )


def test_backtest_aggregates_duplicate_examples_into_cumulative_counts(spark):
    rows = [
        (date(2000 + n // 12, 1 + n % 12, 1), 20.2, 60.5, 1000.4, False)
        for n in range(120)
        for _ in range(5)
    ]
    examples = spark.createDataFrame(
        [*rows, (date(2009, 10, 1), 7.0, 90.0, 990.0, True)],
        ["month", *FEATURES, "wet"],
    )
    counts = values(rain.cumulative_example_counts(examples), "wet", "copies")
    assert counts == [(False, 5 * months) for months in range(1, 120)] + [(True, 1)] * 2


def test_saved_calibration_is_applied_without_refitting(spark):
    mapping = spark.createDataFrame(
        [(10.0, 77.0), (30.0, 57.0)], ["rain_probability", "calibrated_probability"]
    )
    scores = spark.createDataFrame(
        [(None,), (0.0,), (10.0,), (15.0,), (15.0,), (99.0,)], "rain_probability double"
    )
    expected = [(None, None), (0, 77), (10, 77), (15, 72), (15, 72), (99, 57)]
    assert values(calibration.apply_calibration(scores, mapping)) == expected


def test_calibration_covers_all_stored_scores_and_is_monotonic(spark, medium_dir):
    rows = values(
        learning.calibrated_rain_scores(spark, medium_dir),
        "rain_probability",
        "calibrated_probability",
    )
    assert [(raw,) for raw, _ in rows] == values(
        inputs.rain_scores(spark, medium_dir), "rain_probability"
    )
    assert all((raw is None) == (calibrated is None) for raw, calibrated in rows)
    scores = [calibrated for _, calibrated in rows if calibrated is not None]
    assert scores == sorted(scores) and 0 <= scores[0] < scores[-1] <= 100


def test_training_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(rain, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(climates, "MAX_ITERATIONS", 1)
    for query in (learning.train_rain_model, learning.cluster_station_climates):
        with pytest.raises(ArithmeticError, match="within 1 iterations"):
            query(spark, small_dir)


def test_calibration_matches_isotonic_regression(spark, medium_dir):
    mapping = learning.recalibrate_rain_scores(spark, medium_dir)
    counts_sql = f"SELECT rain_probability, count(*), count_if(wet)::BIGINT FROM {learning.CASES} GROUP BY 1 ORDER BY 1"
    score_bins = [
        tuple(row.values()) for row in run_sql(counts_sql, medium_dir).to_pylist()
    ]
    pools = []
    for _, total, positives in score_bins:
        pools.append(np.array([positives, total, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    fitted = [
        float(100 * positives / total)
        for positives, total, size in pools
        for _ in range(size)
    ]
    assert_same_rows(
        values(mapping),
        [
            (*score_bin, percent)
            for score_bin, percent in zip(score_bins, fitted, strict=True)
        ],
    )
    new_scores = spark.createDataFrame(
        [(None,), (score_bins[300][0],)], "rain_probability double"
    )
    calibrated = values(calibration.apply_calibration(new_scores, mapping))
    assert_same_rows(calibrated, [(None, None), (score_bins[300][0], fitted[300])])


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    forecasts = learning.forecast_temperature(spark, medium_dir).toArrow().to_pandas()
    assert np.isfinite(forecasts.forecast_temp).all()
    assert forecasts.enq_utctime.min() == learning.FORECAST_CUTOFF
    labelled = forecasts.dropna().astype({"actual_temp": float, "temp_mid": float})
    model_mae, baseline_mae = (
        (labelled[prediction_col] - labelled.actual_temp).abs().mean()
        for prediction_col in ("forecast_temp", "temp_mid")
    )
    assert model_mae <= 0.7 * baseline_mae


def test_forecast_does_not_leak_future_data(spark, small_dir):
    hourly_df = inputs.stored_hours(spark, small_dir)
    cutoff = learning.FORECAST_CUTOFF
    as_of_filter = F.col("enq_utctime") <= cutoff + timedelta(hours=30)
    columns = ("device_id", "enq_utctime", "forecast_temp")
    with_future_data = values(
        forecast.forecast_temperature(hourly_df, cutoff).where(as_of_filter), *columns
    )
    assert with_future_data
    assert_same_rows(
        with_future_data,
        values(
            forecast.forecast_temperature(hourly_df.where(as_of_filter), cutoff),
            *columns,
        ),
    )


def test_each_device_is_assigned_to_nearest_climate_centroid(spark, medium_dir):
    clustered = (
        learning.cluster_station_climates(spark, medium_dir).toArrow().to_pandas()
    )
    features = clustered[climates.TRAITS]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clustered.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(1)) == list(clustered.cluster_no)


@pytest.mark.parametrize("rare", [0, 1, 3])
def test_rare_climates_among_duplicates_get_separate_clusters(spark, rare):
    rows = [(str(n), float(max(rare - n, 0)), 50.0, 5.0, 0.1) for n in range(200)]
    clustered = climates.cluster_climates(
        spark.createDataFrame(rows, ["device_id", *climates.TRAITS])
    )
    assert {cluster_no for (cluster_no,) in values(clustered, "cluster_no")} == set(
        range(rare + 1)
    )


def test_maintenance_ranking_flags_injected_faults_but_not_regional_heat_wave(spark):
    rng = Random(9)
    devices = [
        "drifting",
        "frozen",
        "gappy",
        "noisy",
        "always warm",
        "calm",
        "quiet",
        "steady",
        "sound",
    ]

    def simulate_temperature(device: str, hours: float) -> float:
        ambient_temp = (
            15 + 6 * math.sin(hours * math.tau / 24) + (4 if hours >= 0 else 0)
        )
        return round(
            ambient_temp + rng.gauss(0, 0.3) + (4 if device == "always warm" else 0), 1
        )

    def simulate_message(device: str, minutes: int) -> dict:
        healthy = {
            "temp_out": simulate_temperature(device, minutes / 60),
            "hum_out": rng.randrange(55, 66),
            "abs_pres": rng.randrange(10095, 10106) / 10,
        }
        faults = {
            "drifting": {"abs_pres": healthy["abs_pres"] + 4},
            "frozen": {"hum_out": 60},
            "gappy": {"temp_out": None if minutes % 30 == 0 else healthy["temp_out"]},
            "noisy": {"temp_out": healthy["temp_out"] + (minutes // 60 % 5 - 2) * 3},
        }
        return make_message(
            device_id=device,
            enqueued_utc=time_at(minutes=minutes),
            **healthy | faults.get(device, {}),
        )

    def simulate_hourly_record(device: str, hours: int) -> dict:
        temp_mid = simulate_temperature(device, hours - 0.5)
        pressure = 1010 + 8 * math.sin(hours / 20)
        ranges = {"temp_min": temp_mid - 0.5, "temp_max": temp_mid + 0.5}
        ranges |= {
            "air_pressure_min": pressure - 0.5,
            "air_pressure_max": pressure + 0.5,
        }
        return make_hourly_record(
            device_id=device, enq_utctime=time_at(hours=hours), **ranges
        )

    queue = rank_for_maintenance(
        create_hourly_df(
            spark,
            [
                simulate_hourly_record(device, hours)
                for device in devices
                for hours in range(-120, 0)
            ],
        ),
        create_messages_df(
            spark,
            [
                simulate_message(device, minutes)
                for device in devices
                for minutes in range(0, 1440, 10)
            ],
        ),
        create_input_df(
            spark,
            "stations",
            [make_station(device, 50 + i / 100) for i, device in enumerate(devices)],
        ),
    )
    assert values(queue.where("needs_visit"), "device_id", "sensor", "symptom") == [
        ("drifting", "air_pressure", "drift"),
        ("frozen", "humidity", "frozen"),
        ("gappy", "temp", "dropouts"),
        ("noisy", "temp", "erratic"),
    ]
    assert values(queue, "priority", "needs_visit") == [
        (rank, rank <= 4) for rank in range(1, 10)
    ]


def test_fault_injected_into_sample_data_flags_healthy_station(spark, medium_dir):
    queue = sorted(
        collect_dicts(quality.detect_faulty_sensors(spark, medium_dir)),
        key=lambda row: row["priority"],
    )
    assert [row["priority"] for row in queue] == list(
        range(1, len({row["device_id"] for row in queue}) + 1)
    )
    assert sum(row["needs_visit"] for row in queue) < len(queue) / 2
    active_devices = run_sql(
        "SELECT device_id FROM hub_messages GROUP BY 1 HAVING count(*) > 1000",
        medium_dir,
    )[0].to_pylist()
    healthiest = next(
        row for row in reversed(queue) if row["device_id"] in active_devices
    )
    assert not healthiest["needs_visit"]
    is_healthiest = F.col("device_id") == healthiest["device_id"]
    stuck_humidity = F.when(is_healthiest, 60).otherwise(F.col("hum_out"))
    messages = inputs.messages(spark, medium_dir).withColumn("hum_out", stuck_humidity)
    ranked = rank_for_maintenance(
        inputs.stored_hours(spark, medium_dir),
        messages,
        inputs.stations(spark, medium_dir),
    )
    assert values(ranked.where(is_healthiest), "sensor", "needs_visit") == [
        ("humidity", True)
    ]


@pytest.fixture(scope="module")
def retrained_on_the_given_tables(spark, medium_dir):
    return streams.refresh_rain_model_stream(spark, medium_dir).toArrow()


@pytest.fixture(scope="module")
def retrained_in_deliveries(request, spark, medium_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("retraining")
    model_path = inputs.train_and_save_rain_model(spark, medium_dir)
    messages = run_sql(
        "FROM hub_messages ORDER BY enqueued_utc", medium_dir
    ).to_pylist()

    def run_in_batches(session, num_batches):
        source = StreamingInput(session, base_dir / str(num_batches), MESSAGES)
        hourly_df = inputs.stored_hours(session, medium_dir)
        source.folder.mkdir()
        for batch_index, rows in enumerate(
            batched(messages, -(-len(messages) // num_batches))
        ):
            job = SelfTrainingRainScorer(
                session, str(source.folder / "job"), model_path, hourly_df
            )
            job.catch_up(*source.deliver(list(rows)))
            if batch_index == 1:
                simulate_crash_before_commit(source.folder / "job")
        return job.result()

    return run_cases_concurrently(request, spark, "deliveries", run_in_batches)


def test_model_version_increases_over_time_on_sample_data(
    retrained_on_the_given_tables,
):
    versions = retrained_on_the_given_tables.sort_by("enqueued_utc")[
        "model_version"
    ].to_pylist()
    assert versions == sorted(versions) and len(set(versions)) >= 3


@pytest.mark.parametrize("deliveries", [1, 5])
def test_scores_are_unaffected_by_batching_or_crash_before_commit(
    retrained_on_the_given_tables, retrained_in_deliveries, deliveries
):
    assert_same_table(
        retrained_in_deliveries[deliveries].result(), retrained_on_the_given_tables
    )


def test_rain_counter_reset_is_not_labelled_as_rain(spark, tmp_path):
    counters = {
        "reset": [80.0, 80.0, 0.0],
        "rain": [1.0, 1.0, 1.3],
        "rain after a reset": [80.0, 0.0, 0.6],
    }
    rows = [
        make_message(
            device_id=device, enqueued_utc=time_at(minutes=minutes), rain_total=counter
        )
        for device, readings in counters.items()
        for minutes, counter in enumerate(readings)
    ]
    RainModel(0, 0).save(spark, str(tmp_path / "model"))
    job = SelfTrainingRainScorer(
        spark,
        str(tmp_path / "job"),
        str(tmp_path / "model"),
        create_hourly_df(spark, []),
    )
    job.catch_up(*StreamingInput(spark, tmp_path, MESSAGES).deliver(rows))
    hour_end_micros = int(time_at(hours=1).timestamp()) * 10**6
    rainfall_by_device = dict(
        values(
            job.training_hours(hour_end_micros, hour_end_micros),
            "device_id",
            "rainfall_hour",
        )
    )
    assert rainfall_by_device == {
        "reset": 0,
        "rain": Decimal("0.3"),
        "rain after a reset": Decimal("0.6"),
    }


@pytest.mark.parametrize(("humidity_weight", "versions"), [(-0.2, {0, 1}), (5.0, {0})])
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, humidity_weight, versions
):
    rng = Random(7)
    rows = []
    counters = defaultdict(float)
    for hours in range(72):
        for device in "abcdef":
            humidity = rng.choice([30, 35, 90, 95])
            for minutes in (0, 30):
                sent_at = time_at(hours=hours, minutes=minutes)
                rain_total = counters[device] if minutes else 0.0
                rows.append(
                    make_message(
                        device_id=device,
                        enqueued_utc=sent_at,
                        hum_out=humidity,
                        rain_total=rain_total,
                    )
                )
            # High humidity predicts rain in the next hour, except for random labels in the first four hours.
            counters[device] = 0.3 * (
                humidity > 60 if hours > 3 else rng.random() < 0.5
            )
    model_path = str(tmp_path / "model")
    RainModel(2, 1, -60 * humidity_weight, 0.0, humidity_weight, 0.0, 0.0).save(
        spark, model_path
    )
    single_retrain_schedule = RetrainingSchedule(every=timedelta(days=2))
    job = SelfTrainingRainScorer(
        spark,
        str(tmp_path / "job"),
        model_path,
        create_hourly_df(spark, []),
        single_retrain_schedule,
    )
    scored = collect_dicts(
        replay_in_order(
            job, Feed(create_input_df(spark, "hub_messages", rows), "enqueued_utc")
        ).result()
    )
    assert len(scored) == len(rows)
    assert {row["model_version"] for row in scored} == versions
    latest_version_rows = [
        row for row in scored if row["model_version"] == max(versions)
    ]
    assert all(
        (row["rain_probability"] > 50) == (row["hum_out"] > 60)
        for row in latest_version_rows
    )
