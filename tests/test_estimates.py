"""Tests comparing sketches and iterative baselines with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean, pstdev

from gustline.operators import sketches
from gustline.operators.baselines import CLIPPED_MEASURES, clipped_sensor_baselines
from gustline.plans import estimates
from tests.comparing import assert_same_rows
from tests.rows import (
    time_at,
    make_hourly_record,
    make_message,
    create_messages_df,
    collect_dicts,
    make_station,
    values,
    write_tables,
)


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, tmp_path
):
    rng = Random(1)
    rows = [
        make_message(
            enqueued_utc=time_at(days=day),
            temp_out=round(rng.expovariate(0.001), 1) + 500 * day,
            wind_gust=None,
        )
        for day in [0, 1, 2] * 15_000
    ] + [make_message(device_id="stranger", temp_out=-0.0)]
    groups = defaultdict(list)
    for row in rows:
        for measure in sketches.SKETCHED_MEASURES:
            for period in (
                ("all", str(row["enqueued_utc"].date()))
                if row[measure] is not None
                else ()
            ):
                groups[
                    "Vale" if row["device_id"] == "mast" else "(unknown)",
                    measure,
                    period,
                ].append(row[measure])
    data_dir = write_tables(
        tmp_path, hub_messages=rows, stations=[make_station("mast")]
    )
    actual = collect_dicts(estimates.approx_weather_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        sorted_values = sorted(
            groups[row["district"], row["measure_name"], row["period_name"]]
        )
        count = len(sorted_values)
        rank_tolerance = 0.01 * len(sorted_values) + 1
        assert row["value_count"] == count
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in sorted_values
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_approx_active_devices_are_within_five_percent(spark, tmp_path):
    devices_by_hour = {
        time_at(hours=-10): range(3),
        time_at(hours=-9): range(20_000),
        time_at(days=1): range(15_000, 30_000),
        time_at(days=30): [0],
    }
    rows = [
        make_hourly_record(device_id=str(device_id or ""), enq_utctime=end)
        for end, device_ids in devices_by_hour.items()
        for device_id in device_ids
    ]
    devices_by_period = defaultdict(set)
    hour_counts = Counter()
    for end, device_ids in devices_by_hour.items():
        start = end - timedelta(hours=1)
        day = start.replace(hour=0)
        periods = {
            "hour": start,
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in periods.items():
            devices_by_period[period].update(device_ids)
            hour_counts[period] += 1
    actual = values(
        estimates.approx_active_devices(
            spark, write_tables(tmp_path, hourly_history=rows)
        )
    )
    assert {(grain, start): count for grain, start, count, _ in actual} == hour_counts
    for grain, start, _, estimate in actual:
        assert abs(estimate - len(devices_by_period[grain, start])) <= 0.05 * len(
            devices_by_period[grain, start]
        )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    message_counts = {"flood": 13_000, "just heavy": 400, "just light": 199}
    device_ids = [
        device_id for device_id, count in message_counts.items() for _ in range(count)
    ]
    device_ids += map(str, range(40_000 - len(device_ids)))
    Random(2).shuffle(device_ids)
    rows = [make_message(device_id=device_id) for device_id in device_ids] + [
        make_message(device_id="", enqueued_utc=time_at(days=1))
    ]
    actual = collect_dicts(
        sketches.find_heavy_hitters(create_messages_df(spark, rows).coalesce(2))
    )
    assert {row["device_id"]: row["day_rows"] for row in actual} == {
        "flood": 40_000,
        "just heavy": 40_000,
        "": 1,
    }
    for row in actual:
        assert abs(
            row["estimated_rows"] - message_counts.get(row["device_id"], 1)
        ) <= math.ceil(0.0025 * row["day_rows"])


def test_sigma_clipping_matches_python_reference(spark, awkward):
    rng = Random(4)
    pareto_samples = [min(round(rng.paretovariate(0.7), 1), 9e4) for _ in range(900)]
    heavy_tailed_rows = [
        make_message(device_id="wild", temp_out=temperature)
        for temperature in pareto_samples
    ]
    rows = [
        *awkward["hub_messages"],
        *heavy_tailed_rows,
        make_message(device_id="once", hum_out=None),
    ]
    samples_by_sensor = defaultdict(list)
    for row in {row["hub_seq"]: row for row in rows}.values():
        for measure in CLIPPED_MEASURES:
            if row[measure] is not None:
                samples_by_sensor[row["device_id"], measure].append(float(row[measure]))
    expected = []
    for sensor, samples in samples_by_sensor.items():
        inliers, iterations = samples, 0
        while True:
            mean, stddev = fmean(inliers), pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        expected.append(
            (
                *sensor,
                iterations,
                len(inliers),
                len(samples) - len(inliers),
                mean,
                stddev,
                min(inliers),
                max(inliers),
            )
        )
    assert max(row[2] for row in expected) > 10
    assert_same_rows(
        values(clipped_sensor_baselines(create_messages_df(spark, rows))), expected
    )
