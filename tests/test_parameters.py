"""Tests that non-default thresholds and time intervals take effect."""

from datetime import timedelta
from decimal import Decimal

import pytest

from gustline.operators import (
    dashboard,
    neighbours,
    periods,
    pressure,
    rain,
    sensor_faults,
    temperature,
    wind,
)
from gustline.operators.rain_map import interpolate_daily_rainfall
from gustline.streaming.dashboard import LiveCharts
from gustline.streaming.readings import HeatAlerts
from gustline.streaming.replay import Feed, compute_delivery_boundaries, replay_in_order
from gustline.streaming.windows import SlidingRain
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_message,
    create_messages_df,
    make_reading,
    make_station,
    values,
)


@pytest.fixture
def three_hours(spark):
    """Return rainy hourly records ending 0, 3 and 24 hours after the start, each 3 degrees warmer than the last."""
    return create_hourly_df(
        spark,
        [
            make_hourly_record(
                "1.0", enq_utctime=time_at(hours=h), temp_max=21.0 + 6 * n
            )
            for n, h in enumerate([0, 3, 24])
        ],
    )


@pytest.fixture
def three_messages() -> list[dict]:
    return [
        make_message(
            alert="true", enqueued_utc=time_at(minutes=40 * n), abs_pres=1000 + n / 2
        )
        for n in range(3)
    ]


def test_hourly_operators_use_custom_intervals(three_hours):
    assert [
        rain.find_rain_events(three_hours, timedelta(hours=gap)).count()
        for gap in (2, 3, 21)
    ] == [3, 2, 1]
    assert (
        temperature.fill_missing_hours(three_hours, max_hole=1)
        .filter("filled")
        .isEmpty()
    )
    filled = temperature.fill_missing_hours(three_hours, max_hole=2).filter("filled")
    assert values(filled, "temp_mid") == [(Decimal(21),), (Decimal(22),)]
    anomalies = temperature.compute_temperature_anomalies(
        three_hours, baseline_days=1, min_days=1
    )
    assert values(anomalies, "anomaly") == [(None,), (None,), (Decimal(6),)]


def test_message_operators_use_custom_intervals(spark, three_messages):
    messages = create_messages_df(spark, three_messages)
    interval = timedelta(minutes=40)
    assert values(
        temperature.find_heat_alert_episodes(messages, max_gap=interval), "alerts"
    ) == [(3,)]
    assert set(
        values(dashboard.downsample_chart(messages, timedelta(hours=2)), "points")
    ) == {(3,)}
    assert values(
        wind.compute_wind_rose(messages, bands=[5, 1]), "band_from", "share"
    ) == [(5, 1.0)]
    tendencies = pressure.compute_pressure_tendency(
        messages, interval, timedelta(0), steady_below=0.5
    )
    assert values(tendencies, "tendency") == [(None,), ("rising",), ("rising",)]


def test_fault_detectors_use_custom_thresholds(spark):
    rows = [
        make_reading(idx=time_at(hours=n), temp_out=value)
        for n, value in enumerate([20.1, 20.1, 22.2, 20.1])
    ]
    readings = create_input_df(spark, "station_readings", rows)
    interval = timedelta(hours=1)
    assert values(
        sensor_faults.find_stuck_sensor_runs(readings, 2, interval), "readings"
    ) == [(2,)]
    assert [
        sensor_faults.find_temperature_spikes(readings, threshold, interval).count()
        for threshold in (2.0, 2.1)
    ] == [1, 0]


def test_network_operators_use_custom_thresholds(spark):
    stations = create_input_df(
        spark, "stations", [make_station("a", 50.0, 8.0), make_station("b", 50.0, 8.5)]
    )
    hourly_df = create_hourly_df(
        spark,
        [
            make_hourly_record("2.0", device_id="a"),
            make_hourly_record("4.0", device_id="b", temp_max=23.0),
        ],
    )
    deviations = neighbours.check_neighbour_temperatures(
        hourly_df, neighbours.find_nearest_stations(stations), 1, tolerance=1.9
    )
    assert values(deviations, "deviation", "suspect") == [
        (Decimal(-2), True),
        (Decimal(2), True),
    ]
    grid = interpolate_daily_rainfall(
        hourly_df,
        stations,
        Decimal(1),
        40_000,
        min_distance_m=40_000,
        min_gauged_hours=1,
    )
    assert values(grid, "grid_lon", "gauges", "rainfall") == [
        (8, 2, pytest.approx(3)),
        (9, 1, pytest.approx(4)),
    ]
    assert ("hottest", "b") in values(
        periods.daily_top_stations(hourly_df, places=1), "category", "device_id"
    )


def test_streaming_jobs_use_custom_window_settings(spark, three_messages, tmp_path):
    feed = Feed(create_input_df(spark, "hub_messages", three_messages), "enqueued_utc")
    charts = LiveCharts(spark, str(tmp_path / "charts"), length=timedelta(minutes=40))
    assert set(values(replay_in_order(charts, feed).result(), "enqueued_utc")) == {
        (time_at(minutes=80),)
    }
    windows = SlidingRain(spark, str(tmp_path / "windows"), slide=timedelta(minutes=30))
    window_starts = values(
        replay_in_order(windows, feed, min_deliveries=1).result(), "window_start"
    )
    assert window_starts == [
        (time_at(minutes=minutes),) for minutes in (-30, 0, 30, 60)
    ]
    with pytest.raises(ValueError, match="slide"):
        SlidingRain(spark, str(tmp_path), slide=timedelta(minutes=7))


def test_replay_supports_single_row_batches(spark, tmp_path):
    rows = [
        make_reading(idx=time_at(minutes=n), temp_out=value)
        for n, value in enumerate([31.0, 32.0, 30.0, 30.1])
    ]
    feed = Feed(create_input_df(spark, "station_readings", rows), "reading_id")
    assert compute_delivery_boundaries(feed, at_least=4) == [
        row["reading_id"] for row in rows[:3]
    ]
    job = replay_in_order(
        HeatAlerts(spark, str(tmp_path), limit=30.0), feed, min_deliveries=4
    )
    assert values(job.result(), "alert_no", "transition") == [
        (1, "cleared"),
        (1, "raised"),
        (2, "raised"),
    ]
    assert not (tmp_path / "feeds").exists()
