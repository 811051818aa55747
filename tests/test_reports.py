"""Tests for message-level and hourly reports against hand-calculated results."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from gustline.operators import clocks, facts, periods, rain
from gustline.operators.lines import extract_valid_messages
from gustline.operators.validation import SensorLimits, with_faults
from tests.rows import (
    time_at,
    make_archive_lines,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_json_line,
    make_message,
    create_messages_df,
    make_reading,
    make_station,
    values,
)


def test_counter_reset_inflates_plain_rainfall_but_not_reset_aware_rainfall(spark):
    counters = {0: 100.2, 50: 100.5, 70: 100.8, 80: 0.0, 90: 0.3}
    readings_df = create_input_df(
        spark,
        "station_readings",
        [
            make_reading(idx=time_at(minutes=minute), rain=rain_mm)
            for minute, rain_mm in counters.items()
        ],
    )
    assert values(
        rain.compute_reset_aware_rainfall(readings_df),
        "hour_end",
        "rainfall",
        "plain_rainfall",
        "resets",
    ) == [
        (time_at(hours=1), Decimal("0.3"), Decimal("0.3"), 0),
        (time_at(hours=2), Decimal("0.6"), Decimal("100.8"), 1),
    ]


def test_trailing_hour_window_bounds_are_inclusive(spark):
    counters = {
        time_at(minutes=20): 1.0,
        time_at(minutes=80): 1.5,
        time_at(minutes=80, microseconds=1): None,
        time_at(hours=5): None,
    }
    rows = [
        make_message(enqueued_utc=timestamp, rain_total=counter)
        for timestamp, counter in counters.items()
    ]
    actual = values(
        rain.rain_last_hour(create_messages_df(spark, rows * 2)),
        "enqueued_utc",
        "readings",
        "rain_last_hour",
    )
    assert [row[1:] for row in actual] == [
        (1, Decimal("0.0")),
        (2, Decimal("0.5")),
        (1, Decimal("0.0")),
        (0, None),
    ]


@pytest.mark.parametrize(
    ("options", "devices"),
    [
        ({}, ["ninety-nine"]),
        ({"numeric_ids": True}, ["hundred"]),
        ({"unit": "file_path"}, ["hundred", "ninety-nine"]),
    ],
)
def test_legacy_report_keeps_only_device_with_max_message_id(spark, options, devices):
    files = {
        "2022/12/31/23/a.json": [
            make_json_line(message_id="message_99", deviceId="ninety-nine")
        ],
        "2022/12/31/23/b.json": [
            make_json_line(message_id="message_100", deviceId="hundred")
        ],
    }
    report_df = facts.legacy_hourly_report(
        extract_valid_messages(
            create_input_df(spark, "archive_lines", make_archive_lines(files))
        ),
        **options
    )
    assert values(report_df, "device_id") == [(device,) for device in devices]


def test_period_rollup_averages_over_hours_not_days(spark):
    wind_by_hour = {
        time_at(hours=-10): "9.0",
        time_at(hours=1): "1.0",
        time_at(hours=2): "1.0",
        time_at(hours=3): "1.0",
    }
    records = [
        make_hourly_record(enq_utctime=hour_end, wind_avg=Decimal(wind))
        for hour_end, wind in wind_by_hour.items()
    ]
    hourly_df = create_hourly_df(spark, records)
    columns = ("period_start", "hours", "wind_avg")
    assert values(periods.rollup_period(hourly_df, "month"), *columns) == [
        (datetime(2023, 4, 1), 4, Decimal("3.0"))
    ]
    assert values(periods.rollup_period(hourly_df, "week"), *columns) == [
        (datetime(2023, 3, 27), 1, Decimal("9.0")),
        (datetime(2023, 4, 3), 3, Decimal("1.0")),
    ]


def test_period_rollup_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        periods.rollup_period(create_hourly_df(spark, []), "fortnight")


def test_resolves_local_times_across_dst_transitions(spark):
    first_occurrence = datetime(2023, 10, 29, 0, 30, tzinfo=UTC)
    delays = [timedelta(minutes=30), timedelta(minutes=31)]
    rows = [
        make_message(
            rec_time="2023-10-29T02:30:00.000000", enqueued_utc=first_occurrence + delay
        )
        for delay in delays
    ]
    rows.append(make_message(rec_time="2023-03-26T02:30:00.000000"))
    stations_df = create_input_df(
        spark, "stations", [make_station("mast", time_zone="Europe/Berlin")]
    )
    resolved_df = clocks.resolve_local_times(
        create_messages_df(spark, rows), stations_df
    )
    actual = values(resolved_df, "hub_seq", "resolution", "rec_utc")
    assert [row[1:] for row in actual] == [
        ("repeated", first_occurrence),
        ("repeated", first_occurrence + timedelta(hours=1)),
        ("skipped", None),
    ]


def test_faults_are_sorted_and_limits_are_configurable(spark):
    messages_df = create_input_df(
        spark,
        "hub_messages",
        [make_message("msg7", abs_pres=700.0, wind_gust=1.0, temp_in=None)],
    )
    assert values(with_faults(messages_df), "faults") == [
        ("message_id,missing,pressure,wind",)
    ]
    assert values(
        with_faults(messages_df, SensorLimits(pressure=(700, 1100))), "faults"
    ) == [("message_id,missing,wind",)]
