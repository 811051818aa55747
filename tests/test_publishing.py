"""Tests for publishing messages from readings and commands, with hand-computed expected values."""

import json

from gustline.operators import publishing, switch
from tests.rows import (
    time_at,
    command,
    create_input_df,
    make_reading,
    collect_dicts,
    values,
)


def run_publish(spark, readings: list[dict], commands: list[dict]):
    return publishing.publish(
        create_input_df(spark, "station_readings", readings),
        create_input_df(spark, "device_commands", commands),
    )


def test_message_is_converted_rounded_and_encoded(spark):
    reading = make_reading(
        temp_out=40.04,
        temp_in=0.25,
        abs_pressure=1000.26,
        wind_gust=1.7,
        wind_dir=16,
        hum_in=None,
    )
    (encoded,) = collect_dicts(
        publishing.encode_messages(run_publish(spark, [reading], []))
    )
    assert list(json.loads(encoded["body"]).items()) == [
        ("deviceId", "mast"),
        ("rec_time", "2023-04-03T12:00:00.000000"),
        ("hum_out", 60),
        ("temp_out", 40.0),
        ("hum_in", None),
        ("temp_in", 0.2),
        ("abs_pres", 1009.9),
        ("wind_gust", 6.1),
        ("wind_avg", 3.6),
        ("wind_dir", 16),
        ("wind_pos", "None"),
        ("rain_total", 100.0),
    ]
    assert encoded["properties"] == [("temperatureAlert", "true")]
    assert (encoded["message_id"], encoded["correlation_id"]) == (
        "message_0",
        "correlation_0",
    )
    assert encoded["utc_time"] == "2023-04-03 10:00:00"


def test_message_id_increments_only_for_published_readings(spark):
    flags = [False, True, None, False, False, False]
    readings = [
        make_reading(lost, reading_id=minute, idx=time_at(minutes=minute))
        for minute, lost in enumerate(flags)
    ]
    commands = [
        command("stop", time_at(minutes=3)),
        command("start", time_at(minutes=4)),
        command("Stop", time_at(minutes=5)),
    ]
    assert values(
        run_publish(spark, readings, commands), "reading_id", "message_id"
    ) == [
        (0, "message_0"),
        (4, "message_1"),
        (5, "message_2"),
    ]


def test_last_logged_command_takes_precedence_on_timestamp_tie(spark):
    readings = create_input_df(
        spark,
        "station_readings",
        [make_reading(device_id=device) for device in ("a", "b", "B")],
    )
    commands = [
        command("start", time_at(), device_id="a"),
        command("stop", time_at(), device_id="a"),
        command("stop", time_at(), device_id="b"),
        command("start", time_at(), device_id="b"),
    ]
    filtered = switch.filter_started_readings(
        readings, create_input_df(spark, "device_commands", commands)
    )
    assert filtered.columns == readings.columns
    assert values(filtered, "device_id") == [("B",), ("b",)]


def test_repeated_stops_form_one_interval_and_last_interval_can_be_open_ended(spark):
    readings = create_input_df(
        spark,
        "station_readings",
        [make_reading(idx=time_at(minutes=minute)) for minute in range(10)],
    )
    command_by_minute = {1: "stop", 2: "stop", 4: "start", 5: "start", 8: "stop"}
    commands = create_input_df(
        spark,
        "device_commands",
        [
            command(name, time_at(minutes=minute))
            for minute, name in command_by_minute.items()
        ],
    )
    assert values(
        switch.find_stopped_intervals(readings, commands),
        "stopped_at",
        "started_at",
        "withheld",
    ) == [
        (time_at(minutes=1), time_at(minutes=4), 3),
        (time_at(minutes=8), None, 2),
    ]
