"""Test queries against hand-calculated results, covering boundary values, ties and nulls."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal as D
from typing import NamedTuple

import pytest

from gustline.plans.catalog import discover_queries
from tests.comparing import assert_same_rows
from tests.rows import (
    time_at,
    command,
    make_archive_lines,
    make_hourly_record,
    make_json_line,
    make_message,
    make_reading,
    make_station,
    write_tables,
)
from tests.running import run_cases_concurrently

TODAY = date(2023, 4, 3)
TOMORROW = date(2023, 4, 4)


class Example(NamedTuple):
    """A query test case: input tables, output columns to compare and expected rows."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def duplicate_row(row: dict) -> list[dict]:
    return [row, row]


def make_hour_ending_at(rain: str | None = "0.0", hours: int = 0, **overrides) -> dict:
    return make_hourly_record(rain, enq_utctime=time_at(hours=hours), **overrides)


def sent(minutes: float = 0, *envelope: str | None, **overrides) -> dict:
    return make_message(*envelope, enqueued_utc=time_at(minutes=minutes), **overrides)


def make_reading_at(
    reading_id: int, minutes: float = 0, lost: bool | None = False, **overrides
) -> dict:
    return make_reading(
        lost, reading_id=reading_id, idx=time_at(minutes=minutes), **overrides
    )


def local(**offset: float) -> str:
    return f"{time_at(**offset):%Y-%m-%dT%H:%M:%S.%f}"


def score(percent: float | None, minutes: float, device_id: str = "mast") -> dict:
    return {
        "device_id": device_id,
        "enqueued_utc": time_at(minutes=minutes),
        "rain_probability": percent,
    }


def device_summary() -> Example:
    messages = [
        sent(0, "message_99", rain_total=7.5, wind_avg=1.0, temp_out=-3.0),
        *duplicate_row(
            sent(1, "message_100_retry", rain_total=0.3, wind_avg=1.1, temp_out=None)
        ),
        sent(2, "msg999", rain_total=None, wind_avg=1.0, temp_out=900.0),
        sent(3, "message_", device_id="Mast", rain_total=None, wind_avg=None),
        sent(4, None, device_id="mast "),
    ]
    expected = [
        ("mast", "99", D("7.2"), D("1.1"), -3.0, 900.0),
        ("Mast", "", None, None, 20.0, 20.0),
        ("mast ", None, D("0.0"), D("5.0"), 20.0, 20.0),
    ]
    return Example(
        {"hub_messages": messages},
        "device_id last_sequence rainfall wind_avg temp_min temp_max",
        expected,
    )


def last_message_per_hour() -> Example:
    messages = [
        sent(0, "message_99"),
        sent(59.99, "message_100", device_id="shed"),
        sent(60, "message_" + "9" * 19, rec_time="2023-04-03T12:00:00"),
        sent(120, "none", rec_time=local(hours=3)),
    ]
    expected = [
        ("utc", 11, "99", 100),
        ("utc", 12, "9" * 19, None),
        ("utc", 13, None, None),
    ]
    expected += [("local", 13, "99", 100), ("local", 14, None, None)]
    rows = [
        (clock, datetime(2023, 4, 3, end_hour), *last_values)
        for clock, end_hour, *last_values in expected
    ]
    return Example(
        {"hub_messages": messages}, "clock hour_end last_text last_number", rows
    )


def archive_file_audit() -> Example:
    # The malformed lines are synthetic.
    misfiled_line = make_json_line("2022-12-31T22:59:59.9Z", deviceId="shed")
    lines = [
        make_json_line(),
        misfiled_line,
        misfiled_line,
        "",
        "  ",
        "\t",
        "[]",
        make_json_line(hum_out="60"),
        make_json_line(None),
    ]
    archive_rows = make_archive_lines(
        {"2022/12/31/23/a.json": lines, "2022/12/31/23/b.tmp": ["x", "x"]}
    )
    columns = "line_count blank_lines good_lines bad_lines repeated_lines misfiled_lines devices last_enqueued"
    last_enqueued = datetime(2022, 12, 31, 23, 10, tzinfo=UTC)
    return Example(
        {"archive_lines": archive_rows},
        columns,
        [(9, 2, 3, 4, 1, 2, 2, last_enqueued), (2, 0, 0, 2, 0, 0, 0, None)],
    )


def dedupe_serving_table() -> Example:
    same_local_hour = {"rec_datetime": datetime(2023, 4, 3, 10)}
    row_versions = [
        (2, None, 0),
        (1, "1.0", 0),
        (3, None, 1),
        (4, None, 1),
        (5, "0.5", 2),
    ]
    hourly_records = [
        make_hour_ending_at(rain, hours, row_id=row_id, **same_local_hour)
        for row_id, rain, hours in row_versions
    ]
    expected = [(2, None, 2, True), (4, None, 2, False), (5, D("0.5"), 1, False)]
    return Example(
        {"hourly_history": hourly_records},
        "row_id rainfall_hour versions conflicting",
        expected,
    )


def merged_daily_view() -> Example:
    hourly_records = [
        make_hour_ending_at("9.0", 1),
        make_hour_ending_at("1.0", 1),
        make_hour_ending_at(None, 14),
    ]
    ignored_message = sent(0, temp_out=99.0)
    live_messages = [sent(60, rain_total=2.0, temp_out=30.0), sent(119, rain_total=2.6)]
    tables = {
        "hourly_history": hourly_records,
        "hub_messages": [
            ignored_message,
            *live_messages,
            *live_messages,
            sent(14 * 60, rain_total=None),
        ],
    }
    expected = [(TODAY, 2, 1, D("1.6"), 30.0), (TOMORROW, 0, 1, None, 20.0)]
    return Example(
        tables, "utc_day stored_hours live_hours rainfall temp_max", expected
    )


def district_rollup() -> Example:
    hourly_records = [
        make_hour_ending_at("1.0", 13),
        make_hour_ending_at("2.0", 14),
        make_hour_ending_at(None, 15),
        make_hour_ending_at("6.0", 0, device_id="unregistered"),
    ]
    hourly_records.append(make_hour_ending_at(None, 0, device_id="shed"))
    expected = [
        ("district_day", "Vale", TODAY, 1, 2, 1.5),
        ("district_day", "Vale", TOMORROW, 1, 1, None),
        ("district_day", "(unknown)", TODAY, 2, 2, 6.0),
        ("district", "Vale", None, 1, 3, 1.5),
        ("district", "(unknown)", None, 2, 2, 6.0),
        ("day", None, TODAY, 3, 4, 3.0),
        ("day", None, TOMORROW, 1, 1, None),
        ("fleet", None, None, 3, 5, 3.0),
    ]
    tables = {
        "hourly_history": hourly_records,
        "stations": [make_station("mast"), make_station("shed", district=None)],
    }
    return Example(
        tables,
        "rollup_level district utc_day devices device_hours mean_hourly_rain",
        expected,
    )


def make_rain_score_tables() -> dict[str, list[dict]]:
    """Build tables with four evaluable scores: 100 (wet), 90 (dry), 19.5 (dry) and 10 (wet).

    The other scores have a null probability, null observed rainfall or no matching hourly record.
    """
    scores = [
        *duplicate_row(score(100.0, 0)),
        score(10.0, 59.99),
        score(90.0, 60),
        score(19.5, 61),
        score(None, 62),
    ]
    scores += [score(50.0, 120), score(40.0, 0, "shed")]
    hourly_records = [
        make_hour_ending_at("5.0", 1),
        make_hour_ending_at("0.0", 2),
        make_hour_ending_at("0.1", 2),
        make_hour_ending_at("0.0", 3),
        make_hour_ending_at(None, 4),
    ]
    return {"rain_scores": scores, "hourly_history": hourly_records}


def rain_outlook_vs_observed() -> Example:
    expected = [
        ("mast", time_at(hours=1), 0, None, None, True, D("5.0")),
        ("mast", time_at(hours=2), 2, 55.0, 100.0, True, D("0.1")),
        ("mast", time_at(hours=3), 2, 54.75, 90.0, True, D("0.0")),
        ("mast", time_at(hours=4), 1, 50.0, 50.0, True, None),
        ("shed", time_at(hours=2), 1, 40.0, 40.0, False, None),
    ]
    columns = "device_id enq_utctime scores mean_probability max_probability observed rainfall_hour"
    return Example(make_rain_score_tables(), columns, expected)


def rain_score_reliability() -> Example:
    expected = [
        (90, 2, 1, 95.0, 50.0, 0.81 / 2),
        (10, 2, 1, 14.75, 50.0, (0.81 + 0.195**2) / 2),
    ]
    return Example(
        make_rain_score_tables(),
        "bin_from cases wet_cases mean_probability observed_percent brier",
        expected,
    )


def rain_score_thresholds() -> Example:
    expected = [
        (100.0, 1, 0, 1, 2, 1 / 2, True),
        (90.0, 1, 1, 1, 1, 1 / 3, False),
        (19.5, 1, 2, 1, 0, 1 / 4, False),
        (10.0, 2, 2, 0, 0, 2 / 4, False),
    ]
    return Example(
        make_rain_score_tables(),
        "threshold hits false_alarms misses correct_dry success_index best",
        expected,
    )


def dry_spells() -> Example:
    dry = ["0.0"] * 20 + [None]
    unknown = ["0.0"] * 19 + [None]
    wet = ["0.1"]
    rain_by_day = {
        4: dry,
        5: dry,
        6: unknown,
        7: dry,
        8: ["0.0"] * 24,
        9: wet,
        10: dry,
        12: wet,
    }
    hourly_records = [
        make_hour_ending_at(rain, 24 * (day - 4) + 15 + hour)
        for day, hourly_rain in rain_by_day.items()
        for hour, rain in enumerate(hourly_rain)
    ]
    spells = [(4, 5, 2, False, True), (7, 8, 2, True, False), (10, 10, 1, False, False)]
    expected = [
        (date(2023, 4, first_day), date(2023, 4, last_day), *rest)
        for first_day, last_day, *rest in spells
    ]
    return Example(
        {"hourly_history": hourly_records},
        "first_dry_day last_dry_day dry_days ended_by_rain longest",
        expected,
    )


def rolling_rain_totals() -> Example:
    march_end_offset = -58
    rain_by_hour = {
        -168: "1.0",
        march_end_offset: "2.0",
        -24: "4.0",
        -23: None,
        0: "8.0",
        800: None,
    }
    expected = [
        (time_at(hours=-168), 1, D(1), D(1), D(1)),
        (time_at(hours=march_end_offset), 1, D(2), D(3), D(3)),
        (time_at(hours=-24), 1, D(4), D(7), D(4)),
        (time_at(hours=-23), 1, D(4), D(7), D(4)),
        (time_at(), 1, D(8), D(14), D(12)),
        (time_at(hours=800), 0, None, None, None),
    ]
    tables = {
        "hourly_history": [
            make_hour_ending_at(rain, hours) for hours, rain in rain_by_hour.items()
        ]
    }
    return Example(
        tables, "enq_utctime hours_24h rain_24h rain_7d rain_month", expected
    )


def client_runs() -> Example:
    id_suffixes = ["8", "10", "5", "10", "4", "007", "x", "1_retry"]
    messages = [
        sent(0, f"message_{suffix}", rec_time=local(minutes=minute))
        for minute, suffix in enumerate(id_suffixes)
    ]
    messages += [
        messages[0],
        sent(0, "message_99", rec_time="1999-12-31T23:59:59.000000"),
    ]
    expected = [(1, 5, 10, 4, 1, 3), (2, 4, 7, 2, 0, 2)]
    return Example(
        {"hub_messages": messages},
        "run_no low_number high_number messages resent lost",
        expected,
    )


def missing_hour_ranges() -> Example:
    hourly_records = [make_hour_ending_at(None, hours) for hours in (0, 0, 1, 5, 7)] + [
        make_hour_ending_at(hours=hours, device_id="shed") for hours in (3, 6)
    ]
    gaps = [("mast", 2, 4, 3, 2), ("mast", 6, 6, 1, 0), ("shed", 4, 5, 2, 1)]
    expected = [
        (device_id, time_at(hours=first_hour), time_at(hours=last_hour), *counts)
        for device_id, first_hour, last_hour, *counts in gaps
    ]
    columns = "device_id first_missing last_missing missing_hours fleet_wide_hours"
    return Example({"hourly_history": hourly_records}, columns, expected)


def station_uptime_daily() -> Example:
    messages = [
        *duplicate_row(sent(0)),
        sent(59),
        sent(60),
        sent(14 * 60, device_id="stranger"),
        sent(0, device_id="shed"),
    ]
    stations = [
        make_station("mast", interval_s=43_200),
        make_station("shed", interval_s=0),
        make_station("mute"),
    ]
    expected = [("mast", TODAY, True, 3, 2, 1.5), ("shed", TODAY, True, 1, 1, 1 / 1800)]
    expected += [("mute", TODAY, True, 0, 0, 0.0)]
    expected += [
        (device_id, TOMORROW, True, 0, 0, 0.0) for device_id in ("mast", "shed", "mute")
    ]
    expected += [
        ("stranger", TODAY, False, 0, 0, 0.0),
        ("stranger", TOMORROW, False, 1, 1, 1 / 1800),
    ]
    columns = "device_id utc_day registered messages hours_heard completeness"
    return Example({"hub_messages": messages, "stations": stations}, columns, expected)


def lost_connection_episodes() -> Example:
    readings = [
        make_reading_at(9, 0, True),
        make_reading_at(2, 5, None),
        make_reading_at(3, 9000, status=None),
        make_reading_at(4, 9000),
    ]
    readings.append(make_reading_at(5, 9000, True))
    later = time_at(minutes=9000)
    columns = "first_reading_id began_at last_failed_at recovered_at lost_readings empty_readings"
    expected = [(9, time_at(), later, later, 1, 2), (5, later, later, None, 1, 0)]
    return Example({"station_readings": readings}, columns, expected)


def clock_offset_audit() -> Example:
    offsets_by_device = {
        "mast": [-151, -150, 450, 460, 1050, 1051],
        "shed": [-0.3],
        "west": [-450],
    }
    messages = [
        sent(device_id=device_id, rec_time=local(seconds=offset))
        for device_id in offsets_by_device
        for offset in offsets_by_device[device_id]
    ]
    messages += [messages[0], sent(rec_time="")]
    expected = [
        ("mast", 6, 450, 15, -450, 2),
        ("shed", 1, -1, 0, -1, 0),
        ("west", 1, -450, 0, -450, 0),
    ]
    columns = (
        "device_id messages median_lead_s utc_offset_min clock_error_s stray_messages"
    )
    return Example({"hub_messages": messages}, columns, expected)


def make_stop_start_tables() -> dict[str, list[dict]]:
    """Build tables for a device that is stopped from minute 10 to minute 20.

    Two commands tie at minute 10; the one with the higher command ID takes precedence.
    """
    command_specs = [
        (1, "Stop", 0),
        (3, "stop", 10),
        (2, "start", 10),
        (4, "stop", 12),
        (5, None, 14),
        (6, "start", 20),
    ]
    readings = [
        make_reading_at(8, 0, temp_out=40.04),
        make_reading_at(7, 0, temp_out=40.0),
        make_reading_at(1, 5, True, temp_out=50.0),
    ]
    readings += [
        make_reading_at(2, 6, None),
        make_reading_at(3, 10, temp_out=50.0),
        make_reading_at(4, 15, True),
        make_reading_at(5, 20, temp_out=None),
    ]
    commands = [
        command(name, time_at(minutes=minutes), command_id=command_id)
        for command_id, name, minutes in command_specs
    ]
    return {"station_readings": readings, "device_commands": commands}


def command_replies() -> Example:
    default_reply = "This is the response from the device"
    stop_reply = "Successfully stopped"
    start_reply = "Successfully started"
    expected = [
        (1, default_reply, "ignored"),
        (2, start_reply, "repeated"),
        (3, stop_reply, "stopped"),
        (4, stop_reply, "repeated"),
    ]
    expected += [(5, default_reply, "ignored"), (6, start_reply, "started")]
    return Example(make_stop_start_tables(), "command_id reply effect", expected)


def reading_outcomes() -> Example:
    return Example(
        make_stop_start_tables(),
        "readings stopped lost_connection no_data sent alerts",
        [(7, 2, 1, 1, 3, 1)],
    )


def publish_readings_stream() -> Example:
    expected = [
        (7, "message_0", "false"),
        (8, "message_1", "true"),
        (5, "message_2", "false"),
    ]
    return Example(
        make_stop_start_tables(), "reading_id message_id temperature_alert", expected
    )


def site_calibrated_pressure() -> Example:
    readings = [
        make_reading_at(1),
        make_reading_at(2, device_id="shed", abs_pressure=0.25),
    ]
    readings += [
        make_reading_at(3, device_id="Mast", abs_pressure=None),
        make_reading_at(4, lost=None),
    ]
    stations = [
        make_station("mast", pressure_offset=0.0),
        make_station("shed"),
        make_station("mute", pressure_offset=1.0),
    ]
    expected = [
        (1, 0.0, "site", 1000.0),
        (2, 9.6, "default", 9.85),
        (3, 9.6, "default", None),
    ]
    tables = {"station_readings": readings, "stations": stations}
    return Example(
        tables, "reading_id pressure_offset offset_source abs_pres", expected
    )


def hourly_wind_vector() -> Example:
    south, west, north, east = 0, 4, 8, 12
    messages = [
        *duplicate_row(sent(0, wind_dir=east, wind_avg=6.0)),
        sent(1, wind_dir=north, wind_avg=8.0),
    ]
    messages += [
        sent(2, wind_dir=16),
        sent(3, wind_dir=west, wind_avg=0.0),
        sent(4, wind_dir=None),
    ]
    messages += [sent(60, wind_dir=north), sent(61, wind_dir=south)]
    expected = [
        (time_at(hours=1), 2, north, 3.0, 4.0, 5 / 7),
        (time_at(hours=2), 2, south, 0.0, 0.0, 0.0),
    ]
    columns = "enq_utctime messages prevailing_dir from_east from_north steadiness"
    return Example({"hub_messages": messages}, columns, expected)


def station_records() -> Example:
    null_metrics = dict.fromkeys(
        ["wind_gust_max", "air_pressure_min", "air_pressure_max"]
    )
    max_temps = [None, 20.0, 25.0, 25.0, 99.0, 30.0, 99.0]
    hourly_records = [make_hour_ending_at(None, 2, temp_max=500.0)] + [
        make_hour_ending_at(None, hour, temp_max=temp, **null_metrics)
        for hour, temp in enumerate(max_temps)
    ]
    expected = [
        ("hottest", 99.0, time_at(hours=4), 25.0, 2),
        ("coldest", 19.0, time_at(), None, 0),
    ]
    return Example(
        {"hourly_history": hourly_records},
        "record_name record_value set_at previous_value times_broken",
        expected,
    )


def indoor_outdoor_daily() -> Example:
    # At 100% relative humidity, the dew point equals the air temperature.
    saturated = {"hum_in": 100, "hum_out": 100}
    messages = [
        *duplicate_row(sent(temp_in=65.0, temp_out=-40.0, **saturated)),
        sent(temp_in=40.0, temp_out=40.0, **saturated),
    ]
    messages += [sent(temp_in=65.1), sent(hum_out=0), sent(hum_in=None)]
    messages.append(sent(14 * 60, temp_in=0.0, temp_out=0.0, hum_in=1, hum_out=100))
    low_humidity_dew_point = 243.12 * math.log(0.01) / (17.62 - math.log(0.01))
    expected = [
        (TODAY, 2, 52.5, 52.5, 0.0, 1),
        (TOMORROW, 1, 0.0, low_humidity_dew_point, 0.0, 0),
    ]
    return Example(
        {"hub_messages": messages},
        "utc_day messages temp_gap dew_in dew_out drier_outside",
        expected,
    )


def make_hot_path_tables() -> dict[str, list[dict]]:
    messages = [
        sent(
            60,
            "message_3",
            "true",
            hub_seq=2,
            temp_out=None,
            rain_total=0.5,
            wind_avg=0.2,
            rec_time=local(hours=3),
        ),
        *duplicate_row(
            sent(
                60,
                "message_2",
                "true",
                hub_seq=1,
                temp_out=41.0,
                rain_total=None,
                wind_avg=0.1,
                rec_time="",
            )
        ),
        sent(0, "message_1", "TRUE", hub_seq=9, rain_total=7.0, rec_time=None),
        sent(-0.01, hub_seq=8, rain_total=50.0),
        sent(74.99, hub_seq=5, device_id="shed", rain_total=None, temp_out=-1.0),
        sent(75, hub_seq=6, device_id="stranger", envelope=None),
    ]
    return {
        "hub_messages": messages,
        "stations": [make_station("mast"), make_station("shed")],
    }


def latest_conditions_stream() -> Example:
    expected = [("mast", 2, None), ("shed", 5, -1.0), ("stranger", 6, 20.0)]
    return Example(make_hot_path_tables(), "device_id hub_seq temp_out", expected)


def live_tiles_stream() -> Example:
    expected = [
        ("mast", None, D("6.5")),
        ("shed", -1.0, None),
        ("stranger", 20.0, D(0)),
    ]
    return Example(
        make_hot_path_tables(), "device_id temp_out rain_last_hour", expected
    )


def hourly_facts_stream() -> Example:
    local_1pm = datetime(2023, 4, 3, 13)
    local_2pm = datetime(2023, 4, 3, 14)
    expected = [
        ("mast", time_at(), local_1pm, D(5), 1),
        ("mast", time_at(hours=1), None, D(5), 1),
    ]
    expected += [("mast", time_at(hours=2), local_2pm, D("0.2"), 2)]
    expected += [
        (device_id, time_at(hours=2), local_1pm, D(5), 1)
        for device_id in ("shed", "stranger")
    ]
    return Example(
        make_hot_path_tables(),
        "device_id enq_utctime rec_datetime wind_avg messages",
        expected,
    )


def district_conditions_stream() -> Example:
    expected = [
        ("Vale", time_at(minutes=-15), 1, 1, 0, 20.0, 20.0),
        ("Vale", time_at(), 1, 1, 0, 20.0, 20.0),
    ]
    expected += [
        ("Vale", time_at(hours=1), 3, 2, 1, -1.0, 41.0),
        ("(unknown)", time_at(minutes=75), 1, 1, 0, 20.0, 20.0),
    ]
    return Example(
        make_hot_path_tables(),
        "district window_start messages devices alerting_devices temp_min temp_max",
        expected,
    )


def dedupe_message_stream() -> Example:
    resent = [sent(0, hub_seq=2), sent(0, hub_seq=3), sent(9000, hub_seq=1)]
    unset_clock = [
        sent(1, hub_seq=4, rec_time="1970"),
        sent(9001, hub_seq=5, rec_time="1970"),
    ]
    missing_id = [*duplicate_row(sent(2, None, hub_seq=6)), sent(2, None, hub_seq=7)]
    near_duplicates = [
        sent(9002, hub_seq=8, device_id="mast "),
        sent(9003, hub_seq=9, rec_time=local()),
    ]
    tables = {"hub_messages": resent + unset_clock + missing_id + near_duplicates}
    return Example(tables, "hub_seq", [(2,), (4,), (6,), (7,), (8,), (9,)])


def rain_today_stream() -> Example:
    samples = [(3, 10.0), (3, 10.3), (3, None), (3, 0.0), (3, 0.6), (4, 0.9), (3, 1.0)]
    readings = [
        make_reading_at(i, i // 2, rec_time=datetime(2023, 4, day), rain=rain)
        for i, (day, rain) in enumerate(samples)
    ]
    totals = [(0, "0", "0"), (1, "0.3", "0.3"), (3, "0", "0.3"), (4, "0.6", "0.9")]
    totals += [(5, "0.3", "0.3"), (6, "0.1", "0.1")]
    expected = [
        (reading_id, D(increment), D(daily_total))
        for reading_id, increment, daily_total in totals
    ]
    tables = {"station_readings": [*readings, make_reading_at(9, 1, True, rain=99.0)]}
    return Example(tables, "reading_id rain_step rain_today", expected)


def late_reading_stream() -> Example:
    readings = [
        make_reading_at(1, 70),
        make_reading_at(2, 60),
        make_reading_at(3, 59.99, True),
        make_reading_at(4, 200),
        make_reading_at(5, 61),
    ]
    readings.append(make_reading_at(6, 0, device_id="shed"))
    expected = [
        ("mast", time_at(hours=1), 1, 0, 600),
        ("mast", time_at(hours=2), 1, 2, 139 * 60),
    ]
    columns = "device_id hour_end late_readings timely_readings max_lateness_s"
    return Example({"station_readings": readings}, columns, expected)


QUERIES = discover_queries()
EXAMPLES = {
    name: build_example()
    for name, build_example in dict(globals()).items()
    if name in QUERIES
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **example.tables)
        for name, example in EXAMPLES.items()
    }
    return run_cases_concurrently(
        request,
        spark,
        "name",
        lambda session, name: QUERIES[name].run(session, input_dirs[name]),
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    actual = answers[name].result().select(EXAMPLES[name].columns.split())
    assert_same_rows(
        [tuple(row.values()) for row in actual.to_pylist()], EXAMPLES[name].expected
    )
