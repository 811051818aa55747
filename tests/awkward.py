"""Small synthetic tables of edge cases: nulls, duplicates, ties and boundary values."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import (
    command,
    make_archive_lines,
    make_hourly_record,
    make_json_line,
    make_message,
    make_reading,
    make_station,
)

DEVICES = ["mast", "Mast", "mast ", 'shed, "upper"', "düne-～", "düne-\U0001f327", ""]
# Daylight saving time ends in Melbourne at 16:00 UTC on this day, and started in Berlin a week earlier.
EVENING = datetime(2023, 4, 1, 14, tzinfo=UTC)
NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)

EDGE_CASE_LOCAL_TIMES = [
    None,
    "",
    "2023-04-02T02:",
    "2023-02-30T10:00:00.000000",
    "2023-04-02T24:00:00.000000",
    "2023-04-02T10:00:60.000000",
    "2023-04-02 10:00:00.000000",
    "2023-04-02T10:00:00.000",
    "2023-04-02T10:00:00.000000\n",
    "1969-12-31T23:59:59.700000",
    "2023-03-26T02:30:00.000000",
    "2023-10-01T02:30:00.000000",
]
EDGE_CASE_IDS = [
    None,
    "message_",
    "msg7",
    "message_7_retry",
    "message_007",
    "message_" + "9" * 19,
    "message_٣",
]

# Synthetic archive lines, deliberately corrupted for the tests.
INVALID_LINES = [
    "",
    "   ",
    "null",
    "17",
    "[]",
    "upload interrupted",
    "{}",
    make_json_line()[:90],
    make_json_line() + " trailing",
    make_json_line() + "," + make_json_line(),
    f"[{make_json_line()}]",
    make_json_line(deviceId=17),
    make_json_line(deviceId=None),
    make_json_line(hum_out=60.0),
    make_json_line(temp_out="20.0"),
    make_json_line(wind_pos=True),
    make_json_line(rec_time=[1]),
    make_json_line(IoTHub="message_1"),
    make_json_line(IoTHub={"MessageID": 1}),
    make_json_line(enqueued="2022-12-31T23:10:00"),
    make_json_line(enqueued="2022-02-30T23:10:00Z"),
    make_json_line(enqueued=None),
    make_json_line().replace("deviceId", "deviceID"),
    make_json_line(deviceId="17", temp_out=20, IoTHub=None, extra={"nested": [1.5]}),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(seed)
    tables = {
        "hub_messages": _generate_messages(rng),
        "station_readings": _generate_readings(rng),
        "device_commands": _generate_commands(rng),
        "archive_lines": _generate_archive_lines(rng),
        "hourly_history": _generate_history(rng),
        "rain_scores": _generate_scores(rng),
        "stations": _build_stations(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


class _EdgeCaseRandom(Random):
    def device(self) -> str:
        return DEVICES[0] if self.random() < 0.4 else self.choice(DEVICES)

    def instant(self, start: datetime, hours: int) -> datetime:
        """Return a timestamp on or one microsecond off a ten-minute boundary, to exercise boundary conditions."""
        return start + timedelta(
            minutes=10 * self.randrange(6 * hours),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def or_null(self, value: object, null_probability: float = 0.1) -> object:
        return None if self.random() < null_probability else value

    def one_of(self, *choices: object) -> object:
        return self.or_null(self.choice(choices))

    def measures(self, enqueued: datetime) -> dict:
        local_time = enqueued + timedelta(
            hours=self.choice([10, 11]), seconds=self.choice([0, -0.3, 450, 601])
        )
        return {
            "rec_time": (
                self.choice(EDGE_CASE_LOCAL_TIMES)
                if self.random() < 0.2
                else f"{local_time:%Y-%m-%dT%H:%M:%S.%f}"
            ),
            "hum_out": self.one_of(0, 1, 40, 77, 100, 101),
            "temp_out": self.one_of(-40.1, -40.0, -0.0, 0.0, 22.0, 40.1, 65.0),
            "hum_in": self.one_of(40, 55),
            "temp_in": self.one_of(22.0, 18.3),
            "abs_pres": self.one_of(849.9, 1023.1, 1024.0, 1024.1, 1100.0),
            "wind_gust": self.one_of(0.0, 12.0, 250.0),
            "wind_avg": self.one_of(-0.3, -0.0, 0.1, 0.2, 2.0, 11.9, 62.0),
            "wind_dir": self.one_of(-1, 0, 4, 8, 15, 16),
            "wind_pos": self.one_of("S", "None", ""),
            "rain_total": self.one_of(-0.3, 0.0, 0.3, 100.2, 100.5, 99999.9),
        }

    def message_id(self) -> str | None:
        return (
            self.choice(EDGE_CASE_IDS)
            if self.random() < 0.2
            else f"message_{self.choice([0, 4, 8, 9, 99, 100])}"
        )


def _generate_messages(rng: _EdgeCaseRandom) -> list[dict]:
    rows = []
    for _ in range(300):
        enqueued = rng.instant(EVENING, 12)
        alert = rng.one_of("true", "true", "true", "false", "True")
        row = make_message(
            rng.message_id(), alert, device_id=rng.device(), enqueued_utc=enqueued
        )
        rows.append(
            row
            | rng.measures(enqueued)
            | {"envelope": rng.or_null(row["envelope"], 0.05)}
        )
    resent = [
        row
        | {
            "hub_seq": make_message()["hub_seq"],
            "enqueued_utc": rng.instant(EVENING, 48),
        }
        for row in rng.sample(rows, 40)
    ]
    return rows + resent + rng.choices(rows, k=40)


def _generate_readings(rng: _EdgeCaseRandom) -> list[dict]:
    timestamps = [rng.instant(EVENING, 14) for _ in range(300)]
    timestamps.sort(key=lambda idx: idx.timestamp() + rng.gauss(0, 900))
    rows = [
        make_reading(
            device_id=rng.device(),
            idx=idx,
            rec_time=idx.replace(tzinfo=None)
            + timedelta(hours=rng.choice([5, 5, 5, 6])),
            status=rng.choice(
                [*[{"lost_connection": False}] * 7, {"lost_connection": True}, {}, None]
            ),
            temp_out=rng.one_of(0.25, 0.35, -0.04, 20.1, 28.1, 28.11, 40.0, 40.04),
            abs_pressure=rng.one_of(1000.05, 1000.15, 990.65),
            wind_ave=rng.one_of(0.0, 0.3, 1.4),
            wind_dir=rng.one_of(-1, 0, 15, 16),
            rain=rng.one_of(0.0, 0.3, 100.2, 100.5),
        )
        for idx in timestamps
    ]
    stuck_readings = [
        make_reading(
            device_id=device,
            idx=EVENING
            + timedelta(seconds=400 * step, microseconds=-step * drift_micros),
        )
        for device, drift_micros in (("frozen", 0), ("nearly frozen", 1))
        for step in range(10)
    ]
    return [
        *rows,
        *stuck_readings,
        make_reading(
            device_id="in a gap", rec_time=datetime(2023, 10, 1, 2, 30), idx=EVENING
        ),
    ]


def _generate_commands(rng: _EdgeCaseRandom) -> list[dict]:
    method_names = ["start", "start", "start", "stop", "stop", "Stop", "stop ", None]
    rows = [
        command(
            rng.choice(method_names), rng.instant(EVENING, 15), device_id=rng.device()
        )
        for _ in range(70)
    ]
    return rows + [
        command("start", row["ts"], device_id=row["device_id"]) for row in rows[:10]
    ]


def _generate_archive_lines(rng: _EdgeCaseRandom) -> list[dict]:
    def generate_line() -> str:
        enqueued = rng.instant(NEW_YEAR - timedelta(hours=2), 3)
        enqueued_iso = f"{enqueued:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".") + "Z"
        return make_json_line(
            enqueued_iso,
            rng.message_id(),
            deviceId=rng.device(),
            **rng.measures(enqueued),
        )

    names = ["a.json", "a.json.tmp", "_b.json", ".c d+%41:ü[1].json", "e.gz"]
    folders = ["2022/12/31/23", "2023/01/01/00"]
    files = {
        f"{folder}/{name}": [generate_line() for _ in range(12)]
        for folder in folders
        for name in names
    }
    for lines in files.values():
        lines += rng.sample(lines, 2) + rng.sample(INVALID_LINES, 3)
    return make_archive_lines(
        files
        | {"2022/12/31/23/broken.json": INVALID_LINES, "2022/12/31/22/blank.json": [""]}
    )


def _generate_history(rng: _EdgeCaseRandom) -> list[dict]:
    def generate_record(device: str, hour_end: datetime) -> dict:
        local_time = hour_end.replace(tzinfo=None) + timedelta(hours=5)
        is_rainy_day = hour_end.day % 4 == 0
        return make_hourly_record(
            rng.or_null(
                (
                    rng.choice(["0.0", "0.0", "0.0", "0.3", "1.2"])
                    if is_rainy_day
                    else "0.0"
                ),
                0.03,
            ),
            device_id=device,
            enq_utctime=hour_end,
            rec_datetime=rng.choice(
                [
                    *[local_time] * 60,
                    None,
                    datetime(1970, 1, 1),
                    local_time - timedelta(days=1),
                ]
            ),
            temp_min=rng.one_of(-3.3, -0.1, 0.0),
            temp_max=rng.one_of(-0.0, 0.2, 5.2, 10.3),
            wind_gust_max=rng.one_of(0.0, 31.7),
            wind_avg=rng.one_of(Decimal("0.1"), Decimal("0.2"), Decimal("-0.4")),
            air_pressure_min=rng.or_null(rng.randrange(9900, 10100) / 10),
        )

    hour_ends = [
        NEW_YEAR + timedelta(hours=step)
        for step in range(-24 * 9, 24 * 3)
        if step % 50 > 1
    ]
    hour_ends += [EVENING + timedelta(hours=step) for step in range(4)]
    rows = [
        generate_record(device, hour_end)
        for hour_end in hour_ends
        for device in DEVICES[:6]
        if rng.random() < 0.93
    ]
    reloads = [
        generate_record(row["device_id"], row["enq_utctime"])
        for row in rng.sample(rows, 60)
    ]
    return (
        rows
        + reloads
        + [
            row | {"row_id": make_hourly_record()["row_id"]}
            for row in rng.sample(rows, 30)
        ]
    )


def _generate_scores(rng: _EdgeCaseRandom) -> list[dict]:
    rows = [
        {
            "device_id": rng.device(),
            "enqueued_utc": rng.instant(NEW_YEAR - timedelta(days=4, hours=6), 30),
            "temp_out": rng.one_of(20.0, 21.0),
            "rain_probability": rng.one_of(0.0, 9.9, 10.0, 30.0, 55.5, 90.0, 100.0),
        }
        for _ in range(200)
    ]
    return rows + rng.sample(rows, 20)


def _build_stations() -> list[dict]:
    return [
        make_station(
            DEVICES[0],
            -16.8,
            179.99,
            time_zone="Australia/Melbourne",
            pressure_offset=0.0,
            interval_s=0,
        ),
        make_station(
            DEVICES[1],
            -16.8,
            -179.99,
            time_zone="Europe/Berlin",
            district="vale",
            interval_s=600,
        ),
        make_station(
            DEVICES[2],
            -16.8,
            179.99,
            time_zone="+02:00",
            district=None,
            pressure_offset=-1.5,
        ),
        make_station(DEVICES[4], -16.8, 180.0, time_zone="australia/melbourne"),
        make_station(DEVICES[5], 89.9, 10.0, time_zone="Australia/Lord_Howe"),
        make_station("never heard", None, 8.0),
    ]
