"""Tests comparing column expressions with Python arithmetic and datetime results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gustline.functions import clock, geometry, message_ids, numbers, weather


def evaluate(spark, column_fn, inputs: list, data_type: str) -> list:
    df = spark.createDataFrame(pa.table({"given": inputs}), f"given {data_type}")
    return df.select(column_fn("given")).toArrow().column(0).to_pylist()


def test_rounding_uses_exact_binary_value(spark):
    rng = Random(0)
    near_ties = [step / 100 for step in range(-5005, 5006, 10)]
    converted_pressures = [
        rng.randrange(90_000, 110_000) / 100 + 9.6 for _ in range(5000)
    ]
    inputs = [
        *near_ties,
        *converted_pressures,
        *(step / 8 * 3.6 for step in range(999)),
        99_999.95,
        1e-320,
    ]
    assert evaluate(spark, numbers.round_like_printf, inputs, "double") == [
        float(f"{x:.1f}") for x in inputs
    ]


@pytest.mark.parametrize(
    ("measures", "mean"),
    [
        ([0.1, 0.2], "0.2"),
        ([-0.1, -0.2], "-0.2"),
        ([8.2, 8.3, None], "8.3"),
        ([0.1, 0.1, 0.2], "0.1"),
        ([None], None),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, measures, mean):
    df = spark.createDataFrame([(value,) for value in measures], "measure double")
    mean_expr = numbers.exact_mean(
        F.sum(numbers.to_hundredths("measure")), F.count("measure")
    )
    assert df.agg(mean_expr).first()[0] == (mean and Decimal(mean))


def test_hour_window_includes_start_boundary(spark):
    timestamps = [
        datetime(2022, 12, 31, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    expected_hour_ends = [
        datetime(2023, 1, 1, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    assert (
        evaluate(spark, clock.hour_ending, timestamps, "timestamp")
        == expected_hour_ends
    )
    assert evaluate(spark, clock.utc_day, timestamps, "timestamp") == [
        date(2022, 12, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, clock.utc_seconds_text, timestamps, "timestamp") == [
        "2022-12-31 23:00:00",
        "1969-12-31 23:59:59",
    ]


def test_local_time_in_session_dst_gap_is_preserved(spark):
    inputs = ["2023-10-01T02:30:00.120000"]
    assert (
        evaluate(
            spark,
            lambda col: clock.format_iso_timestamp(clock.parse_local_time(col)),
            inputs,
            "string",
        )
        == inputs
    )
    hour_ends = evaluate(
        spark,
        lambda col: clock.local_hour_ending(clock.parse_local_time(col)),
        inputs,
        "string",
    )
    assert hour_ends == [datetime(2023, 10, 1, 3)]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_inputs = [
        None,
        "",
        "2023-02-29T00:00:00.000000",
        "2023-01-01T00:00:00",
        " 2023-01-01T00:00:00.000000",
    ]
    assert evaluate(spark, clock.parse_local_time, invalid_inputs, "string") == [
        None
    ] * len(invalid_inputs)
    utc_inputs = [
        "2023-01-01T00:00:00Z",
        "2023-01-01T00:00:00.9999999Z",
        "2023-01-01T00:00:00+00:00",
    ]
    expected = [
        datetime(2023, 1, 1, tzinfo=UTC),
        datetime(2023, 1, 1, 0, 0, 0, 999999, tzinfo=UTC),
        None,
    ]
    assert evaluate(spark, clock.parse_utc_time, utc_inputs, "string") == expected


def test_compass_points_start_at_south(spark):
    directions = evaluate(
        spark, weather.compass_point, [0, 4, 8, 15, -1, 16, 2**40, None], "bigint"
    )
    assert directions == ["S", "W", "N", "SSE", "None", "None", "None", None]


def test_message_id_parsing_handles_edge_cases(spark):
    ids = [
        "message_007",
        "message_",
        "msg7",
        "message_7_retry",
        "message_" + "1" * 19,
        None,
    ]
    assert evaluate(spark, message_ids.message_sequence, ids, "string") == [
        "007",
        "",
        None,
        "7",
        "1" * 19,
        None,
    ]
    assert evaluate(spark, message_ids.message_number, ids, "string") == [
        7,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, message_ids.is_well_formed, ids, "string") == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("here", "there", "metres"),
    [
        ((0, 179.5), (0, -179.5), 111_195),
        ((90, 0), (90, 77), 0),
        ((0, 0), (0, 180), 20_015_087),
    ],
)
def test_distance_across_date_line_and_pole(spark, here, there, metres):
    points = [
        geometry.to_cartesian(F.lit(latitude), F.lit(longitude))
        for latitude, longitude in (here, there)
    ]
    assert spark.range(1).select(geometry.distance_m(*points)).first()[0] == metres
