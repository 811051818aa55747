"""Tests for restoring, reading and validating archive files."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from gustline.operators.archive_audit import profile_fields
from gustline.operators.lines import (
    MESSAGE_COLUMNS,
    validate_lines,
    extract_valid_messages,
)
from gustline.sources import archive
from gustline.sources.restore import restore_files, to_storage_path
from tests.rows import (
    time_at,
    make_archive_lines,
    create_input_df,
    make_json_line,
    make_message,
    create_messages_df,
    values,
)

# Synthetic lines, most deliberately corrupted, mapped to their expected validation outcome.
EXPECTED_OUTCOMES = {
    make_json_line(): "good",
    " " + make_json_line() + "\t": "good",
    make_json_line(deviceId="17", wind_pos="true", rec_time="{}"): "good",
    make_json_line(temp_out=20, IoTHub=None, extra=[{"a": 1}]): "good",
    make_json_line()[:-1] + ', "deviceId": "again"}': "good",
    "  ": "blank",
    "\t": "malformed",
    make_json_line() + "]": "malformed",
    make_json_line() + '],"seal":1}': "malformed",
    make_json_line() + make_json_line(): "malformed",
    make_json_line().replace('"', "'"): "malformed",
    make_json_line(temp_out=float("nan")): "malformed",
    make_json_line(hum_out="x")[:-1]: "malformed",
    make_json_line().replace("60", "[1 2]"): "malformed",
    make_json_line(temp_out="NaN"): "wrong_type",
    make_json_line(temp_out=""): "wrong_type",
    make_json_line(deviceId=1.5e30): "wrong_type",
    make_json_line(deviceId={"a": 1}): "wrong_type",
    make_json_line(deviceId=None, hum_out=1.0): "wrong_type",
    make_json_line(IoTHub=[]): "wrong_type",
    make_json_line(enqueued=20221231): "wrong_type",
    make_json_line(deviceId=None, enqueued=None): "no_device",
    make_json_line(enqueued="pending"): "no_time",
}


def test_validation_assigns_first_matching_outcome(spark):
    lines_df = create_input_df(
        spark,
        "archive_lines",
        make_archive_lines({"2022/12/31/23/a.json": list(EXPECTED_OUTCOMES)}),
    )
    assert (
        dict(values(validate_lines(lines_df), "line_text", "outcome"))
        == EXPECTED_OUTCOMES
    )


def test_profile_infers_numeric_types_from_literals_and_counts_duplicate_keys_once(
    spark,
):
    large_integer = "9" * 25
    lines = [
        '{"a": 1, "a": "x", "A": 20.0}',
        '{"a": 1e2, "A": -0}',
        f'{{"a": {large_integer}, "A": {large_integer}.0}}',
        "[1]",
    ]
    profile_df = profile_fields(
        create_input_df(
            spark, "archive_lines", make_archive_lines({"2022/12/31/23/a.json": lines})
        )
    )
    assert values(profile_df, "field_name", "json_type", "line_count") == [
        ("A", "integer", 1),
        ("A", "number", 2),
        ("a", "integer", 1),
        ("a", "number", 1),
        ("a", "string", 1),
    ]


def test_profile_handles_json_like_strings_and_nested_duplicate_keys(spark):
    lines = [
        r'{"say \"x\"": "17", "b": "{}", "c": {"k": 1, "k": 2}, "": "", "d": "\\", "e": 1e999}'
    ]
    profile_df = profile_fields(
        create_input_df(
            spark, "archive_lines", make_archive_lines({"2022/12/31/23/a.json": lines})
        )
    )
    string_fields = dict.fromkeys(['say "x"', "b", "", "d"], "string")
    assert dict(values(profile_df, "field_name", "json_type")) == string_fields | {
        "c": "object",
        "e": "number",
    }


@pytest.mark.parametrize(
    ("run_time", "folder"),
    [
        (datetime(2023, 1, 1, 0, 5, tzinfo=UTC), "2022/12/31/23"),
        (datetime(2024, 3, 1, 0, 0), "2024/02/29/23"),
        (
            datetime(
                2023, 6, 1, 5, 50, tzinfo=timezone(timedelta(hours=5, minutes=45))
            ),
            "2023/05/31/23",
        ),
    ],
)
def test_previous_hour_folder_handles_day_month_and_year_boundaries(run_time, folder):
    assert archive.previous_hour_folder(run_time) == folder


def test_restore_preserves_line_order_across_batches_and_chunks(spark, tmp_path):
    lines_by_path = {
        "2022/12/31/23/long.json": [f"zeile ü {n}" for n in range(210_000)],
        "2023/01/01/00/b.tmp": ["", "x"],
    }
    root = tmp_path / "an archive"
    assert (
        restore_files(
            create_input_df(
                spark, "archive_lines", make_archive_lines(lines_by_path)[::-1]
            ),
            str(root),
        )
        == 2
    )
    actual = {
        str(path.relative_to(root)): path.read_text().splitlines()
        for path in root.rglob("*")
        if path.is_file()
    }
    assert actual == lines_by_path


@pytest.mark.parametrize(
    "file_path",
    ["../../a.json", "2022/12/31/23/../a.json", "/etc/a.json", "2022/12/31/23/"],
)
def test_rejects_paths_outside_hour_partition(file_path):
    with pytest.raises(ValueError, match="path"):
        to_storage_path(file_path)


def test_archive_round_trips_and_supports_hourly_reads(spark, awkward, tmp_path):
    messages_df = create_messages_df(
        spark,
        [
            *awkward["hub_messages"],
            make_message(device_id="on the hour", enqueued_utc=time_at()),
        ],
    )
    archive.write_archive(messages_df, str(tmp_path))
    expected = values(messages_df, *MESSAGE_COLUMNS)
    assert (
        values(archive.read_messages(spark, str(tmp_path)), *MESSAGE_COLUMNS)
        == expected
    )
    assert (
        values(
            extract_valid_messages(archive.read_lines(spark, str(tmp_path))),
            *MESSAGE_COLUMNS,
        )
        == expected
    )
    previous_hour_df = archive.read_previous_hour(
        spark, str(tmp_path), time_at(minutes=65)
    )
    assert all("/day=03/hour=10/" in path for path in previous_hour_df.inputFiles())
    actual_df = extract_valid_messages(previous_hour_df).select(
        archive.extract_partition_path(), "device_id"
    )
    assert values(actual_df) == [("2023/04/03/10", "on the hour")]


def test_hourly_read_of_streamed_archive_includes_each_committed_file_once(
    spark, tmp_path
):
    session = spark.newSession()
    root = tmp_path / "an archive, streamed"
    input_dir = str(tmp_path / "inbox")
    session.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "2")
    for batch_id in range(3):
        batch_df = create_messages_df(
            session,
            [
                make_message(device_id=f"{batch_id}", enqueued_utc=time_at(hours=n))
                for n in (0, 1)
            ],
        )
        batch_df.write.mode("append").parquet(input_dir)
        sink = archive.build_archive_sink(
            session.readStream.schema(batch_df.schema).parquet(input_dir), str(root)
        )
        sink.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    (
        root / "year=2023/month=04/day=03/hour=10/part-of-a-failed-attempt.json"
    ).write_text(make_json_line())

    assert (root / "_spark_metadata/1.compact").exists()
    actual_df = extract_valid_messages(
        archive.read_previous_hour(session, str(root), time_at(hours=1))
    )
    assert values(actual_df, "device_id", "enqueued_utc") == [
        ("0", time_at()),
        ("1", time_at()),
        ("2", time_at()),
    ]
