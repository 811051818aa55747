"""Tests for the serving table shared by all loaders and downstream consumers."""

import time
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException

from gustline.jobs import maintenance
from gustline.jobs.daily_view import DailyView
from gustline.jobs.history import HourlyHistory, read_views
from gustline.jobs.loading import ArchiveLoader, LoadReport
from gustline.models.rain import RainModel
from gustline.plans import streams
from gustline.plans.reports import HOURLY_FACTS_SQL
from gustline.plans.sql_parts import hour_end_sql
from gustline.schemas import HOUR_KEY
from gustline.sources.archive import read_lines, read_previous_hour, write_archive
from gustline.sources.csv_export import read_monthly_csv
from gustline.sources.serving import open_serving_table
from gustline.streaming.routing import MessageRouter, RainScorer
from gustline.streaming.serving import HubToServing
from tests.comparing import assert_same_table, run_sql
from tests.faults import Crash, crash, read_data_files, simulate_crash_before_commit
from tests.inbox import MESSAGES, StreamingInput
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_json_line,
    make_message,
    create_messages_df,
    values,
)

MIDNIGHT = datetime(2023, 1, 1, tzinfo=UTC)
ONE_O_CLOCK = datetime(2023, 1, 1, 1, tzinfo=UTC)
RESULT_COLUMNS = (*HOUR_KEY, "rainfall_hour")

# The first hour has a late-arriving record in the next day's directory.
ARCHIVED_ROWS = [
    ("mast", MIDNIGHT, Decimal(1)),
    ("mast", ONE_O_CLOCK, Decimal(0)),
    ("shed", MIDNIGHT, Decimal(0)),
]


@pytest.fixture
def model_path(spark, tmp_path) -> str:
    RainModel(2, 1, -6.0, 0.0, 0.1, 0.0, 0.0).save(spark, str(tmp_path / "model"))
    return str(tmp_path / "model")


def test_hourly_load_is_idempotent_and_merges_late_records(spark, root, target):
    loader = ArchiveLoader(spark, target)
    for _ in range(2):
        assert loader.load_previous_hour(root, MIDNIGHT) == LoadReport(3, 2, 2)
    assert values(loader.history.versions(), *RESULT_COLUMNS) == [
        ("mast", MIDNIGHT, Decimal("0.6")),
        ARCHIVED_ROWS[2],
    ]
    loader.load_previous_hour(root, ONE_O_CLOCK)
    assert loader.load_previous_hour(root, time_at()) == LoadReport(0, 0, 0)
    assert values(loader.history.current(), *RESULT_COLUMNS) == ARCHIVED_ROWS


@pytest.mark.parametrize(
    "order", [("catch up", "late folder"), ("late folder", "catch up")]
)
def test_catch_up_and_hourly_load_are_order_independent(spark, root, tmp_path, order):
    loader = ArchiveLoader(spark, str(tmp_path / "serving"))
    steps = {
        "catch up": lambda: loader.catch_up(root),
        "late folder": lambda: loader.load_previous_hour(root, ONE_O_CLOCK),
    }
    for step in order:
        steps[step]()
    assert values(loader.history.current(), *RESULT_COLUMNS) == ARCHIVED_ROWS
    version_count = loader.history.versions().count()
    loader.load_previous_hour(root, MIDNIGHT)
    assert loader.history.versions().count() == version_count


@pytest.mark.parametrize("step", ["_load_touched_hours", "_note_as_known"])
def test_catch_up_completes_partially_failed_hourly_load(
    spark, root, tmp_path, monkeypatch, step
):
    loader = ArchiveLoader(spark, str(tmp_path / "serving"))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(ArchiveLoader, step, crash)
        loader.load_previous_hour(root, MIDNIGHT)
    loader.catch_up(root)
    assert values(loader.history.current(), *RESULT_COLUMNS) == ARCHIVED_ROWS


def test_catch_up_preserves_existing_hours_and_skips_processed_files(
    spark, root, tmp_path
):
    loader = ArchiveLoader(spark, str(tmp_path / "serving"))
    loader.history.adopt(
        create_input_df(
            spark,
            "hourly_history",
            [make_hourly_record("7.7", device_id="shed", enq_utctime=MIDNIGHT)],
        )
    )
    files_before = read_data_files(tmp_path / "serving")
    assert (
        values(loader.catch_up(root, until=MIDNIGHT), *RESULT_COLUMNS)
        == ARCHIVED_ROWS[:1]
    )
    for path in Path(root).rglob("*.json"):
        path.write_text(make_json_line(deviceId="only in a file that is read again"))
    Path(root, "2022/12/31/23/new.json").write_text(make_json_line(deviceId="new"))
    assert values(loader.catch_up(root), *RESULT_COLUMNS) == [
        ARCHIVED_ROWS[1],
        ("new", MIDNIGHT, Decimal("0.0")),
    ]
    assert loader.catch_up(root).isEmpty()
    assert files_before.items() <= read_data_files(tmp_path / "serving").items()
    assert len(set(values(loader.history.versions(), "row_id"))) == 4


def test_late_records_alone_do_not_overwrite_imported_hour(spark, root, tmp_path):
    loader = ArchiveLoader(spark, str(tmp_path / "serving"))
    loader.history.adopt(
        create_input_df(
            spark, "hourly_history", [make_hourly_record("7.7", enq_utctime=MIDNIGHT)]
        )
    )
    loader.load_previous_hour(root, ONE_O_CLOCK)
    assert values(loader.history.current(), *RESULT_COLUMNS) == [
        ("mast", MIDNIGHT, Decimal("7.7")),
        ARCHIVED_ROWS[1],
    ]


def test_recovery_resumes_after_crash_and_propagates_to_derived_outputs(
    spark, root, target, tmp_path, monkeypatch
):
    history = HourlyHistory(spark, target)
    stale_rows = [
        ("mast", hour_end, Decimal("7.7")) for hour_end in (MIDNIGHT, ONE_O_CLOCK)
    ]
    history.adopt(
        create_input_df(
            spark,
            "hourly_history",
            [
                make_hourly_record("7.7", enq_utctime=hour_end)
                for _, hour_end, _ in stale_rows
            ],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(HourlyHistory, "revise", crash)
        maintenance.recover(spark, root, target, resume_after=MIDNIGHT)
    assert values(history.current(), *RESULT_COLUMNS) == stale_rows

    maintenance.recover(spark, root, target, resume_after=MIDNIGHT)
    model_path = maintenance.refresh_derived_outputs(history, str(tmp_path))
    expected = [stale_rows[0], *ARCHIVED_ROWS[1:]]
    assert (
        values(read_monthly_csv(spark, str(tmp_path / "export")), *RESULT_COLUMNS)
        == expected
    )
    assert values(
        DailyView(spark, str(tmp_path / "daily_view")).read(),
        "device_id",
        "local_day",
        "rainfall",
    ) == [
        ("mast", date(2022, 12, 31), Decimal("7.7")),
        ("mast", date(2023, 4, 3), Decimal("0.0")),
        ("shed", date(2023, 4, 3), Decimal("0.0")),
    ]
    assert RainModel.load(spark, model_path) == RainModel(examples=1, wet_examples=0)
    hours_by_grain_df = (
        read_views(spark.newSession(), history.publish_views("recovered"))
        .groupBy("grain")
        .sum("hours")
    )
    assert values(hours_by_grain_df) == [
        ("day", 3),
        ("hour", 3),
        ("month", 3),
        ("week", 3),
    ]


def test_views_expose_later_loads_to_other_sessions(spark, tmp_path):
    history = HourlyHistory(spark, str(tmp_path / "a target"))
    dashboard_session = spark.newSession()
    with pytest.raises(AnalysisException):
        history.publish_views("lasting")
    history.create().publish_views("lasting")
    assert dashboard_session.table("lasting_by_week").isEmpty()
    assert not dashboard_session.catalog.getTable("lasting_by_week").isTemporary
    for rainfall in ("1.0", "2.5"):
        history.revise(create_hourly_df(spark, [make_hourly_record(rainfall)]))
        assert values(
            dashboard_session.table("lasting_by_week"), "hours", "rainfall"
        ) == [(1, Decimal(rainfall))]


@pytest.mark.parametrize("writer", ["batch", "stream"])
def test_reads_hour_from_both_directory_layouts(spark, tmp_path, writer):
    router = MessageRouter(spark, str(tmp_path))
    if writer == "stream":
        router.catch_up(
            *StreamingInput(spark, tmp_path, MESSAGES).deliver([make_message()])
        )
    else:
        write_archive(create_messages_df(spark, [make_message()]), router.archive_root)
    restored_path = Path(router.archive_root, "2023/04/03/10/restored.json")
    restored_path.parent.mkdir(parents=True)
    restored_path.write_text(make_json_line())
    assert read_previous_hour(spark, router.archive_root, time_at(hours=1)).count() == 2
    assert read_lines(spark, router.archive_root).count() == 2


def test_jdbc_reads_are_range_partitioned_and_max_is_pushed_down(
    spark, database, jdbc_reads
):
    table = HourlyHistory(spark, database).table
    table.append(
        create_input_df(
            spark,
            "hourly_history",
            [
                make_hourly_record(row_id=n, enq_utctime=time_at(hours=n))
                for n in range(5)
            ],
        )
    )
    matched_df = table.read_around(
        create_input_df(
            spark,
            "hourly_history",
            [make_hourly_record(enq_utctime=time_at(hours=n)) for n in (1, 3)],
        )
    )
    assert values(matched_df, "row_id") == [(1,), (3,)]
    # The partition bounds are in the session time zone (UTC+09:30).
    bounds = {"lowerBound": "2023-04-03 20:30:00", "upperBound": "2023-04-03 22:30:00"}
    options = {
        "password": "x7",
        "customSchema": table.schema,
        "partitionColumn": "enq_utctime",
        "numPartitions": "16",
    }
    assert jdbc_reads == [("weather.hourly_history", options | bounds)]
    assert table.greatest("row_id") == 4 and 'max("row_id")' in jdbc_reads[-1][0]
    assert "x7" not in repr(database)


def test_retry_completes_partial_micro_batch_and_preserves_duplicates(spark, target):
    table = open_serving_table(
        spark,
        target,
        "heard",
        "device_id string, enqueued_utc timestamp",
        "enqueued_utc",
        True,
    )
    assert table.read().isEmpty()
    for batch_id, copies in ((0, 1), (1, 1), (1, 3), (1, 3)):
        table.write_batch(
            create_messages_df(spark, [make_message()] * copies), batch_id
        )
    assert values(table.read()) == [("mast", time_at())] * 4


def test_scorer_writes_to_target_exactly_once(spark, tmp_path, model_path, target):
    source = StreamingInput(spark, tmp_path, MESSAGES)
    duplicate_message = make_message()
    RainScorer(spark, str(tmp_path / "job"), model_path, target).catch_up(
        *source.deliver([duplicate_message, duplicate_message])
    )
    simulate_crash_before_commit(tmp_path / "job")
    scorer = RainScorer(spark, str(tmp_path / "job"), model_path, target)
    scorer.catch_up(*source.deliver([duplicate_message, make_message(hum_out=None)]))
    assert values(scorer.result(), "rain_probability") == [
        (None,),
        (50.0,),
        (50.0,),
        (50.0,),
    ]


def test_hub_to_serving_matches_reference_sql(spark, medium_dir):
    actual = streams.hub_to_serving_stream(spark, medium_dir).toArrow()
    reference_sql = f"""
        SELECT device_id, enq_utctime, rainfall_hour, temp_min, temp_max, messages, scored, temp_out AS tile_temp
        FROM ({HOURLY_FACTS_SQL}) JOIN ({streams.LATEST_CONDITIONS_STREAM_SQL}) USING (device_id)
        JOIN (SELECT device_id, {hour_end_sql("enqueued_utc")} AS enq_utctime, count(*) AS messages,
                     count(temp_out + hum_out + abs_pres) AS scored
              FROM hub_messages GROUP BY ALL) USING (device_id, enq_utctime)"""
    assert_same_table(
        actual.drop_columns("mean_probability"), run_sql(reference_sql, medium_dir)
    )
    rows_by_device_hour = {
        (row["device_id"], row["enq_utctime"].timestamp()): row
        for row in actual.to_pylist()
    }
    probabilities_by_label = {True: [], False: []}
    for (device_id, hour_end), row in rows_by_device_hour.items():
        next_hour_rainfall = rows_by_device_hour.get(
            (device_id, hour_end + 3600), {}
        ).get("rainfall_hour")
        if next_hour_rainfall is not None and row["scored"]:
            probabilities_by_label[next_hour_rainfall > 0].append(
                row["mean_probability"]
            )
    assert fmean(probabilities_by_label[True]) > fmean(probabilities_by_label[False])


def test_hub_to_serving_resumes_and_updates_hour_while_running(
    spark, tmp_path, model_path
):
    source = StreamingInput(spark, tmp_path, MESSAGES)
    first_message = make_message(rain_total=1.0)
    job = HubToServing(
        spark, str(tmp_path / "job"), model_path, view_prefix="connected"
    )
    job.catch_up(
        *source.deliver(
            [first_message, make_message(enqueued_utc=time_at(hours=1), temp_out=None)]
        )
    )
    simulate_crash_before_commit(tmp_path / "job")

    job = HubToServing(
        spark, str(tmp_path / "job"), model_path, view_prefix="connected"
    )
    with job.start(*source.streams(), every="200 milliseconds") as running_job:
        source.deliver(
            [
                first_message,
                make_message(
                    enqueued_utc=time_at(minutes=59), rain_total=1.5, temp_out=25.0
                ),
            ]
        )
        deadline = time.monotonic() + 120
        while (
            len(list(tmp_path.glob("job/**/commits/1"))) < 6
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    assert [query.isActive for query in running_job.queries] == [False] * 6
    assert values(job.result()) == [
        ("mast", time_at(hours=1), Decimal("0.5"), 20.0, 25.0, 3, 3, 50.0, None),
        ("mast", time_at(hours=2), Decimal("0.0"), None, None, 1, 0, None, None),
    ]
    assert values(spark.newSession().table(job.views["day"]), "hours", "rainfall") == [
        (2, Decimal("0.5"))
    ]
