"""Tests for shuffle counts, storage footprint and per-task data volume."""

import gzip
import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gustline.jobs import maintenance
from gustline.jobs.daily_view import DailyView
from gustline.jobs.history import HourlyHistory
from gustline.models.rain import RainModel
from gustline.operators import history
from gustline.plans import inputs, streams
from gustline.sources import archive, tables
from gustline.sources.csv_export import read_monthly_csv
from gustline.sources.parquet_table import ParquetTable
from gustline.streaming import clustering
from gustline.streaming.job import RunningJob
from gustline.streaming.routing import FEED_SCHEMAS, MessageRouter
from gustline.streaming.serving import HubToServing
from tests.faults import Crash, crash, simulate_crash_before_commit
from tests.inbox import MESSAGES, StreamingInput
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    make_json_line,
    make_message,
    create_messages_df,
    values,
    write_tables,
)


@pytest.fixture
def shuffles(spark, monkeypatch, capsys) -> list[str]:
    """Record the first partitioning key of each shuffle in the plans of subsequent writes and checkpoints."""
    dataframe_cls = type(spark.range(0))
    shuffle_keys = []

    def track_shuffles(action):
        def wrapper(df):
            df.explain()
            shuffle_keys.extend(
                re.findall(r"Exchange \w+partitioning\((\w+)", capsys.readouterr().out)
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(track_shuffles(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", track_shuffles(dataframe_cls.checkpoint)
    )
    return shuffle_keys


def make_fleet_history(num_devices: int = 10, num_hours: int = 240) -> list[dict]:
    return [
        make_hourly_record(device_id=f"mast {n}", enq_utctime=time_at(hours=hour))
        for hour in range(num_hours)
        for n in range(num_devices)
    ]


def test_hub_to_serving_loads_gzip_files_with_bounded_record_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(tables.GZIP_OPTIONS, "maxRecordsPerFile", "4")
    RainModel(1, 0).save(spark, str(tmp_path / "model"))
    job = HubToServing(
        spark, str(tmp_path / "job"), str(tmp_path / "model"), view_prefix="gzipped"
    )
    job.catch_up(
        *StreamingInput(spark, tmp_path, MESSAGES).deliver(
            [make_message(rain_total=float(n)) for n in range(10)]
        )
    )
    lines_per_file = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in Path(job.archive_root).rglob("part-*")
    ]
    assert sorted(map(len, lines_per_file)) == [2, 4, 4]
    assert sorted(
        json.loads(line)["rain_total"] for lines in lines_per_file for line in lines
    ) == list(range(10))
    assert values(job.result(), "rainfall_hour", "messages") == [(9, 10)]


def test_reads_plain_and_gzip_files_but_skips_gzip_copies(spark, tmp_path):
    archive.write_archive(create_messages_df(spark, [make_message()]), str(tmp_path))
    (part_file,) = tmp_path.rglob("part-*.json.gz")
    part_file.with_name("a.json").write_text(make_json_line(deviceId="plain"))
    part_file.with_name("a.json.gz").write_bytes(
        gzip.compress(make_json_line(deviceId="plain").encode())
    )
    assert values(archive.read_messages(spark, str(tmp_path)), "device_id") == [
        ("mast",),
        ("plain",),
    ]
    assert (
        archive.read_previous_hour(spark, str(tmp_path), time_at(hours=1)).count() == 2
    )
    processed_files_df = tables.empty_table(spark, "file_path string")
    assert [
        lines_df.count()
        for lines_df in archive.read_new_lines(spark, str(tmp_path), processed_files_df)
    ] == [2]


def test_scoring_adds_no_shuffle(spark, tmp_path, shuffles):
    RainModel(1, 0).save(spark, str(tmp_path / "model"))
    input_streams = StreamingInput(spark, tmp_path, MESSAGES).deliver(
        [make_message(enqueued_utc=time_at(hours=n)) for n in range(48)]
    )
    feed_df = (
        MessageRouter(spark, str(tmp_path / "job"))
        .catch_up(*input_streams)
        .read_file_sink("scoring", FEED_SCHEMAS["scoring"])
    )
    scorer = HubToServing(spark, str(tmp_path / "job"), str(tmp_path / "model")).scorer
    scorer.process(scorer.events(feed_df), 0)
    assert shuffles == []
    assert (scorer.result().count(), len(scorer.result().inputFiles())) == (48, 3)


def test_training_shuffles_history_once(spark, tmp_path, shuffles):
    model_path = inputs.train_and_save_rain_model(
        spark, write_tables(tmp_path, hourly_history=make_fleet_history())
    )
    assert RainModel.load(spark, model_path) == RainModel(
        examples=10 * 239, wet_examples=0
    )
    assert shuffles == ["device_id"]


def test_each_derived_output_shuffles_history_once_and_export_is_gzipped(
    spark, tmp_path, shuffles
):
    hourly_history = HourlyHistory(spark, str(tmp_path / "serving"))
    hourly_history.adopt(
        create_input_df(
            spark,
            "hourly_history",
            [*make_fleet_history(), make_hourly_record("2.0", device_id="mast 0")],
        )
    )
    shuffles.clear()
    model_path = maintenance.refresh_derived_outputs(hourly_history, str(tmp_path))
    assert (shuffles[:2], shuffles[-2:]) == (
        ["device_id", "filed_under"],
        ["enq_utctime", "device_id"],
    )
    assert shuffles.count("filed_under") == 1 and "_day" not in shuffles
    assert {
        "".join(path.suffixes[-2:]) for path in tmp_path.glob("export/*/part-*")
    } == {".csv.gz"}
    exported_df = read_monthly_csv(spark, str(tmp_path / "export"))
    assert values(
        exported_df.selectExpr("count(*) AS hours", "sum(rainfall_hour) AS rainfall")
    ) == [(2400, 2)]
    assert RainModel.load(spark, model_path).examples == 10 * 239


def test_importing_time_clustered_history_shuffles_once_and_limits_file_count(
    spark, tmp_path, shuffles
):
    hourly_history = HourlyHistory(spark, str(tmp_path))
    input_df = create_input_df(
        spark, "hourly_history", make_fleet_history() + make_fleet_history(1)
    )
    hourly_history.adopt(
        history.get_latest_hours(input_df, history.by_time), clustered=True
    )
    assert shuffles == ["enq_utctime"]
    hourly_history.adopt(
        history.get_latest_hours(input_df, history.by_time), clustered=True
    )
    assert values(hourly_history.versions()) == values(
        history.get_latest_hours(input_df)
    )
    assert (
        len(hourly_history.versions().inputFiles())
        < len(hourly_history.table.partitions()) + spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("crashes_once", [False, True])
def test_refresh_aggregates_new_and_partially_loaded_days(
    spark, tmp_path, monkeypatch, crashes_once
):
    view = DailyView(spark, str(tmp_path))
    first_load = [
        make_hourly_record("1.0"),
        make_hourly_record("9.0", enq_utctime=time_at(hours=1)),
    ]
    view.refresh(create_input_df(spark, "hourly_history", first_load))
    second_load = [
        make_hourly_record("2.0", enq_utctime=time_at(hours=1)),
        make_hourly_record("4.0", enq_utctime=time_at(days=1)),
    ]
    input_df = create_input_df(spark, "hourly_history", first_load + second_load)
    if crashes_once:
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(ParquetTable, "replace_partitions", crash)
            view.refresh(input_df)
    view.refresh(input_df)
    assert values(view.read(), "local_day", "hours", "rainfall") == [
        (date(2023, 4, 3), 2, 3),
        (date(2023, 4, 4), 1, 4),
    ]


def test_router_compresses_archive_and_delivers_all_rows(spark, tmp_path):
    messages = [
        make_message(
            device_id=f"mast {n % 50}", enqueued_utc=time_at(seconds=n), temp_out=n / 10
        )
        for n in range(1000)
    ]
    router = MessageRouter(spark, str(tmp_path / "job")).catch_up(
        *StreamingInput(spark, tmp_path, MESSAGES).deliver(messages)
    )
    uncompressed_size = sum(
        len(line)
        for (line,) in values(
            archive.read_lines(spark, router.archive_root), "line_text"
        )
    )
    assert (
        sum(path.stat().st_size for path in Path(router.archive_root).rglob("part-*"))
        < uncompressed_size / 5
    )
    expected = [
        (sink, row["hub_seq"], row["temp_out"])
        for sink in ("archive", "hot", "scoring")
        for row in messages
    ]
    assert sorted(values(router.result(), "sink", "hub_seq", "temp_out")) == expected


@pytest.mark.parametrize("devices", [5, 20])
def test_reconciliation_bounds_rows_per_task_as_table_grows(
    spark, monkeypatch, capsys, devices
):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 200)
    input_df = create_input_df(
        spark,
        "hourly_history",
        [*make_fleet_history(devices), make_hourly_record("2.0", device_id="mast 0")],
    )
    reconciled_df = history.reconcile_versions(input_df)
    rows_per_task = [
        row_count
        for _, row_count in values(
            reconciled_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(rows_per_task) == devices * 240 and max(rows_per_task) < 150
    reloaded_rows = values(
        reconciled_df.filter("versions > 1"),
        "device_id",
        "rainfall_hour",
        "versions",
        "conflicting",
    )
    assert reloaded_rows == [("mast 0", 2, 2, True)]
    reconciled_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("in_order", [True, False])
def test_routing_shuffles_only_when_input_is_not_clustered_by_hour(
    spark, tmp_path, monkeypatch, capsys, in_order
):
    def wait_and_explain(running_job, original_wait=RunningJob.wait):
        original_wait(running_job)
        for query in running_job.queries:
            query.explain()

    monkeypatch.setattr(RunningJob, "wait", wait_and_explain)
    source = StreamingInput(spark, tmp_path, MESSAGES)
    messages = [make_message(enqueued_utc=time_at(minutes=6 * n)) for n in range(80)]
    for n in range(8):
        source.land(
            MESSAGES, messages[10 * n : 10 * n + 10] if in_order else messages[n::8]
        )
    routed_df = streams.route_message_stream(spark, str(tmp_path))
    _, *plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert ["Exchange" in plan for plan in plans] == [not in_order] * 3
    expected = [
        (sink, row["hub_seq"], row["enqueued_utc"])
        for sink in ("archive", "hot", "scoring")
        for row in messages
    ]
    assert values(routed_df, "sink", "hub_seq", "enqueued_utc") == expected
    assert len(routed_df.inputFiles()) == 8 + 2 * (8 if in_order else 1)


@pytest.mark.parametrize(
    ("rows", "tasks", "hour_of_row", "clustered"),
    [
        pytest.param(800, 8, "id DIV 30", True, id="in order"),
        pytest.param(800, 8, "id % 8", False, id="many small files"),
        pytest.param(800_000, 8, "id % 8", True, id="many large files"),
        pytest.param(800, 8, "id", False, id="too many hours in a task"),
        pytest.param(800, 1, "id DIV 30", False, id="one task"),
        pytest.param(0, 8, "id", False, id="no rows"),
    ],
)
def test_is_clustered_requires_full_parallelism_and_few_output_files(
    spark, rows, tasks, hour_of_row, clustered
):
    timestamps_df = spark.range(rows, numPartitions=tasks).selectExpr(
        f"timestamp_seconds(3600 * ({hour_of_row})) AS time"
    )
    assert clustering.is_clustered(timestamps_df, "time") is clustered


def test_clustered_router_recovers_and_matches_shuffled_router_on_unordered_input(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setitem(tables.GZIP_OPTIONS, "maxRecordsPerFile", "4")
    source = StreamingInput(spark, tmp_path, MESSAGES)
    router = MessageRouter(spark, str(tmp_path / "job"), clustered=True)
    router.catch_up(*source.deliver(awkward["hub_messages"][:50]))
    simulate_crash_before_commit(tmp_path / "job")
    monkeypatch.setattr(clustering, "MAX_OPEN_FILES", 3)
    router.catch_up(
        *source.deliver(
            [
                make_message(enqueued_utc=time_at(hours=n))
                for n in [0, 1] * 5 + [30, -30, 2]
            ]
            * 2
        )
    )
    shuffled_router = MessageRouter(spark, str(tmp_path / "shuffled")).catch_up(
        *source.streams()
    )
    assert router.result().count() == 3 * (50 + 26)
    assert values(router.result()) == values(shuffled_router.result())
    actual_df, expected_df = (
        archive.read_messages(spark, job.archive_root)
        for job in (router, shuffled_router)
    )
    assert values(actual_df) == values(expected_df)


@pytest.mark.parametrize("own_limit", [None, "7"])
def test_clustered_router_restores_session_config(
    spark, tmp_path, monkeypatch, own_limit
):
    session = spark.newSession()
    conf_key = clustering.OPEN_FILES_SETTING
    if own_limit:
        session.conf.set(conf_key, own_limit)
    router = MessageRouter(session, str(tmp_path / "job"), clustered=True)
    input_streams = StreamingInput(session, tmp_path, MESSAGES).deliver(
        [make_message()]
    )
    with router.start(*input_streams) as running_job:
        running_job.wait()
        assert session.conf.get(conf_key) == (
            own_limit or str(clustering.MAX_OPEN_FILES)
        )
    assert session.conf.get(conf_key, None) == own_limit
    monkeypatch.setattr(router, "sinks", crash)
    with pytest.raises(Crash):
        router.start(*input_streams)
    assert session.conf.get(conf_key, None) == own_limit
