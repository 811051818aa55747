"""Streaming jobs give the same result however their input is batched, across restarts and crashes."""

import os
import time
from decimal import Decimal
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from gustline.jobs import loading
from gustline.operators.facts import merge_summaries
from gustline.plans import inputs, streams
from gustline.sources.archive import read_lines, stream_lines
from gustline.sources.tables import create_literal_table
from gustline.streaming import increments
from gustline.streaming.dashboard import LatestConditions, LiveCharts, LiveTiles
from gustline.streaming.ingest import ArchiveIngest, MessageDeduplicator
from gustline.streaming.job import Snapshots
from gustline.streaming.readings import (
    HeatAlerts,
    LateReadingRouter,
    RainToday,
    ReadingPublisher,
)
from gustline.streaming.routing import MessageArchiver, MessageRouter
from gustline.streaming.watchdogs import CommandResponses, SilenceAlarms
from gustline.streaming.windows import (
    DistrictConditions,
    HourlyFactsUpdater,
    SlidingRain,
)
from tests.comparing import assert_same_table, run_sql
from tests.faults import simulate_crash_before_commit, unreadable
from tests.inbox import COMMANDS, MESSAGES, READINGS, StreamingInput
from tests.rows import (
    time_at,
    command,
    create_input_df,
    make_json_line,
    make_message,
    make_reading,
    values,
    write_tables,
)
from tests.running import run_cases_concurrently

ANY_ORDER = {MESSAGES: lambda row: 0}
HUB_ORDER = {MESSAGES: lambda row: (row["enqueued_utc"], row["hub_seq"])}
ARRIVAL_ORDER = {READINGS: lambda row: row["reading_id"]}
TIME_ORDER = {READINGS: lambda row: (row["idx"], 1, row["reading_id"])}
TIME_ORDER_WITH_COMMANDS = TIME_ORDER | {
    COMMANDS: lambda row: (row["ts"], 0, row["command_id"])
}

JOBS = {
    MessageRouter: (ANY_ORDER, streams.ROUTE_MESSAGE_STREAM_SQL),
    MessageArchiver: (ANY_ORDER, streams.ARCHIVE_MESSAGE_STREAM_SQL),
    LatestConditions: (ANY_ORDER, streams.LATEST_CONDITIONS_STREAM_SQL),
    LiveTiles: (ANY_ORDER, streams.LIVE_TILES_STREAM_SQL),
    LiveCharts: (ANY_ORDER, streams.LIVE_CHART_STREAM_SQL),
    HourlyFactsUpdater: (ANY_ORDER, streams.HOURLY_FACTS_STREAM_SQL),
    SlidingRain: (ANY_ORDER, streams.SLIDING_RAIN_STREAM_SQL),
    DistrictConditions: (ANY_ORDER, streams.DISTRICT_CONDITIONS_STREAM_SQL),
    MessageDeduplicator: (HUB_ORDER, streams.DEDUPE_MESSAGE_STREAM_SQL),
    SilenceAlarms: (HUB_ORDER, streams.SILENT_STATION_STREAM_SQL),
    ReadingPublisher: (TIME_ORDER_WITH_COMMANDS, streams.PUBLISH_READINGS_STREAM_SQL),
    CommandResponses: (TIME_ORDER_WITH_COMMANDS, streams.COMMAND_RESPONSE_STREAM_SQL),
    HeatAlerts: (ARRIVAL_ORDER, streams.HEAT_ALERT_STREAM_SQL),
    LateReadingRouter: (ARRIVAL_ORDER, streams.LATE_READING_STREAM_SQL),
    RainToday: (TIME_ORDER, streams.RAIN_TODAY_STREAM_SQL),
}


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward, awkward_dir, tmp_path_factory):
    """Each job's result after three deliveries with a restart before each, the second of which ran twice."""
    folders = {
        job_class: tmp_path_factory.mktemp(job_class.__name__) for job_class in JOBS
    }

    def run(session, job_class):
        orders = JOBS[job_class][0]
        random = Random(job_class.__name__)
        arrivals = [(name, row) for name in orders for row in awkward[name]]
        arrivals.sort(key=lambda arrival: orders[arrival[0]](arrival[1]))
        cuts = [
            0,
            *sorted(random.sample(range(50, len(arrivals) - 50), 2)),
            len(arrivals),
        ]
        extras = (
            [inputs.stations(session, awkward_dir)]
            if job_class is DistrictConditions
            else []
        )
        inbox = StreamingInput(session, folders[job_class], *orders)
        root = folders[job_class] / "job"
        for batch_id, (first, end) in enumerate(pairwise(cuts)):
            delivery = [
                [row for table, row in arrivals[first:end] if table == name]
                for name in orders
            ]
            job = job_class(session, str(root), *extras, partition_by="hour").catch_up(
                *inbox.deliver(*delivery)
            )
            if batch_id == 1:
                simulate_crash_before_commit(root)
        return job.result()

    return run_cases_concurrently(request, spark, "job_class", run)


@pytest.mark.parametrize("job_class", JOBS)
def test_batching_restarts_and_a_repeated_batch_change_nothing(
    interrupted, awkward_dir, job_class
):
    assert_same_table(
        interrupted[job_class].result(), run_sql(JOBS[job_class][1], awkward_dir)
    )


@pytest.fixture(scope="module")
def on_a_backlog(request, spark, awkward, tmp_path_factory):
    """A paired job's result when all files have landed, and each micro-batch takes only one from each table."""
    base = tmp_path_factory.mktemp("backlog")

    def run(session, case):
        job_class, *file_counts = case
        inbox = StreamingInput(
            session, base / f"{job_class.__name__}-{file_counts[0]}", READINGS, COMMANDS
        )
        inbox.folder.mkdir()
        for (name, order), count in zip(
            TIME_ORDER_WITH_COMMANDS.items(), file_counts, strict=True
        ):
            for rows in batched(
                sorted(awkward[name], key=order), -(-len(awkward[name]) // count)
            ):
                os.utime(inbox.land(name, list(rows)), (inbox.files, inbox.files))
        return (
            job_class(session, str(inbox.folder / "job"))
            .catch_up(*inbox.streams(max_bytes=1))
            .result()
        )

    return run_cases_concurrently(request, spark, "case", run)


@pytest.mark.parametrize(
    "case",
    [
        (job, *files)
        for job in (ReadingPublisher, CommandResponses)
        for files in ((4, 1), (2, 4))
    ],
    ids=str,
)
def test_one_source_running_ahead_of_the_other_changes_nothing(
    on_a_backlog, awkward_dir, case
):
    assert_same_table(
        on_a_backlog[case].result(), run_sql(JOBS[case[0]][1], awkward_dir)
    )


def test_a_running_publisher_does_not_wait_for_commands_that_never_come(
    spark, tmp_path
):
    inbox = StreamingInput(spark, tmp_path, READINGS, COMMANDS)
    job = ReadingPublisher(spark, str(tmp_path / "job"))
    with job.start(
        *inbox.deliver([make_reading()], []), every="100 milliseconds"
    ) as running:
        running.queries[0].processAllAvailable()
    assert values(job.result(), "message_id") == [("message_0",)]


def test_a_file_that_looks_over_a_week_old_is_still_picked_up(spark, tmp_path):
    inbox = StreamingInput(spark, tmp_path, MESSAGES)
    root = str(tmp_path / "job")
    MessageArchiver(spark, root).catch_up(*inbox.deliver([make_message()]))
    os.utime(
        inbox.land(MESSAGES, [make_message(), make_message()]),
        (time.time() - 8 * 86_400,) * 2,
    )
    assert MessageArchiver(spark, root).catch_up(*inbox.streams()).result().count() == 3


@pytest.fixture(scope="module")
def after_a_day(request, spark, tmp_path_factory):
    """Each job's result after a day and then a minute that could open no earlier hour's files, and their input."""
    base = tmp_path_factory.mktemp("day")

    def sent(minutes: int, device: str = "mast") -> dict:
        local = f"{time_at(minutes=minutes):%Y-%m-%dT%H:%M:%S.%f}"
        return make_message(
            device_id=device,
            enqueued_utc=time_at(minutes=minutes),
            rec_time=local,
            rain_total=600.0 + minutes,
        )

    day = [
        sent(minutes, device)
        for minutes in range(-600, 780, 75)
        for device in ("mast", "shed")
    ]
    minute = [day[-1], sent(751)]
    data_dir = write_tables(base, hub_messages=day + minute)

    def run(session, job_class):
        extras = (
            [inputs.stations(session, data_dir)]
            if job_class is DistrictConditions
            else []
        )
        root = base / job_class.__name__
        job = job_class(session, str(root), *extras, partition_by="hour")
        job.process(job.events(create_input_df(session, MESSAGES, day)), 0)
        needed = [
            path
            for table in ("counted", "roles", "points", "clean")
            for path in root.glob(f"{table}/*-22/*/*")
        ]
        with unreadable(set(root.rglob("*.parquet")).difference(needed)):
            job.process(job.events(create_input_df(session, MESSAGES, minute)), 1)
        assert (
            all(path.exists() for path in needed)
            and len(list(root.glob("*/*/batch=1/*.parquet"))) <= 3
        )
        return job.result()

    return run_cases_concurrently(request, spark, "job_class", run), data_dir


@pytest.mark.parametrize(
    "job_class",
    [
        LatestConditions,
        LiveTiles,
        LiveCharts,
        HourlyFactsUpdater,
        SlidingRain,
        DistrictConditions,
        MessageDeduplicator,
    ],
)
def test_one_more_minute_neither_reads_nor_replaces_the_rest_of_its_day(
    after_a_day, job_class
):
    results, data_dir = after_a_day
    assert_same_table(
        results[job_class].result(), run_sql(JOBS[job_class][1], data_dir)
    )


def test_summaries_are_merged_now_and_then_and_every_batch_may_run_twice(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "MIN_PARTS", 3)

    def opened():
        merge = partial(merge_summaries, key=["start"])
        return LiveTiles(spark, str(tmp_path)).summary_table(
            "sums", "start timestamp, n bigint", merge, "start"
        )

    table = opened()
    for batch_id in range(8):
        table = opened() if batch_id == 1 else table
        rows = create_literal_table(
            spark,
            table.table.schema,
            [(time_at(), 1), (time_at(days=1 + batch_id // 2), 10)],
        )
        for _ in range(1 + (batch_id % 3 == 0)):
            table.upsert(rows, batch_id)
    assert values(opened().read(), "n") == [(8,), (20,), (20,), (20,), (20,)]
    # The first part is from an earlier run, and so is ignored but not removed.
    parts = sorted(path.name for path in tmp_path.glob("sums/period=2023-04-03/*"))
    assert parts == ["batch=0", "batch=6-whole", "batch=7"]


def test_a_chart_can_be_read_for_one_device(spark, tmp_path):
    streams_of = StreamingInput(spark, tmp_path, MESSAGES).deliver(
        [make_message(), make_message(device_id="shed", wind_gust=None)]
    )
    chart = (
        LiveCharts(spark, str(tmp_path / "job"))
        .catch_up(*streams_of)
        .result(devices=["shed"])
    )
    assert values(chart, "device_id", "series") == [
        ("shed", "pressure"),
        ("shed", "temperature"),
    ]


def test_chained_looks_at_a_busy_device_read_their_batch_once(spark, sliced, tmp_path):
    job = RainToday(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    events = job.events(
        create_input_df(
            spark,
            READINGS,
            [make_reading(idx=time_at(seconds=n), rain=n / 10) for n in range(200)],
        )
    )

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job.process(events.mapInArrow(counted, events.schema), 0)
    assert rows_read.value == 200 and max(values(job.result(), "rain_today")) == (
        Decimal("19.9"),
    )


def test_an_alarm_opens_during_the_silence_and_closes_on_return(spark, tmp_path):
    inbox = StreamingInput(spark, tmp_path, MESSAGES)

    def alarms_after(device: str, minutes: int) -> list[tuple]:
        heard = inbox.deliver(
            [make_message(device_id=device, enqueued_utc=time_at(minutes=minutes))]
        )
        return values(
            SilenceAlarms(spark, str(tmp_path / "job")).catch_up(*heard).result()
        )

    assert alarms_after("quiet", 0) == []
    assert alarms_after("busy", 30) == []
    assert alarms_after("busy", 31) == [("quiet", time_at(), None, 31 * 60)]
    assert alarms_after("busy", 40) == [("quiet", time_at(), None, 40 * 60)]
    assert alarms_after("quiet", 45) == [
        ("quiet", time_at(), time_at(minutes=45), 45 * 60)
    ]


def test_one_instant_split_over_batches_still_finds_the_first_answer(spark, tmp_path):
    inbox = StreamingInput(spark, tmp_path, READINGS, COMMANDS)
    job = CommandResponses(spark, str(tmp_path / "job"))
    job.catch_up(*inbox.deliver([make_reading(reading_id=9)], []))
    assert values(
        job.catch_up(*inbox.deliver([], [command("start", time_at())])).result(),
        "reading_id",
    ) == [(9,)]
    assert values(
        job.catch_up(*inbox.deliver([make_reading(reading_id=5)], [])).result(),
        "reading_id",
    ) == [(5,)]


def test_ingest_reads_each_file_once_as_it_lands(spark, tmp_path):
    def ingested_after(name: str, *lines: str) -> list[tuple]:
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        job = ArchiveIngest(spark, str(tmp_path / "job")).catch_up(
            stream_lines(spark, str(tmp_path / "archive"))
        )
        return values(job.result(), "file_path", "outcome", "raw_line")

    first = [
        ("2022/12/31/23/a.json", "good", None),
        ("2022/12/31/23/a.json", "no_device", "{}"),
    ]
    assert ingested_after("2022/12/31/23/a.json", make_json_line(), " ", "{}") == first
    simulate_crash_before_commit(tmp_path / "job")
    assert ingested_after("2023/01/01/00/b.json.tmp", make_json_line()) == first
    assert ingested_after("2023/01/01/00/b.json", make_json_line()) == [
        *first,
        ("2023/01/01/00/b.json", "good", None),
    ]


def test_the_hourly_load_reads_only_the_committed_files_of_a_streamed_archive(
    spark, tmp_path
):
    stream = StreamingInput(spark, tmp_path, MESSAGES).deliver(
        [make_message(), make_message(enqueued_utc=time_at(hours=1))]
    )
    root = MessageArchiver(spark, str(tmp_path / "job")).catch_up(*stream).archive_root
    Path(
        root, "year=2023/month=04/day=03/hour=10/part-of-a-failed-task.json"
    ).write_text(make_json_line())
    loader = loading.ArchiveLoader(spark, str(tmp_path / "serving"))
    assert loader.load_previous_hour(root, time_at(minutes=65)) == loading.LoadReport(
        1, 0, 1
    )
    assert read_lines(spark, root).count() == 2


def test_a_running_router_follows_its_input_and_stops_as_one(spark, tmp_path):
    inbox = StreamingInput(spark, tmp_path, MESSAGES)
    job = MessageRouter(spark, str(tmp_path / "job"))
    with job.start(
        *inbox.deliver([make_message()]), every="100 milliseconds"
    ) as running:
        inbox.deliver([make_message()])
        deadline = time.monotonic() + 60
        while job.result().count() < 6 and time.monotonic() < deadline:
            time.sleep(0.1)
    assert job.result().count() == 6
    assert [query.isActive for query in running.queries] == [False] * 3


def test_a_failing_batch_is_reported(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LiveTiles, "process", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        LiveTiles(spark, str(tmp_path / "job")).catch_up(
            *StreamingInput(spark, tmp_path, MESSAGES).deliver([make_message()])
        )


def test_snapshots_are_only_cleared_away_by_the_run_that_wrote_them(spark, tmp_path):
    Snapshots(spark, str(tmp_path), "id bigint").save(spark.range(0), 0)
    later_run = Snapshots(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 6):
        later_run.save(spark.range(batch_id), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "3", "4", "5"]
    assert later_run.latest().count() == 5
