"""Tests that batch jobs are idempotent and recover from failures without data loss or duplicates."""

import shutil
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from gustline.jobs import cold_path, compaction, loading, merging
from gustline.jobs.daily_view import DailyView
from gustline.jobs.quarantine import quarantine_invalid_messages
from gustline.plans.serving import REFRESH_DAILY_VIEW_SQL, refresh_daily_view
from gustline.schemas import FACT_FIELDS
from gustline.sources.csv_export import read_monthly_csv, write_monthly_csv
from gustline.sources.parquet_table import ParquetTable
from gustline.streaming.backfill import Backfill
from gustline.streaming.job import Snapshots
from tests.comparing import assert_same_table, run_sql
from tests.faults import Crash, crash, read_data_files, unreadable
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_message,
    create_messages_df,
    make_reading,
    values,
)


def test_backfill_skips_processed_files_after_post_write_crash(
    spark, root, tmp_path, monkeypatch
):
    paths = (str(tmp_path / "progress"), str(tmp_path / "serving"))
    original_save = Snapshots.save
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(
            Snapshots,
            "save",
            lambda store, df, batch_id: (
                crash() if batch_id else original_save(store, df, 0)
            ),
        )
        Backfill(spark, *paths).load(root, max_files=2)
    job = Backfill(spark, *paths)
    assert job.load(root, max_files=2) == job.load(root) == loading.LoadReport(6, 2, 6)
    loaded = values(job.result(), "file_path", "device_id", "enq_utctime")
    assert len(loaded) == len(set(loaded)) == 6


def test_missing_archive_root_raises(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    output_path = str(tmp_path / "output")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Backfill(spark, str(tmp_path / "progress"), output_path).load(missing_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        compaction.compact_archive(spark, missing_path, output_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.ArchiveLoader(spark, output_path).catch_up(missing_path)
    with pytest.raises(FileNotFoundError):
        loading.ArchiveLoader(spark, output_path).load_previous_hour(
            missing_path, time_at()
        )


def test_cold_path_resumes_without_rewriting_archive(spark, tmp_path, monkeypatch):
    readings = create_input_df(
        spark,
        "station_readings",
        [make_reading(), make_reading(idx=time_at(hours=1)), make_reading(True)],
    )
    paths = str(tmp_path / "archive"), str(tmp_path / "serving")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(ParquetTable, "append", crash)
        cold_path.run_cold_path(readings, *paths)
    archive_files = read_data_files(tmp_path / "archive")
    for _ in range(2):
        assert values(cold_path.run_cold_path(readings, *paths), "enq_utctime") == [
            (time_at(hours=1),),
            (time_at(hours=2),),
        ]
    assert read_data_files(tmp_path / "archive") == archive_files
    assert values(spark.table("weather_by_day"), "hours") == [(2,)]


def test_cold_path_rejects_externally_written_archive(spark, root, tmp_path):
    with pytest.raises(FileExistsError):
        cold_path.run_cold_path(
            create_input_df(spark, "station_readings", [make_reading()]),
            root,
            str(tmp_path / "serving"),
        )


def test_merge_crash_during_partition_overwrite_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    table = merging.get_merged_table(spark, str(tmp_path))
    existing_rows = [
        make_hourly_record("1.0", enq_utctime=hour_end)
        for hour_end in (time_at(days=-1), time_at(), time_at(hours=1))
    ]
    merging.init_from_history(
        create_input_df(spark, "hourly_history", existing_rows), table
    )
    unaffected_files = read_data_files(tmp_path / "utc_day=2023-04-02")
    new_messages = create_messages_df(
        spark,
        [make_message(rain_total=None), make_message(enqueued_utc=time_at(hours=1))],
    )

    def delete_partition_and_crash(*_args) -> None:
        shutil.rmtree(tmp_path / "utc_day=2023-04-03")
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(ParquetTable, "replace_partitions", delete_partition_and_crash)
        merging.merge_messages(new_messages, table)
    expected = [
        (time_at(days=-1), Decimal("1.0"), "kept"),
        (time_at(), Decimal("1.0"), "kept"),
        (time_at(hours=1), None, "updated"),
        (time_at(hours=2), Decimal("0.0"), "inserted"),
    ]
    columns = ("enq_utctime", "rainfall_hour", "merge_action")
    assert values(table.read(), *columns) == expected
    assert values(table.read(["2023-04-03"]), *columns) == expected[1:]
    for _ in range(2):
        merging.merge_messages(new_messages, table)
        assert values(table.read(), *columns) == expected
    assert read_data_files(tmp_path / "utc_day=2023-04-02") == unaffected_files


def test_reload_that_changes_local_day_removes_stale_row_and_preserves_other_partitions(
    spark, tmp_path
):
    first_load = [
        make_hourly_record("1.0", enq_utctime=time_at(days=-5)),
        make_hourly_record("9.0", rec_datetime=datetime(1970, 1, 1, 5)),
    ]
    history = create_input_df(
        spark, "hourly_history", [*first_load, make_hourly_record("0.3")]
    )
    DailyView(spark, str(tmp_path)).refresh(
        create_input_df(spark, "hourly_history", first_load)
    )
    unaffected_files = read_data_files(tmp_path / "local_day=2023-03-29")
    view = DailyView(spark, str(tmp_path))
    assert view.refresh(history) == [date(1970, 1, 1), date(2023, 4, 3)]
    assert view.refresh(history) == []
    expected = [(date(2023, 3, 29), Decimal("1.0")), (date(2023, 4, 3), Decimal("0.3"))]
    assert values(view.read(), "local_day", "rainfall") == expected
    assert read_data_files(tmp_path / "local_day=2023-03-29") == unaffected_files


def test_refresh_with_unset_clock_reads_only_affected_partitions(spark, tmp_path):
    unset_clock_rows = [
        make_hourly_record(
            "1.0",
            enq_utctime=time_at(days=day, hours=1),
            rec_datetime=datetime(1970, 1, 1, 5),
        )
        for day in (-9, 1)
    ]
    first_load = [
        unset_clock_rows[0],
        *(
            make_hourly_record("2.0", enq_utctime=time_at(days=day))
            for day in range(-9, 0)
        ),
    ]
    view = DailyView(spark, str(tmp_path))
    view.refresh(create_input_df(spark, "hourly_history", first_load))
    with unreadable(tmp_path.glob("**/*=2023-*/*.parquet")):
        history = create_input_df(
            spark,
            "hourly_history",
            [*first_load, unset_clock_rows[1] | {"row_id": 10**9}],
        )
        assert view.refresh(history) == [date(1970, 1, 1)]
    assert values(view.read(), "hours", "rainfall") == [(1, Decimal("2.0"))] * 9 + [
        (2, Decimal("2.0"))
    ]


def test_daily_view_is_independent_of_batch_boundaries(spark, awkward_dir):
    view = refresh_daily_view(spark, awkward_dir, loads=4)
    assert_same_table(view.toArrow(), run_sql(REFRESH_DAILY_VIEW_SQL, awkward_dir))


def test_compaction_rerun_overwrites_partitions_and_preserves_archive(
    spark, root, tmp_path
):
    archive_files = read_data_files(Path(root))
    for _ in range(2):
        table = compaction.compact_archive(spark, root, str(tmp_path / "compacted"))
    assert values(table.read().groupBy("utc_day").sum("copies")) == [
        (date(2022, 12, 31), 4),
        (date(2023, 1, 1), 1),
    ]
    assert len(read_data_files(tmp_path / "compacted")) == 2
    assert read_data_files(Path(root)) == archive_files


def test_compaction_detects_incomplete_write(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(
        ParquetTable, "replace_partitions", lambda table, df: table.append(df.limit(1))
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_archive(spark, root, str(tmp_path / "compacted"))


def test_compaction_detects_rows_dropped_during_aggregation(
    spark, root, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy

    def lossy_group_by(df, key):
        return original_group_by(
            df if key == "utc_day" else df.filter(F.col("device_id") != "shed"), key
        )

    monkeypatch.setattr(dataframe_cls, "groupBy", lossy_group_by)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_archive(spark, root, str(tmp_path / "compacted"))


def test_invalid_messages_are_quarantined_intact_without_duplicates(spark, tmp_path):
    valid = make_message()
    invalid = make_message(hum_out=0)
    for _ in range(2):
        quarantine_invalid_messages(
            create_input_df(spark, "hub_messages", [valid, invalid, invalid]),
            str(tmp_path / "ok"),
            str(tmp_path / "no"),
        )
    for folder, row in (("ok", valid), ("no", invalid)):
        expected = create_input_df(spark, "hub_messages", [row])
        assert (
            spark.read.parquet(str(tmp_path / folder))
            .select(expected.columns)
            .collect()
            == expected.collect()
        )


def test_csv_export_round_trips_special_device_ids_and_overwrites_month_partition(
    spark, tmp_path
):
    device_ids = [
        "",
        " a ",
        'a,"b"',
        '"',
        '""',
        "back\\slash\\",
        "#note",
        "two\nlines",
        "cr\r\nlf",
        "null",
        "风",
        "\ta",
    ]
    march_row = make_hourly_record(
        enq_utctime=datetime(2023, 4, 1, tzinfo=UTC),
        rec_datetime=datetime(2023, 10, 1, 2),
    )
    april_rows = [
        make_hourly_record(None, device_id=device, rec_datetime=None)
        for device in device_ids
    ]
    write_monthly_csv(
        create_hourly_df(spark, [march_row, make_hourly_record(device_id="replaced")]),
        str(tmp_path),
    )
    write_monthly_csv(create_hourly_df(spark, april_rows), str(tmp_path))
    exported = read_monthly_csv(spark, str(tmp_path))
    assert values(exported, *FACT_FIELDS) == values(
        create_hourly_df(spark, [march_row, *april_rows]), *FACT_FIELDS
    )
    assert values(exported.groupBy("export_month").count()) == [
        ("2023-03", 1),
        ("2023-04", len(device_ids)),
    ]
