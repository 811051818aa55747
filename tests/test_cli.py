"""Tests for the CLI and the shared directory for intermediate results."""

import json
from types import SimpleNamespace

import pytest

from gustline.cli import main
from gustline.plans import inputs
from gustline.workspace import get_shared_folder


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert "hourly_facts                 The main report" in capsys.readouterr().out


def test_run_saves_query_result(spark, small_dir, tmp_path):
    main(
        ["run", "device_summary", "--data", small_dir, "--save", str(tmp_path / "out")]
    )
    devices_df = inputs.messages(spark, small_dir).select("device_id").distinct()
    assert spark.read.parquet(str(tmp_path / "out")).count() == devices_df.count()


def test_load_hour_reports_line_counts(spark, awkward, awkward_dir, tmp_path, capsys):
    root = inputs.restore_archive(spark, awkward_dir)
    main(
        [
            "load-hour",
            "--archive",
            root,
            "--target",
            str(tmp_path),
            "--run-time",
            "2023-01-01T01:05+01:00",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    paths = [row["file_path"] for row in awkward["archive_lines"]]
    expected_count = sum(
        path.startswith("2022/12/31/23/") and path.endswith(".json") for path in paths
    )
    assert report["good_lines"] + report["rejected_lines"] == expected_count


def test_loader_output_is_valid_input_for_downstream_commands(
    spark, root, tmp_path, capsys
):
    target_dir = str(tmp_path / "serving")
    records_dir = str(tmp_path / "records")
    main(
        [
            "catch-up",
            "--archive",
            root,
            "--target",
            target_dir,
            "--after",
            "2022-12-31T23:00",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"added_hours": 3}
    main(["refresh-view", "--target", target_dir, "--output", str(tmp_path / "view")])
    assert json.loads(capsys.readouterr().out) == {"rewritten_days": 1}
    main(["publish-views", "--target", target_dir, "--views", "from_cli"])
    main(["run", "station_records", "--data", target_dir, "--save", records_dir])
    assert (
        spark.table("from_cli_by_month").count(),
        spark.read.parquet(records_dir).count(),
    ) == (2, 12)


def test_scoring_stream_uses_trained_model(spark, small_dir, tmp_path):
    model_path = str(tmp_path / "model")
    output_dir = str(tmp_path / "scorer")
    main(["train", "--target", small_dir, "--output", model_path])
    for _ in range(2):
        main(
            [
                "stream",
                "score",
                "--data",
                small_dir,
                "--output",
                output_dir,
                "--model",
                model_path,
            ]
        )
    assert (
        spark.read.parquet(f"{output_dir}/rain_scores.parquet").count()
        == inputs.messages(spark, small_dir).count()
    )


def test_scoring_requires_model(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="--model"):
        main(["stream", "score", "--data", small_dir, "--output", str(tmp_path)])


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
