"""Run the weather jobs and queries from the command line."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs import maintenance
from gustline.jobs.compaction import compact_archive
from gustline.jobs.daily_view import DailyView
from gustline.jobs.history import HourlyHistory
from gustline.jobs.loading import ArchiveLoader
from gustline.models.rain import RainModel, build_rain_examples
from gustline.operators.history import get_latest_hours
from gustline.plans import inputs
from gustline.plans.catalog import discover_queries
from gustline.session import build_session
from gustline.sources.archive import stream_lines
from gustline.sources.csv_export import write_monthly_csv
from gustline.sources.serving import Database, Target
from gustline.sources.tables import stream_table
from gustline.streaming.backfill import Backfill
from gustline.streaming.dashboard import LatestConditions, LiveCharts, LiveTiles
from gustline.streaming.ingest import ArchiveIngest, MessageDeduplicator
from gustline.streaming.readings import (
    HeatAlerts,
    LateReadingRouter,
    RainToday,
    ReadingPublisher,
)
from gustline.streaming.retraining import SelfTrainingRainScorer
from gustline.streaming.routing import MessageArchiver, MessageRouter, RainScorer
from gustline.streaming.serving import HubToServing
from gustline.streaming.watchdogs import CommandResponses, SilenceAlarms
from gustline.streaming.windows import (
    DistrictConditions,
    HourlyFactsUpdater,
    SlidingRain,
)

# JDBC credentials come from environment variables because they must not appear on the command line.
CREDENTIAL_ENV_VARS = {
    "user": "GUSTLINE_JDBC_USER",
    "password": "GUSTLINE_JDBC_PASSWORD",
}

_MESSAGES = "hub_messages"
_READINGS = "station_readings"
_COMMANDS = "device_commands"

# Job name -> (job class, source tables, extra constructor arguments).
STREAM_JOBS = {
    "serve": (HubToServing, [_MESSAGES], ["model", "target", "views"]),
    "route": (MessageRouter, [_MESSAGES], []),
    "archive": (MessageArchiver, [_MESSAGES], []),
    "dedupe": (MessageDeduplicator, [_MESSAGES], []),
    "conditions": (LatestConditions, [_MESSAGES], []),
    "tiles": (LiveTiles, [_MESSAGES], []),
    "charts": (LiveCharts, [_MESSAGES], []),
    "hourly-facts": (HourlyFactsUpdater, [_MESSAGES], []),
    "sliding-rain": (SlidingRain, [_MESSAGES], []),
    "districts": (DistrictConditions, [_MESSAGES], ["stations"]),
    "silence": (SilenceAlarms, [_MESSAGES], []),
    "score": (RainScorer, [_MESSAGES], ["model", "target"]),
    "score-and-retrain": (
        SelfTrainingRainScorer,
        [_MESSAGES],
        ["model", "stored_hours"],
    ),
    "publish": (ReadingPublisher, [_READINGS, _COMMANDS], []),
    "responses": (CommandResponses, [_READINGS, _COMMANDS], []),
    "heat-alerts": (HeatAlerts, [_READINGS], []),
    "rain-today": (RainToday, [_READINGS], []),
    "late-readings": (LateReadingRouter, [_READINGS], []),
}

_OPTIONS = {
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "a name that `list` shows",
    },
    "job": {"choices": STREAM_JOBS},
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--archive": {
        "required": True,
        "help": "folder that holds the archive's year folders",
    },
    "--target": {
        "required": True,
        "help": "folder of the serving tables, or a jdbc: URL",
    },
    "--serve-to": {
        "dest": "target",
        "help": "the same for the jobs serve and score; default the output folder",
    },
    "--table-prefix": {
        "default": "",
        "help": "what goes before table names in a database, such as 'weather.'",
    },
    "--views": {
        "default": "weather",
        "help": "what the period views' names begin with, as in weather_by_day",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "help": "only hours that end after this ISO time",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "only hours that end by this ISO time",
    },
    "--resume-after": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "reload the hours after this time",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "new folder for the result as Parquet; otherwise its first rows are shown"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it says otherwise; default now",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the backfill notes what it has loaded",
    },
    "--model": {"help": "folder of a saved rain model, for the scoring jobs"},
    "--every": {
        "help": "keep running and trigger at this interval, such as '1 minute'"
    },
    "--partition-by": {
        "choices": ["day", "hour"],
        "default": "hour",
        "help": "must not change between runs",
    },
}


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = discover_queries()[options.query].run(spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def load_hour(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the last completed hour of the archive into the serving table."""
    run_time = options.run_time or datetime.now(UTC)
    print(
        json.dumps(
            asdict(
                ArchiveLoader(spark, _build_target(options)).load_previous_hour(
                    options.archive, run_time
                )
            )
        )
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the whole archive into the serving layer, file by file."""
    print(
        json.dumps(
            asdict(
                Backfill(spark, options.progress, _build_target(options)).load(
                    options.archive
                )
            )
        )
    )


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bootstrap a serving table from the hourly history in a data directory."""
    HourlyHistory(spark, _build_target(options)).adopt(
        inputs.history(spark, options.data)
    )


def catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load archived device hours that are missing from the serving table."""
    added_df = ArchiveLoader(spark, _build_target(options)).catch_up(
        options.archive, options.after, options.until
    )
    print(json.dumps({"added_hours": added_df.count()}))


def recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load missing hours, rerun hourly loads after a given time, and refresh the daily view, export and model."""
    loader = maintenance.recover(
        spark, options.archive, _build_target(options), options.resume_after
    )
    print(
        json.dumps(
            {
                "model": maintenance.refresh_derived_outputs(
                    loader.history, options.output
                )
            }
        )
    )


def publish_views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the serving table's hourly, daily, weekly and monthly views in the catalog."""
    print(
        json.dumps(
            HourlyHistory(spark, _build_target(options)).publish_views(options.views)
        )
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the archive into a Parquet table partitioned by day."""
    compact_archive(spark, options.archive, options.output)


def refresh_view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the materialized daily view from the serving table."""
    days = DailyView(spark, options.output).refresh(_read_history(spark, options))
    print(json.dumps({"rewritten_days": len(days)}))


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the serving table as monthly CSV directories."""
    write_monthly_csv(get_latest_hours(_read_history(spark, options)), options.output)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the rain model to the serving table and save it."""
    model = RainModel.fit(
        build_rain_examples(get_latest_hours(_read_history(spark, options)))
    )
    model.save(spark, options.output)
    print(json.dumps(asdict(model)))


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream archive files, parsing valid lines into typed records and quarantining invalid ones."""
    job = ArchiveIngest(spark, options.output, partition_by=options.partition_by)
    job.run(stream_lines(spark, options.archive), every=options.every)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in its input tables."""
    job_class, source_tables, arg_names = STREAM_JOBS[options.job]
    if "model" in arg_names and not options.model:
        raise SystemExit(f"the job {options.job} needs --model")
    cli_args = {
        "model": options.model,
        "target": options.target and _build_target(options),
        "views": options.views,
    }
    extra_args = [
        cli_args[arg] if arg in cli_args else getattr(inputs, arg)(spark, options.data)
        for arg in arg_names
    ]
    job = job_class(
        spark, options.output, *extra_args, partition_by=options.partition_by
    )
    job.run(
        *(stream_table(spark, options.data, name) for name in source_tables),
        every=options.every,
    )


_TARGET = ["--target", "--table-prefix"]
_PACE = ["--every", "--partition-by"]

COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], list[str]] = {
    run: ["query", "--data", "--save"],
    load_hour: ["--archive", *_TARGET, "--run-time"],
    backfill: ["--archive", *_TARGET, "--progress"],
    adopt: ["--data", *_TARGET],
    catch_up: ["--archive", *_TARGET, "--after", "--until"],
    recover: ["--archive", *_TARGET, "--resume-after", "--output"],
    publish_views: [*_TARGET, "--views"],
    compact: ["--archive", "--output"],
    refresh_view: [*_TARGET, "--output"],
    export: [*_TARGET, "--output"],
    train: [*_TARGET, "--output"],
    ingest: ["--archive", "--output", *_PACE],
    stream: [
        "job",
        "--data",
        "--output",
        "--model",
        "--serve-to",
        "--table-prefix",
        "--views",
        *_PACE,
    ],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        print(
            "\n".join(
                f"{name:28} {query.purpose}"
                for name, query in discover_queries().items()
            )
        )
        return
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        command=None
    )
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def _build_target(options: argparse.Namespace) -> Target:
    if not options.target.startswith("jdbc:"):
        return options.target
    properties = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(options.target, properties, options.table_prefix)


def _read_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read the hourly history from a database, a serving directory or any other data directory."""
    target = _build_target(options)
    return (
        HourlyHistory(spark, target).versions()
        if isinstance(target, Database)
        else inputs.history(spark, target)
    )
