"""Recover the serving layer and its derived outputs after an outage."""

from datetime import datetime

from pyspark.sql import SparkSession

from gustline.jobs.daily_view import DailyView
from gustline.jobs.history import HourlyHistory
from gustline.jobs.loading import ArchiveLoader
from gustline.models.rain import RainModel, build_rain_examples
from gustline.operators.history import by_device, by_time
from gustline.sources.csv_export import write_monthly_csv
from gustline.sources.serving import Target
from gustline.workspace import make_unique_name


def recover(
    spark: SparkSession, archive_root: str, target: Target, resume_after: datetime
) -> ArchiveLoader:
    """Backfill the serving table, rerun the hourly loads after `resume_after`, and return the loader."""
    loader = ArchiveLoader(spark, target, replace_after=resume_after)
    loader.catch_up(archive_root)
    loader.load_backlog(archive_root)
    return loader


def refresh_derived_outputs(history: HourlyHistory, output_dir: str) -> str:
    """Refresh `daily_view` and `export` in `output_dir`, save a new rain model under `models`, and return its path.

    The export is gzipped because it is a full copy of the table.
    """
    DailyView(history.spark, f"{output_dir}/daily_view").refresh(history.versions())
    write_monthly_csv(
        history.current(by_time), f"{output_dir}/export", clustered=True, gzipped=True
    )
    model_path = f"{output_dir}/models/{make_unique_name('rain')}"
    RainModel.fit(build_rain_examples(history.current(by_device))).save(
        history.spark, model_path
    )
    return model_path
