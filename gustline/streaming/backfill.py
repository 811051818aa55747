"""Backfill an entire archive in checkpointed micro-batches, so a restart resumes where the last run stopped."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs.loading import FILE_KEY, LoadReport, ParsedFiles
from gustline.operators.facts import summaries_to_facts
from gustline.schemas import HOURLY_FACTS
from gustline.sources.archive import MAX_FILES_PER_BATCH, stream_lines
from gustline.sources.serving import Target, open_serving_table
from gustline.sources.tables import create_single_row_table
from gustline.streaming.job import MicroBatchJob, Snapshots

_REPORT_SCHEMA = "good_lines bigint, rejected_lines bigint, hourly_rows bigint"


class Backfill(MicroBatchJob):
    """Load every archive file, regardless of its name, as per-file hourly aggregates.

    The grain is one row per device, hour and file, so the output has its own target table, `hourly_by_file`.
    Each micro-batch scans thousands of files. The checkpoint tracks processed files so they are not reread,
    and retrying a failed micro-batch appends only the rows missing from the target.
    """

    def __init__(self, spark: SparkSession, root: str, target: Target) -> None:
        super().__init__(spark, root)
        self.by_file = open_serving_table(
            spark, target, "hourly_by_file", f"file_path string, {HOURLY_FACTS}"
        )
        self.totals = Snapshots(spark, f"{root}/totals", _REPORT_SCHEMA)

    def load(
        self, archive_root: str, max_files: int = MAX_FILES_PER_BATCH
    ) -> LoadReport:
        """Load unprocessed files under `archive_root` and return a cumulative report across all runs."""
        self.catch_up(
            stream_lines(
                self.spark, archive_root, finished_only=False, max_files=max_files
            )
        )
        return _build_load_report(self.totals.latest())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ParsedFiles(batch)
        self.by_file.append_new(
            summaries_to_facts(parsed.summaries, "file_path"), FILE_KEY
        )
        cumulative_report = _build_load_report(
            self.totals.before(batch_id)
        ) + parsed.report(FILE_KEY)
        self.totals.save(
            create_single_row_table(
                self.spark, _REPORT_SCHEMA, astuple(cumulative_report)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the loaded rows with their source file paths."""
        return self.by_file.read()


def _build_load_report(totals: DataFrame) -> LoadReport:
    return LoadReport(*(totals.first() or ()))
