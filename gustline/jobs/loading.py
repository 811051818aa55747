"""Load hourly facts from the archive into the serving table, on a schedule or as a backfill after an outage."""

import logging
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.archive_paths import parse_partition_hour
from gustline.functions.clock import MICROS_PER_HOUR, timestamp_literal, add_micros
from gustline.jobs.history import HourlyHistory
from gustline.operators.facts import (
    summaries_to_facts,
    hourly_summaries,
    merge_summaries,
)
from gustline.operators.lines import GOOD, MESSAGE_COLUMNS, validate_lines
from gustline.schemas import HOUR_KEY, HOUR_SUMMARY
from gustline.sources.archive import read_new_lines, read_previous_hour
from gustline.sources.serving import HOUR_END, Target, open_serving_table
from gustline.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

FILE_KEY = ["file_path", *HOUR_KEY]


@dataclass(frozen=True)
class LoadReport:
    """Counts of the lines a load read and the hourly rows they produced."""

    good_lines: int = 0
    rejected_lines: int = 0
    hourly_rows: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(*map(add, astuple(self), astuple(other)))


class ParsedFiles:
    """Archive lines, parsed once and aggregated by file, device and hour."""

    def __init__(self, lines: DataFrame) -> None:
        # Null out rejected lines so they group under a null device and are counted in the same pass.
        message = F.when(F.col("outcome") == GOOD, F.struct(*MESSAGE_COLUMNS)).alias(
            "message"
        )
        masked = (
            validate_lines(lines)
            .select("file_path", message)
            .select("file_path", "message.*")
        )
        self._with_rejected = materialize(hourly_summaries(masked, ["file_path"]))
        self.summaries = self._with_rejected.filter(F.isnotnull("device_id"))
        self.paths = self._with_rejected.select("file_path").distinct()

    def report(self, key: list[str]) -> LoadReport:
        """Count the valid lines, rejected lines and distinct values of `key`."""
        is_valid = F.isnotnull("device_id")
        line_counts = [
            F.zeroifnull(F.sum(F.when(condition, F.col("messages"))))
            for condition in (is_valid, ~is_valid)
        ]
        report = LoadReport(
            *self._with_rejected.agg(*line_counts, F.count_distinct(*key)).first()
        )
        log.info("read from the archive: %s", report)
        return report


class ArchiveLoader:
    """Keeps a target's `history` in sync with an archive. Completed archive files must be immutable.

    A device hour can span many files, and late-arriving lines land in later partitions. The target therefore also
    stores a summary per file, device and hour, and an hour's facts are always recomputed from all of its summaries.
    This makes loads idempotent and order-independent, and each load completes any work left by a failed one.

    If `replace_after` is set, hours loaded from another source are only replaced if they end after it. Naive
    datetimes are treated as UTC.
    """

    def __init__(
        self, spark: SparkSession, target: Target, replace_after: datetime | None = None
    ) -> None:
        self.spark = spark
        self.history = HourlyHistory(spark, target)
        self._replaceable = _ends_between(replace_after, None)
        summary_schema = f"file_path string, {HOUR_SUMMARY}, found_missing int"
        self._summaries = open_serving_table(
            spark, target, "archive_summaries", summary_schema
        )
        self._files = open_serving_table(
            spark, target, "archive_files", f"file_path string, {HOUR_END} timestamp"
        )

    def load_previous_hour(self, root: str, run_time: datetime) -> LoadReport:
        """Run the hourly load, reading only the archive partition for the hour before `run_time`."""
        return self.load_lines(read_previous_hour(self.spark, root, run_time))

    def load_lines(self, lines: DataFrame) -> LoadReport:
        """Upsert the hours covered by `lines`, which must consist of complete files.

        Late-arriving lines alone never replace an hour from another source, since they cover only part of it.
        """
        parsed = self._store_summaries(lines)
        *_, report = run_concurrently(
            self.spark,
            lambda: self._load_touched_hours(parsed),
            lambda: self._note_as_known(parsed),
            lambda: parsed.report(HOUR_KEY),
        )
        return report

    def load_backlog(self, root: str) -> None:
        """Run all pending hourly loads at once, upserting every archived hour after `replace_after`."""
        self._take_in_new_files(root)
        self._load(
            self._summaries.read().filter(self._replaceable), replacing=F.lit(True)
        )

    def catch_up(
        self, root: str, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Backfill archived hours missing from the table and return the inserted rows. No file is parsed twice.

        Hours from another source are never modified, even if stale; hours partially loaded by the hourly job are
        completed. `after` and `until` limit the backfill to hours ending in that range, in any archive partition.
        """
        self._take_in_new_files(root)
        last_row_id = self.history.last_row_id()
        self._load(
            self._summaries.read().filter(_ends_between(after, until)),
            replacing=F.lit(False),
        )
        return self.history.versions().filter(F.col("row_id") > last_row_id)

    def _take_in_new_files(self, root: str) -> None:
        for lines in read_new_lines(self.spark, root, known=self._files.read()):
            self._note_as_known(self._store_summaries(lines))

    def _store_summaries(self, lines: DataFrame) -> ParsedFiles:
        parsed = ParsedFiles(lines)
        existing = self.history.table.read_around(parsed.summaries).select(
            *HOUR_KEY, F.lit(0).alias("found_missing")
        )
        flagged = parsed.summaries.join(existing.distinct(), HOUR_KEY, "left").fillna(
            {"found_missing": 1}
        )
        self._summaries.append_new(flagged, FILE_KEY)
        return parsed

    def _note_as_known(self, parsed: ParsedFiles) -> None:
        """Mark files as processed. Backfills skip processed files, so their summaries must be stored first."""
        self._files.append_new(
            parsed.paths.withColumn(HOUR_END, _partition_end_time()), ["file_path"]
        )

    def _load_touched_hours(self, parsed: ParsedFiles) -> None:
        affected_summaries = self._summaries.read_around(parsed.summaries).join(
            parsed.summaries, HOUR_KEY, "semi"
        )
        self._load(
            affected_summaries,
            replacing=self._replaceable & (F.col("filed_on_time") > 0),
        )

    def _load(self, summaries: DataFrame, replacing: Column) -> None:
        on_time = (F.col(HOUR_END) == _partition_end_time()).cast("int")
        hours = merge_summaries(
            summaries.withColumn("filed_on_time", on_time).drop("file_path")
        )
        self.history.revise(
            summaries_to_facts(hours.filter((F.col("found_missing") > 0) | replacing))
        )


def _partition_end_time() -> Column:
    return add_micros(
        F.coalesce(parse_partition_hour(), timestamp_literal(0)), MICROS_PER_HOUR
    )


def _ends_between(after: datetime | None, until: datetime | None) -> Column:
    def ends_after(cutoff: datetime) -> Column:
        return F.col(HOUR_END) > (
            cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
        )

    return (ends_after(after) if after else F.lit(True)) & (
        ~ends_after(until) if until else F.lit(True)
    )
