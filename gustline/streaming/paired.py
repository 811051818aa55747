"""Event-time alignment of readings and commands when a backlog is split into micro-batches.

Spark limits each source by bytes independently, so one can run ahead of the other in event time. A paired job
tracks the progress of each source and treats a timestamp as final only after both have passed it.
"""

import uuid
from abc import abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import timestamp_literal
from gustline.sources.folders import Location
from gustline.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, create_single_row_table
from gustline.streaming.job import MicroBatchJob, Period, RunningJob, Snapshots
from gustline.workspace import cached

_NOTICE_SCHEMA = "commands_at bigint"


class PairedStreamJob(MicroBatchJob):
    """A job that consumes readings and commands arriving together in event-time order.

    Commands are sparse, so readings cannot always wait for a later one. The command watermark also advances when
    no commands are left to read: at the end of `catch_up`, and in a running job whenever a micro-batch has none.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        super().__init__(spark, root, partition_by)
        self._progress = Snapshots(
            spark, f"{root}/progress", "readings_at bigint, commands_at bigint"
        )
        self._notices = Location(spark, f"{root}/notices")
        self._keeps_running = False

    @abstractmethod
    def paired_events(
        self, readings_df: DataFrame, commands_df: DataFrame
    ) -> DataFrame:
        """Return the relevant readings and commands in the format produced by `build_switch_events`."""

    @abstractmethod
    def process_until(
        self, events_df: DataFrame, batch_id: int, watermark: Column
    ) -> None:
        """Process a micro-batch, given that all commands before the `watermark` timestamp have arrived.

        Future readings may be up to one microsecond earlier. The watermark is null until both sources have progressed.
        """

    def start(self, *streams: DataFrame, every: str | None = None) -> RunningJob:
        self._keeps_running = every is not None
        return super().start(*streams, every=every)

    def catch_up(self, *streams: DataFrame) -> Self:
        super().catch_up(*streams)
        pending = (
            self._progress.latest()
            .filter("readings_at >= coalesce(commands_at, readings_at)")
            .first()
        )
        if pending:
            # Send the watermark update as its own micro-batch, so it is applied exactly once like any other.
            watermark_df = create_single_row_table(
                self.spark, _NOTICE_SCHEMA, [pending.readings_at + 1]
            )
            watermark_df.write.parquet((self._notices / uuid.uuid4().hex).path)
            super().catch_up(*streams)
        return self

    def events(self, readings_df: DataFrame, commands_df: DataFrame) -> DataFrame:
        self._notices.make_folder()
        reader = self.spark.readStream.schema(_NOTICE_SCHEMA).options(
            recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
        )
        progress_df = commands_df.select(
            F.unix_micros("ts").alias("commands_at")
        ).union(reader.parquet(self._notices.path))
        return self.paired_events(readings_df, commands_df).unionByName(
            progress_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            readings_at, commands_at = self._advance(batch_df, batch_id)
            watermark = (
                None
                if None in (readings_at, commands_at)
                else min(readings_at + 1, commands_at)
            )
            self.process_until(
                batch_df.filter(F.isnull("commands_at")).drop("commands_at"),
                batch_id,
                timestamp_literal(watermark),
            )

    def _advance(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Save and return the watermark of each source. A retried batch keeps the values already saved."""
        reading_time = F.when(F.col("is_reading"), F.unix_micros("idx")).alias(
            "readings_at"
        )
        progress_df = batch_df.select(
            reading_time, "commands_at", F.col("commands_at").alias("fresh")
        )
        readings_at = F.max("readings_at")
        commands_at = F.max("commands_at")
        if self._keeps_running:
            commands_at = F.greatest(
                commands_at, F.when(F.count("fresh") == 0, readings_at + 1)
            )
        combined_df = progress_df.unionByName(
            self._progress.before(batch_id), allowMissingColumns=True
        )
        self._progress.save(
            combined_df.agg(
                readings_at.alias("readings_at"), commands_at.alias("commands_at")
            ),
            batch_id,
        )
        return self._progress.before(batch_id + 1).first()
