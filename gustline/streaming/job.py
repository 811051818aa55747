"""Base classes for streaming jobs, covering the query lifecycle and the layout of checkpoints and outputs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gustline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    utc_day,
    utc_hour_text,
)
from gustline.functions.columns import ColumnOrName
from gustline.sources.folders import Location, ScratchSpace
from gustline.sources.parquet_table import ParquetTable
from gustline.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    MAX_BYTES_PER_BATCH,
    empty_table,
)
from gustline.streaming.increments import DeduplicatedTable, SummaryTable

Period = Literal["day", "hour"]
_PERIODS = {"day": (utc_day, MICROS_PER_DAY), "hour": (utc_hour_text, MICROS_PER_HOUR)}


class RunningJob:
    """A handle to a job's active queries. As a context manager, it stops them all on exit."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        self.on_stop = ExitStack()

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def stop(self) -> None:
        """Stop all queries. A restarted job resumes from its checkpoints."""
        with self.on_stop:
            for query in self.queries:
                query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


class StreamJob(ABC):
    """A streaming job that stores everything it needs to resume under `root`.

    `partition_by` sets the partition granularity of its tables. Each micro-batch adds files that later
    batches have to list, so use 'hour' for frequent triggers and 'day' for backfills.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Period = "day"
    ) -> None:
        self.spark = spark
        self.root = root
        self.period_of, self.period_length = _PERIODS[partition_by]

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to be started."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> RunningJob:
        """Start all queries with the trigger interval `every`, such as '1 minute', or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        running_job = RunningJob()
        try:
            for name, sink in self.sinks(*streams).items():
                writer = sink.option(
                    "checkpointLocation", f"{self.root}/checkpoints/{name}"
                )
                running_job.queries.append(writer.trigger(**trigger).start())
        except BaseException:
            running_job.stop()
            raise
        return running_job

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        with self.start(*streams) as running_job:
            running_job.wait()
        return self

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Run indefinitely with the trigger interval `every`. If it is omitted, process available data and stop."""
        if every is None:
            self.catch_up(*streams)
            return
        with self.start(*streams, every=every) as running_job:
            running_job.wait()

    def table(self, name: str, schema: str, time_col: ColumnOrName) -> ParquetTable:
        """Define a table under `root`, partitioned by the day or hour of `time_col`."""
        return ParquetTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            "period",
            self.period_of(time_col),
        )

    def first_copies(
        self, name: str, schema: str, time_col: str, key: Column
    ) -> DeduplicatedTable:
        """Define a table that is deduplicated on `key`."""
        return DeduplicatedTable(
            replace(self.table(name, schema, time_col), sort_by=[time_col]),
            time_col,
            key,
        )

    def summary_table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        time_col: ColumnOrName | None = None,
    ) -> SummaryTable:
        """Define a summary table. Without `time_col`, it has a single partition with any number of files."""
        period = F.lit("all") if time_col is None else self.period_of(time_col)
        return SummaryTable(
            ParquetTable(self.spark, f"{self.root}/{name}", schema, "period", period),
            merge,
        )

    def file_sink(
        self, name: str, df: DataFrame, time_col: ColumnOrName, clustered: bool = False
    ) -> DataStreamWriter:
        """Configure Spark's exactly-once Parquet sink to write few files per period of `time_col`.

        Set `clustered` to skip the shuffle when each task's rows already span only a few periods.
        """
        with_period_df = df.withColumn("period", self.period_of(time_col))
        writer = (
            with_period_df if clustered else with_period_df.hint("rebalance", "period")
        ).writeStream
        return (
            writer.format("parquet")
            .partitionBy("period")
            .option("path", f"{self.root}/{name}")
        )

    def follow_file_sink(self, name: str, schema: str) -> DataFrame:
        """Stream the committed rows of a `file_sink` for a downstream job. The sink must have been started."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return (
            reader.schema(f"{schema}, period string")
            .parquet(f"{self.root}/{name}")
            .drop("period")
        )

    def read_file_sink(self, name: str, schema: str) -> DataFrame:
        """Read the committed rows of a `file_sink`, including `period` as a string column."""
        path = f"{self.root}/{name}"
        full_schema = f"{schema}, period string"
        if not Location(self.spark, path).exists():
            return empty_table(self.spark, full_schema)
        return self.spark.read.schema(full_schema).parquet(path)


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators via `foreachBatch`.

    Spark's stateful operators send all rows for a key to one task, and its watermarks drop late
    rows. Neither is acceptable for these jobs, so they store state in their own tables.
    """

    def events(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream passed to `process` from the job's inputs."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. After a failure, Spark retries with the same rows and batch ID."""

    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": self.events(*streams).writeStream.foreachBatch(self.process)}


class Snapshots:
    """A small state table, such as one row per device, versioned by micro-batch.

    Batch N reads snapshot N-1 and writes snapshot N, so a retried batch starts from the same state.
    Outdated snapshots are removed by the run that wrote them.
    """

    COMPLETE = "_COMPLETE"

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = Location(spark, path)
        self._nothing = empty_table(spark, schema)
        self._scratch = ScratchSpace()

    def before(self, batch_id: int) -> DataFrame:
        """Return the state at the start of the given micro-batch."""
        if batch_id == 0:
            return self._nothing
        return self._folder.spark.read.schema(self._nothing.schema).parquet(
            self._after(batch_id - 1).path
        )

    def latest(self) -> DataFrame:
        """Return the latest complete snapshot."""
        for batch_id in sorted(map(int, self._folder.names()), reverse=True):
            if (self._after(batch_id) / self.COMPLETE).exists():
                return self.before(batch_id + 1)
        return self._nothing

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save the state at the end of the given micro-batch."""
        snapshot = self._scratch.claim(self._after(batch_id))
        if not (snapshot / self.COMPLETE).exists():
            state_df.select(self._nothing.columns).write.mode("overwrite").parquet(
                snapshot.path
            )
            (snapshot / self.COMPLETE).touch()
        self._scratch.release(self._after(batch_id - 3))

    def _after(self, batch_id: int) -> Location:
        return self._folder / str(batch_id)
