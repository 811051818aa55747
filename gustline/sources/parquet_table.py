"""Plain partitioned Parquet tables with idempotent writes."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gustline.sources.folders import Location, ScratchSpace
from gustline.sources.tables import column_names, empty_table
from gustline.workspace import cached

BATCH_COLUMN = "batch"
STAGING_DIR = "_staging"
READY_MARKER = "_READY"
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table partitioned by a single column that any reader can use for partition pruning.

    `partition_value` computes each row's partition, such as its UTC date, and must never be null. Writes
    list, read and overwrite only the affected partitions. Concurrent writers are not supported.
    Files are sorted by `sort_by`, so filters on those columns can skip most Parquet pages.
    Set `clustered` to skip the write shuffle when each task's rows already span only a few partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_name: str
    partition_value: Column
    sort_by: Sequence[str] = ()
    clustered: bool = False

    def partitions(self) -> list[str]:
        """Return the existing partition values in sorted order."""
        prefix = f"{self.partition_name}="
        return [
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. These are periods or buckets, so cardinality is bounded."""
        values_df = df.select(self.partition_value.alias("value")).distinct()
        return [
            row.value
            for row in values_df.select(F.col("value").cast("string")).collect()
        ]

    def holds(self, partitions: Sequence[str]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        return self.partition_value.cast("string").isin(list(partitions))

    def read(
        self, partitions: Sequence[str] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given partitions or to earlier micro-batches.

        Partitions affected by an interrupted merge are read from its staging directory.
        """
        existing = set(self.partitions())
        selected = existing if partitions is None else existing.intersection(partitions)
        pending_df = empty_table(self.spark, self.schema)
        for staged_df in map(self._staged_rows, self._unpublished()):
            selected = selected.difference(self.partitions_of(staged_df))
            pending_df = pending_df.union(
                staged_df
                if partitions is None
                else staged_df.filter(self.holds(partitions))
            )
        if not selected:
            return pending_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        published_df = (
            reader.parquet(self.path)
            if selected == existing
            else reader.parquet(*map(self.folder, selected))
        )
        if before_batch is not None and BATCH_COLUMN in published_df.columns:
            published_df = published_df.filter(F.col(BATCH_COLUMN) < before_batch)
        return published_df.select(pending_df.columns).union(pending_df)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `df`."""
        return self.read(self.partitions_of(df) if self.partitions() else None)

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column using only Parquet footer statistics."""
        if not self.partitions():
            return None
        pushdown_session = self.spark.newSession()
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return (
            pushdown_session.read.schema(self.schema)
            .parquet(self.path)
            .agg(F.max(column))
            .first()[0]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, key: list[str]) -> None:
        """Append rows whose key is not yet in the table, so a retry writes only the missing rows.

        `df` may be evaluated twice: once to collect its partition values and once for the write.
        """
        # The anti join against existing keys can shuffle the rows, which breaks their clustering.
        table = (
            replace(self, clustered=False)
            if self.clustered and self.partitions()
            else self
        )
        table.append(df.join(self.read_around(df).select(key).distinct(), key, "anti"))

    def write_batch(self, df: DataFrame, batch_id: int | str) -> None:
        """Write a micro-batch to its own subpartitions, which a retry of that batch overwrites."""
        _with_dynamic_overwrite(
            self._writer(df, **{BATCH_COLUMN: F.lit(batch_id)})
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`."""
        _with_dynamic_overwrite(self._writer(df)).parquet(self.path)

    def empty_partition(self, value: str) -> None:
        """Truncate a partition, which the dynamic overwrite in `replace_partitions` cannot do."""
        empty_df = empty_table(self.spark, self.schema).drop(self.partition_name)
        empty_df.write.mode("overwrite").parquet(self.folder(value))

    def upsert(self, changes: DataFrame, key: list[str]) -> None:
        """Upsert `changes` by `key`, replacing matching rows and inserting the rest."""
        self.merge(
            changes,
            lambda existing, updates: existing.join(updates, key, "anti").unionByName(
                updates
            ),
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `changes` with `merge_fn(existing rows, changes)`.

        Spark deletes a partition before replacing it, so the merged data is fully staged first.
        If the job fails during the overwrite, the next merge recovers from the staged copy.
        """
        self.recover()
        with cached(changes):
            affected_partitions = self.partitions_of(changes)
            merged = merge_fn(self.read(affected_partitions), changes)
            if set(affected_partitions).isdisjoint(self.partitions()):
                self.replace_partitions(merged)
                return
            scratch = ScratchSpace()
            staging_dir = scratch.claim(self._root / STAGING_DIR / uuid.uuid4().hex)
            merged.write.parquet(staging_dir.path)
        scratch.claim(staging_dir / READY_MARKER).touch()
        self._publish(staging_dir)
        scratch.release(staging_dir / READY_MARKER)
        scratch.release(staging_dir)

    def recover(self) -> None:
        """Finish a merge that an earlier run staged but did not complete."""
        for staging_dir in self._unpublished():
            self._publish(staging_dir)
            (staging_dir / PUBLISHED_MARKER).touch()

    def folder(self, value: str) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.partition_name}={value}"

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _unpublished(self) -> list[Location]:
        staging_dirs = (
            self._root / STAGING_DIR / name
            for name in (self._root / STAGING_DIR).names()
        )
        return [
            path
            for path in staging_dirs
            if (path / READY_MARKER).exists() and not (path / PUBLISHED_MARKER).exists()
        ]

    def _staged_rows(self, staging_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def _publish(self, staging_dir: Location) -> None:
        self.replace_partitions(self._staged_rows(staging_dir))

    def _writer(self, df: DataFrame, **subpartitions: Column) -> DataFrameWriter:
        """Build a writer that produces few files per partition. Rebalancing splits skewed partitions."""
        output_df = df.select(column_names(self.schema)).withColumn(
            self.partition_name, self.partition_value
        )
        clustered_df = (
            output_df
            if self.clustered
            else output_df.hint("rebalance", self.partition_name)
        )
        partition_cols = [self.partition_name, *subpartitions]
        return (
            clustered_df.withColumns(subpartitions)
            .sortWithinPartitions(*partition_cols, *self.sort_by)
            .write.partitionBy(partition_cols)
        )


def _with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
