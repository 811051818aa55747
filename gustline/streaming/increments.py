"""Incrementally updated tables whose cost per micro-batch is roughly proportional to the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gustline.functions.clock import MICROS_PER_MINUTE
from gustline.operators.spans import build_time_range_filter
from gustline.sources.folders import Location, ScratchSpace
from gustline.sources.parquet_table import BATCH_COLUMN, ParquetTable
from gustline.sources.tables import empty_table
from gustline.workspace import cached

# Compact a partition once its later parts together are as large as the first, within these bounds on part count.
MIN_PARTS = 8
MAX_PARTS = 128

_WHOLE = "-whole"


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table with one row per `key`, partitioned by the timestamp `time`. Duplicates must have the same `time`."""

    table: ParquetTable
    time: str
    key: Column

    def unseen(
        self, df: DataFrame, batch_id: int, times: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key was not stored by an earlier micro-batch, scanning only nearby time ranges.

        `times` is an optional DataFrame with the same timestamps as `df` that is cheaper to compute.
        """
        if batch_id == 0:
            return df
        times = df if times is None else times
        existing_df = self.table.read(
            self.table.partitions_of(times), before_batch=batch_id
        )
        keys_df = existing_df.filter(
            build_time_range_filter(times, self.time, 5 * MICROS_PER_MINUTE)
        ).select(self.key.alias("_seen"))
        return df.join(keys_df, self.key == keys_df["_seen"], "anti")


class SummaryTable:
    """A merge-on-read table to which each micro-batch appends its partial aggregates as a new part.

    `merge` reduces the summaries to one row per key, which gives reads upsert semantics. Micro-batches also
    periodically compact a partition into a single part. Compaction is deferred until the later parts are as
    large as the first, which limits write amplification to a constant factor.
    """

    def __init__(
        self, table: ParquetTable, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = table
        self.merge = merge
        self._scratch = ScratchSpace()
        self._outdated: list[Location] = []
        self._outdated_by = -1

    def upsert(self, summaries_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's summaries. Retrying a batch overwrites the previous attempt."""
        self._release_outdated(batch_id)
        with cached(summaries_df):
            parts_by_partition = {
                value: self._parts(value, batch_id)
                for value in self.table.partitions_of(summaries_df)
            }
            to_compact = {
                value: parts
                for value, parts in parts_by_partition.items()
                if _should_compact(parts)
            }
            for value in parts_by_partition:
                self._scratch.claim(
                    self._partition(value)
                    / f"{BATCH_COLUMN}={batch_id}{_WHOLE * (value in to_compact)}"
                )
            self.table.write_batch(
                summaries_df.filter(~self.table.holds(to_compact)), batch_id
            )
            if to_compact:
                outdated_parts = [
                    part for parts in to_compact.values() for part in parts
                ]
                combined_df = self._read(outdated_parts).unionByName(
                    summaries_df.filter(self.table.holds(to_compact))
                )
                self.table.write_batch(self.merge(combined_df), f"{batch_id}{_WHOLE}")
                self._outdated, self._outdated_by = outdated_parts, batch_id

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return one summary per key, optionally restricted to the given partitions."""
        part_groups = [
            self._parts(value)
            for value in (self.table.partitions() if partitions is None else partitions)
        ]
        df = self._read([part for parts in part_groups for part in parts])
        return self.merge(df) if any(len(parts) > 1 for parts in part_groups) else df

    def _release_outdated(self, batch_id: int) -> None:
        """Delete the parts this run wrote and compacted, once the compacting micro-batch has committed."""
        while batch_id > self._outdated_by and self._outdated:
            self._scratch.release(self._outdated.pop())

    def _partition(self, value: str) -> Location:
        return Location(self.table.spark, self.table.folder(value))

    def _parts(self, value: str, before_batch: float = float("inf")) -> list[Location]:
        """List a partition's active directories: the latest compacted part and all subsequent parts."""
        names = (
            name
            for name in self._partition(value).names()
            if name.startswith(f"{BATCH_COLUMN}=")
        )
        names_by_batch = {
            int(name.removeprefix(f"{BATCH_COLUMN}=").removesuffix(_WHOLE)): name
            for name in names
        }
        sorted_names = [
            name
            for batch_id, name in sorted(names_by_batch.items())
            if batch_id < before_batch
        ]
        last_compacted = max(
            (index for index, name in enumerate(sorted_names) if name.endswith(_WHOLE)),
            default=0,
        )
        return [self._partition(value) / name for name in sorted_names[last_compacted:]]

    def _read(self, parts: list[Location]) -> DataFrame:
        spark = self.table.spark
        schema = self.table.schema
        paths = [part.path for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )


def _should_compact(parts: list[Location]) -> bool:
    if len(parts) < MIN_PARTS:
        return False
    return (
        len(parts) >= MAX_PARTS
        or sum(part.size() for part in parts[1:]) >= parts[0].size()
    )
