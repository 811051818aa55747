"""Replay historical data through a streaming job that requires ordered input, one chunk (delivery) at a time."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gustline.sources.folders import Location, ScratchSpace
from gustline.streaming.job import StreamJob

ROWS_PER_DELIVERY = 2_000_000_000
MAX_DELIVERIES = 512

Job = TypeVar("Job", bound=StreamJob)


@dataclass(frozen=True)
class Feed:
    """Historical rows and the timestamp or integer column that defines their original arrival order."""

    rows: DataFrame
    arrival: str

    def position(self) -> Column:
        """Return the arrival column as a number, converting timestamps to epoch microseconds."""
        is_timestamp = isinstance(
            self.rows.schema[self.arrival].dataType, TimestampType
        )
        return F.unix_micros(self.arrival) if is_timestamp else F.col(self.arrival)


def compute_delivery_boundaries(*feeds: Feed, at_least: int) -> list[int]:
    """Return the inclusive upper bounds of roughly equal-sized deliveries, omitting the last delivery's bound.

    The delivery count can exceed `at_least` for large feeds, or fall below it if many rows share a position.
    """
    positions_df = reduce(
        DataFrame.union,
        (feed.rows.select(feed.position().alias("at")) for feed in feeds),
    )
    num_deliveries = min(
        max(at_least, math.ceil(positions_df.count() / ROWS_PER_DELIVERY)),
        MAX_DELIVERIES,
    )
    quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = (
        quantiles
        and positions_df.agg(
            F.percentile_approx("at", quantiles, 100 * num_deliveries)
        ).first()[0]
    )
    return sorted(set(boundaries or []))


def replay_in_order(job: Job, *feeds: Feed, min_deliveries: int = 2) -> Job:
    """Replay feeds through a new job in arrival order, which a table's files do not preserve.

    Each feed is staged in one parallel write, partitioned by delivery. Deliveries are then moved into the job's
    input directories one at a time. After each, the job resumes from its checkpoint and processes the new data.
    """
    boundaries = compute_delivery_boundaries(*feeds, at_least=min_deliveries)
    scratch = ScratchSpace()
    staging_dir = scratch.claim(Location(job.spark, job.root) / "feeds")
    feed_dirs = [staging_dir / str(index) for index in range(len(feeds))]
    streams = [
        _stage_deliveries(feed, boundaries, feed_dir)
        for feed, feed_dir in zip(feeds, feed_dirs, strict=True)
    ]
    for delivery_id in range(len(boundaries) + 1):
        for feed_dir in feed_dirs:
            delivery_dir = feed_dir / "waiting" / f"delivery={delivery_id}"
            if delivery_dir.exists():
                delivery_dir.move_to(feed_dir / "inbox" / str(delivery_id))
        job.catch_up(*streams)
    scratch.release(staging_dir)
    return job


def _stage_deliveries(
    feed: Feed, boundaries: list[int], feed_dir: Location
) -> DataFrame:
    """Stage a feed's deliveries and return a stream over its initially empty input directory."""
    deliveries_df = feed.rows.withColumn(
        "delivery", _count_boundaries_before(feed.position(), boundaries)
    )
    deliveries_df.write.partitionBy("delivery").parquet((feed_dir / "waiting").path)
    input_dir = feed_dir / "inbox"
    input_dir.make_folder()
    return (
        feed_dir.spark.readStream.schema(feed.rows.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir.path)
    )


def _count_boundaries_before(
    position: Column, boundaries: list[int], offset: int = 0
) -> Column:
    """Count the sorted boundaries that are less than `position`, using binary search."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_count = _count_boundaries_before(
        position, boundaries[mid + 1 :], offset + mid + 1
    )
    return F.when(position > boundaries[mid], upper_count).otherwise(
        _count_boundaries_before(position, boundaries[:mid], offset)
    )
