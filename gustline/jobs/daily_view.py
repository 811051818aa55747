"""Materialized view of aggregates per device and local day, refreshed incrementally from the append-only history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, local_day_of_hour
from gustline.operators.history import by_device
from gustline.operators.periods import weather_extremes, total_rainfall
from gustline.operators.spans import build_time_range_filter
from gustline.schemas import HOUR_KEY
from gustline.sources.folders import Location
from gustline.sources.parquet_table import ParquetTable
from gustline.workspace import cached, materialize

DAILY_VIEW_SCHEMA = """
    device_id string, local_day date, hours bigint, rainfall decimal(18,1),
    temp_min double, temp_max double, wind_gust_max double"""

_PARTITIONED_HOURS_SCHEMA = """
    filed_under date, device_id string, enq_utctime timestamp, row_id bigint, local_day date,
    rainfall_hour decimal(10,1), temp_min double, temp_max double, wind_gust_max double"""
_VERSION_COLUMNS = [
    "row_id",
    "local_day",
    "rainfall_hour",
    "temp_min",
    "temp_max",
    "wind_gust_max",
]


class DailyView:
    """Daily aggregate table, partitioned by local day, with a `row_id` high-water mark.

    The history is partitioned by UTC time, so one local day from a device with an unset clock can span the whole
    table. The view therefore also stores its hourly inputs by local day, so a refresh reads only affected days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(
            spark, path, DAILY_VIEW_SCHEMA, "local_day", F.col("local_day")
        )
        self._hours = ParquetTable(
            spark,
            f"{path}/_hours",
            _PARTITIONED_HOURS_SCHEMA,
            "filed_under",
            F.col("filed_under"),
        )
        self._progress = Location(spark, path) / "_applied"

    def last_applied(self) -> int | None:
        """Return the highest `row_id` applied to the view, or None if there is none."""
        return max(map(int, self._progress.names()), default=None)

    def refresh(self, history_df: DataFrame) -> list[date]:
        """Apply new rows from `history_df` and return the days that were rewritten.

        Affected days are fully recomputed from their hourly rows, since a reload may retract a min or max or move
        an hour to another day. This also makes an interrupted refresh safe to retry.
        """
        last_applied_id = self.last_applied()
        if last_applied_id is None:
            changed_df = by_device(history_df)
        else:
            changed_df = _get_all_versions(
                history_df, history_df.filter(F.col("row_id") > last_applied_id)
            )
        # Write the latest version to every day partition the hour has belonged to, superseding older versions there.
        by_hour = changed_df.withColumn("local_day", local_day_of_hour()).groupBy(
            HOUR_KEY
        )
        updates_df = by_hour.agg(
            F.collect_set("local_day").alias("filed_under"), *_latest_version_aggs()
        )
        updates_df = materialize(
            updates_df.withColumn("filed_under", F.explode_outer("filed_under"))
        )
        max_row_id, days = updates_df.agg(
            F.max("row_id"), F.sort_array(F.collect_set("filed_under"))
        ).first()
        if days:
            affected_days = list(map(str, days))
            self._rewrite(
                affected_days,
                self._file(
                    updates_df.filter(F.isnotnull("filed_under")), affected_days
                ),
            )
        if max_row_id is not None:
            (self._progress / str(max_row_id)).touch()
        return days

    def read(self) -> DataFrame:
        """Read the daily aggregates."""
        return self.table.read()

    def _file(self, updates_df: DataFrame, days: list[str]) -> DataFrame:
        """Append hourly updates and return all current rows for `days`, reading back only pre-existing partitions."""
        existing_days = sorted(set(self._hours.partitions()).intersection(days))
        self._hours.append(updates_df)
        if not existing_days:
            return updates_df
        merged_df = (
            by_device(self._hours.read(existing_days))
            .groupBy("filed_under", *HOUR_KEY)
            .agg(*_latest_version_aggs())
        )
        return merged_df.unionByName(
            updates_df.filter(~self._hours.holds(existing_days))
        )

    def _rewrite(self, days: list[str], current_df: DataFrame) -> None:
        by_day = current_df.filter("local_day = filed_under").groupBy(
            "device_id", "local_day"
        )
        daily_df = by_day.agg(
            F.count("*").alias("hours"), total_rainfall(), *weather_extremes()
        )
        existing_days = set(self.table.partitions()).intersection(days)
        with cached(daily_df):
            # Writing to the view's directory invalidates the cache because the hourly table is nested under it.
            days_to_clear = existing_days.difference(self.table.partitions_of(daily_df))
            self.table.replace_partitions(daily_df)
        for day in days_to_clear:
            self.table.empty_partition(day)


def _get_all_versions(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return all historical versions of the device hours in `new_df`."""
    return history_df.filter(
        build_time_range_filter(new_df, "enq_utctime", MICROS_PER_HOUR)
    ).join(new_df.select(HOUR_KEY).distinct(), HOUR_KEY, "semi")


def _latest_version_aggs() -> list[Column]:
    return [F.max_by(name, "row_id").alias(name) for name in _VERSION_COLUMNS]
