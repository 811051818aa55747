"""Upsert hourly facts into a serving table with exactly one row per device and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.facts import hourly_facts
from gustline.operators.history import get_latest_hours
from gustline.schemas import HOUR_KEY, HOURLY_FACTS
from gustline.sources.parquet_table import ParquetTable
from gustline.sources.serving import open_hourly_table


def get_merged_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the merged table. `merge_action` marks each row as kept from the initial load, updated or inserted."""
    return open_hourly_table(spark, path, f"{HOURLY_FACTS}, merge_action string")


def init_from_history(history: DataFrame, table: ParquetTable) -> None:
    """Initialize the table with the latest version of each hour in an append-only history."""
    table.replace_partitions(
        get_latest_hours(history).withColumn("merge_action", F.lit("kept"))
    )


def merge_messages(messages: DataFrame, table: ParquetTable) -> None:
    """Upsert the hours covered by `messages`, rewriting only the affected daily partitions."""
    table.merge(hourly_facts(messages), _upsert_hours)


def _upsert_hours(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    in_initial_load = F.col("merge_action").isin("kept", "updated")
    upserts = fresh.join(
        stored.select(*HOUR_KEY, "merge_action"), HOUR_KEY, "left"
    ).withColumn(
        "merge_action", F.when(in_initial_load, "updated").otherwise("inserted")
    )
    return stored.join(fresh, HOUR_KEY, "anti").unionByName(upserts)
