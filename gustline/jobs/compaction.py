"""Compact the archive's small JSON files into a typed Parquet table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day
from gustline.operators.lines import MESSAGE_COLUMNS, extract_valid_messages
from gustline.schemas import ARCHIVED_MESSAGE
from gustline.sources.archive import read_lines
from gustline.sources.parquet_table import ParquetTable
from gustline.workspace import cached


class CompactionError(RuntimeError):
    """Raised when the compacted table's record counts do not match the source archive."""


def compact_archive(spark: SparkSession, archive_root: str, path: str) -> ParquetTable:
    """Deduplicate archived messages and write them partitioned by UTC day, with occurrence counts in `copies`.

    Each day found overwrites its partition, so `archive_root` must contain all files for those days, including
    late arrivals. The archive is not modified. Valid lines are counted before deduplication and reconciled
    against the written table.
    """
    table = ParquetTable(
        spark,
        path,
        f"utc_day date, {ARCHIVED_MESSAGE}, copies bigint",
        "utc_day",
        F.col("utc_day"),
    )
    day = utc_day("enqueued_utc").alias("utc_day")
    valid_df = extract_valid_messages(read_lines(spark, archive_root)).select(
        day, *MESSAGE_COLUMNS
    )
    with cached(valid_df):
        expected = _count_by_day(valid_df, F.count("*"))
        table.replace_partitions(
            valid_df.groupBy(valid_df.columns).agg(F.count("*").alias("copies"))
        )
    actual = _count_by_day(table.read(list(expected)), F.sum("copies"))
    if actual != expected:
        raise CompactionError(
            f"the archive has {expected} good lines per day, but the table accounts for {actual}"
        )
    return table


def _count_by_day(df: DataFrame, count_expr: Column) -> dict[str, int]:
    return {
        day.isoformat(): count
        for day, count in df.groupBy("utc_day").agg(count_expr).collect()
    }
