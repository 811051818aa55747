"""Write time-partitioned streaming output without a shuffle or sort when the input file layout allows it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, period_index
from gustline.functions.columns import ColumnOrName

MAX_OPEN_FILES = 100
ROWS_PER_EXTRA_FILE = 10_000
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def is_clustered(df: DataFrame, time: ColumnOrName) -> bool:
    """Return whether `df` can be written to hourly partitions of `time` without a shuffle. Scans only that column.

    This requires balanced load across cores, a limited number of hours per task, and few small output files.
    """
    task_hours = df.select(
        F.spark_partition_id().alias("task"),
        period_index(time, MICROS_PER_HOUR).alias("hour"),
    )
    task_window = Window.partitionBy("task")
    total_rows = F.sum("count")
    rows_per_file = task_hours.groupBy("task", "hour").count()
    task_stats = rows_per_file.withColumns(
        {
            "task_rows": total_rows.over(task_window),
            "task_hours": F.count("*").over(task_window),
        }
    )
    is_balanced = (
        F.max("task_rows")
        <= 2 * total_rows / df.sparkSession.sparkContext.defaultParallelism
    )
    within_open_file_limit = F.max("task_hours") < MAX_OPEN_FILES
    within_file_count_limit = (
        F.count("*") <= 2 * F.count_distinct("hour") + total_rows / ROWS_PER_EXTRA_FILE
    )
    return bool(
        task_stats.agg(
            is_balanced & within_open_file_limit & within_file_count_limit
        ).first()[0]
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per output partition instead of sorting and spilling rows.

    File sinks have no option for this and read the session config on every batch. An existing limit is preserved.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)
