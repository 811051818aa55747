"""Validate hub messages and route them to a clean table or a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day
from gustline.operators.validation import SensorLimits, with_faults
from gustline.schemas import TABLES
from gustline.sources.parquet_table import ParquetTable


def quarantine_invalid_messages(
    hub_messages: DataFrame,
    clean_path: str,
    quarantine_path: str,
    limits: SensorLimits = SensorLimits(),
) -> DataFrame:
    """Write valid messages to the clean table, and invalid ones with their faults to the quarantine table.

    Messages are stored unmodified. Those already in a table are skipped, so overlapping inputs and reruns create
    no duplicates. Returns the validation result of every message in both tables.
    """
    spark = hub_messages.sparkSession
    day = utc_day("enqueued_utc")
    clean = ParquetTable(spark, clean_path, TABLES["hub_messages"], "utc_day", day)
    quarantine = ParquetTable(
        spark, quarantine_path, f"{clean.schema}, faults string", "utc_day", day
    )
    validated = with_faults(hub_messages, limits)
    clean.append_new(validated.filter("accepted").distinct(), ["hub_seq"])
    quarantine.append_new(validated.filter(~F.col("accepted")).distinct(), ["hub_seq"])
    results = (
        clean.read().withColumn("faults", F.lit("")).unionByName(quarantine.read())
    )
    return results.select(
        "hub_seq", "device_id", "faults", (F.col("faults") == "").alias("accepted")
    )
