"""CSV export of hourly facts, partitioned by month, in a dialect that round-trips every device ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day_of_hour
from gustline.schemas import FACT_FIELDS, HOURLY_FACTS
from gustline.sources.tables import GZIP_OPTIONS

# Escape quotes by doubling them (RFC 4180), preserve whitespace, and use UTC timestamps.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_monthly_csv(
    hourly_facts: DataFrame, root: str, clustered: bool = False, gzipped: bool = False
) -> None:
    """Write one `export_month=yyyy-MM` partition per UTC month, overwriting the months present in `hourly_facts`.

    Set `clustered` to skip the shuffle when the input is already clustered by time.
    """
    month = F.substring(utc_day_of_hour().cast("string"), 1, 7)
    # Rebalance by day to limit the file count while still writing each month in parallel.
    clustered_df = (
        hourly_facts
        if clustered
        else hourly_facts.withColumn("_day", utc_day_of_hour()).hint(
            "rebalance", "_day"
        )
    )
    writer = clustered_df.select(
        *FACT_FIELDS, month.alias("export_month")
    ).write.partitionBy("export_month")
    options = CSV_DIALECT | (GZIP_OPTIONS if gzipped else {})
    writer.mode("overwrite").options(partitionOverwriteMode="dynamic", **options).csv(
        root
    )


def read_monthly_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read a CSV export, including its `export_month` partition column."""
    reader = spark.read.schema(f"{HOURLY_FACTS}, export_month string").options(
        multiLine=True, **CSV_DIALECT
    )
    # The CSV reader parses an empty ID as null. IDs are never null, so restore the empty string.
    return (
        reader.csv(root).fillna({"device_id": ""}).select("export_month", *FACT_FIELDS)
    )
