"""Input tables, each stored as a `<name>.parquet` file or directory within a single data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.schemas import TABLES

MAX_BYTES_PER_BATCH = 256 * 2**30

# By default, a file stream ignores files over a week older than the latest, which can skip copied or restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Write options for text formats. Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        spark.read.schema(TABLES[name])
        .parquet(table_path(data_dir, name))
        .select(column_names(TABLES[name]))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream an input table as its files arrive, with a soft limit of `max_bytes` per micro-batch."""
    # A file stream rejects the path of a single file, but accepts a glob pattern that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLES[name])
        .options(maxBytesPerTrigger=max_bytes, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(pattern)
    )


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals."""
    literals = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(f"array<struct<{schema}>>"))
    )


def create_single_row_table(
    spark: SparkSession, schema: str, values: Sequence[object]
) -> DataFrame:
    """Create a single-row DataFrame from literals."""
    return create_literal_table(spark, schema, [values])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
