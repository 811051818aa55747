"""The serving layer: named tables in a target directory or database.

A directory target uses the data directory layout, so all built-in queries can run on the jobs' output.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, utc_day, utc_day_of_hour
from gustline.operators.spans import (
    build_time_range_filter,
    collect_occupied_slots,
    build_slot_filter,
)
from gustline.sources.parquet_table import BATCH_COLUMN, ParquetTable
from gustline.sources.tables import column_names, empty_table, table_path
from gustline.workspace import cached, materialize

HOUR_END = "enq_utctime"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` holds credentials and other JDBC options, and is omitted from the repr.

    `prefix` is prepended to every table name and may include a schema, as in 'weather.'.
    """

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    prefix: str = ""
    connections: int = 16


@dataclass(frozen=True)
class JdbcTable:
    """An append-only JDBC table with parallel reads, range-partitioned on the timestamp column `time`.

    Keys are compared in Spark, so the database's collation has no effect. A `batched` table is written in
    micro-batches and has an additional batch ID column.
    """

    spark: SparkSession
    database: Database
    name: str
    schema: str
    time: str
    batched: bool = False

    def read(self) -> DataFrame:
        """Read all rows, including any inserted before the DataFrame is evaluated."""
        partition_options = self._ranges(self._bounds(self.time, "timestamp"))
        return self._scan(self.name, self._stored_schema, partition_options).drop(
            BATCH_COLUMN
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read existing rows at the timestamps in `df`. The result may also include rows between them."""
        self._create()
        partition_options = self._ranges(df.agg(F.min(self.time), F.max(self.time)))
        return self._scan(self.name, self._stored_schema, partition_options).filter(
            build_time_range_filter(df, self.time, MICROS_PER_HOUR)
        )

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column, pushing the aggregation down to the database."""
        return self._bounds(column, "bigint").first()[1]

    def append(self, df: DataFrame) -> None:
        """Append rows using a limited number of connections, creating the table if needed.

        `df` is materialized first because it may be derived from this table and must not read its own inserts.
        """
        self._insert(materialize(df))

    def append_new(self, df: DataFrame, key: list[str]) -> None:
        """Append rows whose key is not yet in the table, so a retry writes only the missing rows."""
        with cached(df):
            self.append(
                df.join(self.read_around(df).select(key).distinct(), key, "anti")
            )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch with its batch ID, preserving duplicates. A retry writes only the missing rows."""
        with cached(
            df.select(
                *column_names(self.schema),
                F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN),
            )
        ) as batch:
            self.append(
                batch.exceptAll(
                    self.read_around(batch).filter(F.col(BATCH_COLUMN) == batch_id)
                )
            )

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {BATCH_COLUMN} bigint" if self.batched else self.schema

    def _create(self) -> None:
        self._insert(empty_table(self.spark, self._stored_schema))

    def _insert(self, df: DataFrame) -> None:
        options = self.database.properties | {
            "numPartitions": str(self.database.connections)
        }
        df.select(column_names(self._stored_schema)).write.jdbc(
            self.database.url, self.name, "append", options
        )

    def _bounds(self, column: str, data_type: str) -> DataFrame:
        self._create()
        quoted = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.database.url
        ).quoteIdentifier(column)
        query = f"(SELECT min({quoted}) AS low_end, max({quoted}) AS high_end FROM {self.name}) bounds"
        return self._scan(query, f"low_end {data_type}, high_end {data_type}", {})

    def _ranges(self, bounds: DataFrame) -> dict[str, str]:
        """Build JDBC options that partition a time range across connections. The outer partitions are open-ended."""
        # Spark parses the bounds from strings in the session time zone.
        lower_bound, upper_bound = (
            bounds.toDF("low", "high").selectExpr("string(low)", "string(high)").first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": self.time,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.database.connections),
        }

    def _scan(self, table: str, schema: str, options: dict[str, str]) -> DataFrame:
        properties = self.database.properties | {"customSchema": schema} | options
        return self.spark.read.jdbc(
            self.database.url, table, properties=properties
        ).select(column_names(schema))


@dataclass(frozen=True)
class FolderTable(ParquetTable):
    """A Parquet serving table, partitioned by day and sorted by the timestamp column in `sort_by`."""

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read existing rows at the timestamps in `df`. The result may also include rows between them."""
        if not self.partitions():
            return self.read()
        time_col = self.sort_by[0]
        day = self.partition_value.cast("string").alias("day")
        slots = collect_occupied_slots(df, time_col, MICROS_PER_HOUR, day)
        return self.read(sorted({slot.day for slot in slots})).filter(
            build_slot_filter(slots, time_col)
        )


Target = str | Database
ServingTable = FolderTable | JdbcTable


def open_hourly_table(spark: SparkSession, path: str, schema: str) -> ParquetTable:
    """Open a Parquet table of hourly rows, partitioned by the UTC day on which each hour starts."""
    return ParquetTable(spark, path, schema, "utc_day", utc_day_of_hour())


def open_serving_table(
    spark: SparkSession,
    target: Target,
    name: str,
    schema: str,
    time_col: str = HOUR_END,
    batched: bool = False,
    clustered: bool = False,
) -> ServingTable:
    """Open a table in `target`, partitioned on `time_col`: the end of each row's hour, or an event timestamp.

    Set `clustered` to skip the write shuffle for a directory target when rows are already grouped by day.
    """
    if isinstance(target, Database):
        return JdbcTable(spark, target, target.prefix + name, schema, time_col, batched)
    day = utc_day_of_hour() if time_col == HOUR_END else utc_day(time_col)
    return FolderTable(
        spark,
        table_path(target, name),
        schema,
        "utc_day",
        day,
        sort_by=[time_col],
        clustered=clustered,
    )
