"""The hourly fact serving table shared by all loaders, and its dashboard views."""

from dataclasses import replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.history import Partitioner, get_latest_hours
from gustline.operators.periods import GRAINS, build_rollup_sql
from gustline.schemas import FACT_FIELDS, HOUR_KEY, TABLES
from gustline.sources.folders import Location
from gustline.sources.serving import FolderTable, JdbcTable, Target, open_serving_table
from gustline.workspace import materialize

TABLE_NAME = "hourly_history"


class HourlyHistory:
    """Version history of each device hour, where the highest `row_id` is the current version.

    The table is append-only, so a partial load never hides existing hours and a database only needs to support
    inserts. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, target: Target) -> None:
        self.spark = spark
        self.table = open_serving_table(spark, target, TABLE_NAME, TABLES[TABLE_NAME])

    def create(self) -> Self:
        """Make the table readable before its first load. File-based tables need one file for schema inference."""
        if isinstance(self.table, FolderTable) and not self.table.partitions():
            self.table.empty_partition("1970-01-01")
        return self

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self.table.read()

    def current(self, partitioner: Partitioner | None = None) -> DataFrame:
        """Return the latest version of each device hour."""
        return get_latest_hours(self.versions(), partitioner)

    def last_row_id(self) -> int:
        """Return the `row_id` high-water mark. All future rows will have a higher id."""
        return self.table.greatest("row_id") or 0

    def adopt(self, history_df: DataFrame, clustered: bool = False) -> None:
        """Bootstrap the table from an existing history. Rerunning completes an interrupted copy.

        Set `clustered` if the rows are already partitioned with `by_time` to avoid a shuffle for file-based tables.
        """
        table = (
            replace(self.table, clustered=clustered)
            if isinstance(self.table, FolderTable)
            else self.table
        )
        table.append_new(history_df, ["row_id"])

    def revise(self, facts_df: DataFrame) -> None:
        """Append hourly facts as new versions, skipping hours whose facts are unchanged."""
        row_id = F.monotonically_increasing_id() + self.last_row_id() + 1
        facts_df = materialize(facts_df.select(row_id.alias("row_id"), *FACT_FIELDS))
        current_df = get_latest_hours(self.table.read_around(facts_df)).select(
            *HOUR_KEY, F.struct(*FACT_FIELDS).alias("facts")
        )
        changed_df = facts_df.withColumn("facts", F.struct(*FACT_FIELDS)).join(
            current_df, current_df.columns, "anti"
        )
        self.table.append(changed_df.drop("facts"))

    def publish_views(self, prefix: str = "weather") -> dict[str, str]:
        """Publish one view per grain, such as `weather_by_day`, and return their names. Views reflect later loads.

        Views over file-based tables persist in the catalog. JDBC tables use global temporary views, scoped to this
        application, because a persistent view would have to store the database credentials.
        """
        if isinstance(self.table, JdbcTable):
            view_type, schema = "GLOBAL TEMPORARY VIEW", "global_temp."
            self.versions().createOrReplaceGlobalTempView(f"{prefix}_{TABLE_NAME}")
            source_table = f"{schema}{prefix}_{TABLE_NAME}"
        else:
            # Referencing the table by path makes Spark refresh the file listing on every query.
            view_type, schema = "VIEW", ""
            source_table = f"parquet.`{Location(self.spark, self.table.path).absolute().replace('`', '``')}`"
        latest_aggs = ", ".join(
            f"max_by({name}, row_id) AS {name}"
            for name in FACT_FIELDS
            if name not in HOUR_KEY
        )
        subquery = f"(SELECT device_id, {latest_aggs} FROM {source_table} GROUP BY {', '.join(HOUR_KEY)})"
        for grain in GRAINS:
            self.spark.sql(
                f"CREATE OR REPLACE {view_type} {prefix}_by_{grain} AS {build_rollup_sql(subquery, grain)}"
            )
        return {grain: f"{schema}{prefix}_by_{grain}" for grain in GRAINS}


def read_views(spark: SparkSession, views: dict[str, str]) -> DataFrame:
    """Union the published views, adding a `grain` column to identify each one."""
    view_dfs = (
        spark.table(name).select(F.lit(grain).alias("grain"), "*")
        for grain, name in views.items()
    )
    return reduce(DataFrame.union, view_dfs)
