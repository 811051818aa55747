"""Streaming source tables that tests can append to."""

from pathlib import Path

import pyarrow.parquet as pq

from gustline.sources.tables import MAX_BYTES_PER_BATCH, stream_table
from tests.rows import create_arrow_table

MESSAGES = "hub_messages"
READINGS = "station_readings"
COMMANDS = "device_commands"


class StreamingInput:
    """Source tables that a test appends to, one Parquet file at a time."""

    def __init__(self, spark, folder: Path, *tables: str) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.files = 0

    def land(self, table_name: str, rows: list[dict]) -> Path:
        """Atomically add a Parquet file to a table and return its path."""
        self.files += 1
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table(table_name, rows), table_dir / "_landing")
        return (table_dir / "_landing").rename(table_dir / f"{self.files}.parquet")

    def streams(self, max_bytes: int = MAX_BYTES_PER_BATCH) -> list:
        return [
            stream_table(self.spark, str(self.folder), table_name, max_bytes)
            for table_name in self.tables
        ]

    def deliver(self, *rows_per_table: list[dict]) -> list:
        """Append rows to each table and return one streaming DataFrame per table."""
        for table_name, rows in zip(self.tables, rows_per_table, strict=True):
            self.land(table_name, rows)
        return self.streams()
