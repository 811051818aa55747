"""Factories for small input tables. Each row factory provides realistic defaults that tests override as needed."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.operators.history import get_latest_hours
from gustline.operators.messages import flatten_envelopes
from gustline.schemas import TABLES

START_TIME = datetime(2023, 4, 3, 10, tzinfo=UTC)
_ids = count(1)

DEFAULT_MEASUREMENTS = {
    "rec_time": "2023-04-03T12:00:00.000000",
    "hum_out": 60,
    "temp_out": 20.0,
    "hum_in": 40,
    "temp_in": 22.0,
    "abs_pres": 1010.0,
    "wind_gust": 10.0,
    "wind_avg": 5.0,
    "wind_dir": 0,
    "wind_pos": "S",
    "rain_total": 100.0,
}


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2023-04-03 10:00 UTC."""
    return START_TIME + timedelta(**offset)


def make_message(
    message_id: str | None = "message_0", alert: str | None = "false", **overrides
) -> dict:
    envelope = {"message_id": message_id, "temperature_alert": alert}
    defaults = {
        "hub_seq": next(_ids),
        "device_id": "mast",
        "enqueued_utc": START_TIME,
        "envelope": envelope,
    }
    return defaults | DEFAULT_MEASUREMENTS | overrides


def make_reading(lost: bool | None = False, **overrides) -> dict:
    return {
        "reading_id": next(_ids),
        "device_id": "mast",
        "rec_time": datetime(2023, 4, 3, 12),
        "idx": START_TIME,
        "status": {"lost_connection": lost},
        "hum_out": 60,
        "temp_out": 20.0,
        "hum_in": 40,
        "temp_in": 22.0,
        "abs_pressure": 1000.0,
        "wind_gust": 2.0,
        "wind_ave": 1.0,
        "wind_dir": 0,
        "rain": 100.0,
    } | overrides


def command(method_name: str | None, ts: datetime, **overrides) -> dict:
    return {
        "command_id": next(_ids),
        "device_id": "mast",
        "ts": ts,
        "method_name": method_name,
    } | overrides


def make_hourly_record(rain: str | None = "0.0", **overrides) -> dict:
    hour_end = overrides.get("enq_utctime", START_TIME)
    return {
        "row_id": next(_ids),
        "device_id": "mast",
        "rec_datetime": hour_end.replace(tzinfo=None),
        "enq_utctime": hour_end,
        "rainfall_hour": rain and Decimal(rain),
        "temp_min": 19.0,
        "temp_max": 21.0,
        "wind_gust_max": 10.0,
        "wind_avg": Decimal("5.0"),
        "humidity_min": 55,
        "humidity_max": 65,
        "air_pressure_min": 1009.0,
        "air_pressure_max": 1011.0,
    } | overrides


def make_station(
    device_id: str,
    latitude: float | None = 50.0,
    longitude: float | None = 8.0,
    **overrides,
) -> dict:
    return {
        "device_id": device_id,
        "district": "Vale",
        "latitude": latitude,
        "longitude": longitude,
    } | overrides


def make_json_line(
    enqueued: str | None = "2022-12-31T23:10:00Z",
    message_id: str | None = "message_0",
    **overrides,
) -> str:
    """Build one JSON line in the archive format."""
    record = (
        {"deviceId": "mast"}
        | DEFAULT_MEASUREMENTS
        | {"EventEnqueuedUtcTime": enqueued, "IoTHub": {"MessageID": message_id}}
    )
    return json.dumps(record | overrides, ensure_ascii=False)


def make_archive_lines(lines_by_path: dict[str, list[str]]) -> list[dict]:
    """Build `archive_lines` rows from a mapping of file paths to lines."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, 1)
    ]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), StructType.fromDDL(TABLES[table_name])
    )


def create_messages_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return flatten_envelopes(create_input_df(spark, "hub_messages", rows))


def create_hourly_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return get_latest_hours(create_input_df(spark, "hourly_history", rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
