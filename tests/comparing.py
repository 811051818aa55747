"""Helpers for comparing a query result with its reference SQL or any other table."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from gustline.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).arrow().read_all()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "").replace("Etc/", ""))
        for field in table.schema
    ]


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _rows_close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return all(
        (
            math.isclose(actual_value, expected_value, rel_tol=1e-12, abs_tol=tolerance)
            if isinstance(actual_value, float) and isinstance(expected_value, float)
            else actual_value == expected_value
        )
        for actual_value, expected_value in zip(actual, expected, strict=True)
    )
