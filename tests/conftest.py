"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from gustline.operators.timeline import MIN_SLICE_ROWS_SETTING
from gustline.session import build_session
from gustline.sources.serving import Database
from tests.awkward import generate_edge_case_tables
from tests.rows import make_json_line, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST and a half-hour offset. Results must not depend on the session zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Skipping checksum files halves the number of subprocesses spawned by the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small device timelines are split like very large ones."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def root(tmp_path) -> str:
    """Create a small archive with a leftover temp file, a late-arriving line and synthetic malformed lines."""
    files = {
        "2022/12/31/23/a.json": [
            make_json_line(rain_total=1.0),
            "",
            "cut off",
            make_json_line(deviceId="shed"),
        ],
        "2022/12/31/23/b.json": [make_json_line(rain_total=1.6)],
        "2022/12/31/23/b.json.tmp": [make_json_line(rain_total=9.0)],
        "2023/01/01/00/a.json": [
            make_json_line("2023-01-01T00:00:00Z"),
            make_json_line(rain_total=2.0),
        ],
    }
    for name, lines in files.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    return str(tmp_path / "archive")


@pytest.fixture
def jdbc_reads() -> list[tuple[str, dict]]:
    """Record the table and options of every read from the `database` fixture."""
    return []


@pytest.fixture
def database(tmp_path, monkeypatch, jdbc_reads) -> Database:
    """Fake a database by redirecting Spark's JDBC reads and writes to Parquet. The password is a dummy value."""

    def get_table_path(table: str, properties: dict) -> str:
        assert table.startswith("weather.") and properties["password"] == "x7"
        return str(tmp_path / "database" / table)

    def fake_jdbc_write(writer, url, table, mode, properties):
        assert (mode, properties["numPartitions"]) == ("append", "16")
        writer.mode(mode).parquet(get_table_path(table, properties))

    def fake_jdbc_read(reader, url, table, properties):
        jdbc_reads.append((table, properties))
        if query_match := re.fullmatch(
            r"\(SELECT (.+), (.+) FROM (\S+)\) \w+", table.replace('"', "`")
        ):
            return reader.parquet(
                get_table_path(query_match[3], properties)
            ).selectExpr(query_match[1], query_match[2])
        return reader.parquet(get_table_path(table, properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    return Database("jdbc:example:weather", {"password": "x7"}, prefix="weather.")


@pytest.fixture(params=["folder", "database"])
def target(request, tmp_path) -> str | Database:
    return (
        request.getfixturevalue("database")
        if request.param == "database"
        else str(tmp_path / "serving")
    )
