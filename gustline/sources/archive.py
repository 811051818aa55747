"""Readers and writers for the message archive: JSON Lines files partitioned by UTC hour.

Partition directories are named either YYYY/MM/DD/HH or, when written by Spark, year=YYYY/month=MM/day=DD/hour=HH.
All readers accept both layouts and normalize paths to the first. The library writes gzipped
`part-*.json.gz` files and reads them together with any uncompressed `*.json` files.
"""

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import batched
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from gustline.functions.archive_paths import FOLDER_LEVELS, extract_partition_path
from gustline.functions.clock import (
    MICROS_PER_HOUR,
    format_iso_timestamp,
    parse_utc_time,
    period_index,
    to_utc_ntz,
)
from gustline.schemas import ARCHIVE_RECORD, ARCHIVED_MESSAGE, MESSAGE_FIELDS
from gustline.sources.folders import Location
from gustline.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    GZIP_OPTIONS,
    empty_table,
)

FINISHED_SUFFIX = ".json"
LINES_SCHEMA = "file_path string, line_text string"
MAX_FILES_PER_BATCH = 20_000

# Hub metadata stored in addition to the fourteen archived fields, and its field names in the archive.
HUB_FIELDS = "hub_seq bigint, temperature_alert string"
_HUB_RECORD = "HubSequence bigint, temperatureAlert string"
_HUB_FIELD_MAPPING = {"hub_seq": "HubSequence", "temperature_alert": "temperatureAlert"}

_JSON_OPTIONS = {"ignoreNullFields": "false"}
_FINISHED_FILES_GLOB = f"{{*{FINISHED_SUFFIX},part-*{FINISHED_SUFFIX}.gz}}"
_STREAM_MANIFEST = "_spark_metadata"
_Reader = TypeVar("_Reader", DataFrameReader, DataStreamReader)


def previous_hour_folder(run_time: datetime) -> str:
    """Return the partition path of the last completed hour as of `run_time`. Naive datetimes are treated as UTC."""
    run_time_utc = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return f"{run_time_utc - timedelta(hours=1):%Y/%m/%d/%H}"


def filter_finished_files(lines: DataFrame) -> DataFrame:
    """Filter out lines from partial files left by interrupted uploads."""
    return lines.filter(F.col("file_path").endswith(FINISHED_SUFFIX))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines from the finished files under `root` in a single scan."""
    return _union_lines(
        spark,
        [
            _with_file_path(_configure_file_lookup(spark.read).text(path))
            for path in _parts(spark, root)
        ],
    )


def read_new_lines(
    spark: SparkSession, root: str, known: DataFrame
) -> Iterator[DataFrame]:
    """Yield lines from finished files whose `file_path` is not in `known`, in batches of whole files.

    Known files are listed but not opened.
    """
    file_id_expr = "xxhash64(_metadata.file_path)"
    for path in _parts(spark, root):
        listing = _configure_file_lookup(spark.read).format("binaryFile").load(path)
        new_files = listing.select(
            _current_path(), F.expr(file_id_expr).alias("id")
        ).join(known, "file_path", "anti")
        for file_batch in batched(
            new_files.select("id").collect(), MAX_FILES_PER_BATCH
        ):
            ids = ", ".join(f"{file.id}L" for file in file_batch)
            yield _with_file_path(
                _configure_file_lookup(spark.read)
                .text(path)
                .filter(f"{file_id_expr} IN ({ids})")
            )


def stream_lines(
    spark: SparkSession,
    root: str,
    finished_only: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from files arriving anywhere under `root`. A file is never split across micro-batches."""
    reader = _configure_file_lookup(spark.readStream, finished_only).options(
        maxFilesPerTrigger=max_files, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _with_file_path(reader.text(root))


def read_previous_hour(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Read lines from the last completed hour's finished files, in both layouts, without listing other partitions.

    Returns an empty DataFrame if the partition is missing. Raises FileNotFoundError if `root` is missing.
    """
    archive = Location(spark, root)
    folder = previous_hour_folder(run_time)
    if not archive.exists():
        raise FileNotFoundError(f"there is no archive at {root}")
    hive_folder = "/".join(
        f"{level}={value}"
        for level, value in zip(FOLDER_LEVELS, folder.split("/"), strict=True)
    )
    paths = [f"{root}/{folder}"] if (archive / folder).exists() else []
    if (archive / hive_folder).exists():
        has_manifest = (archive / _STREAM_MANIFEST).exists()
        paths += (
            _list_committed_files(archive, hive_folder)
            if has_manifest
            else [f"{root}/{hive_folder}"]
        )
    return (
        _with_file_path(_configure_file_lookup(spark.read).text(paths))
        if paths
        else empty_table(spark, LINES_SCHEMA)
    )


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Read messages from an archive written by this library, including their partition path and any `HUB_FIELDS`.

    Records are not validated. For files from other sources, validate each line with `operators.lines`.
    """
    if not Location(spark, root).exists():
        return empty_table(spark, f"folder string, {ARCHIVED_MESSAGE}, {HUB_FIELDS}")
    records = (
        _configure_file_lookup(spark.read)
        .schema(f"{ARCHIVE_RECORD}, {_HUB_RECORD}")
        .json(root)
    )
    return records.select(
        _current_folder().alias("folder"),
        F.col("deviceId").alias("device_id"),
        *MESSAGE_FIELDS,
        parse_utc_time("EventEnqueuedUtcTime").alias("enqueued_utc"),
        F.col("IoTHub.MessageID").alias("message_id"),
        *(
            F.col(archive_name).alias(name)
            for name, archive_name in _HUB_FIELD_MAPPING.items()
        ),
    )


def write_archive(
    messages: DataFrame, root: str, mode: Literal["append", "overwrite"] = "append"
) -> None:
    """Archive messages partitioned by enqueue hour. Overwrite mode replaces only the affected partitions."""
    writer = _to_archive_records(messages).write.options(
        partitionOverwriteMode="dynamic", **_JSON_OPTIONS, **GZIP_OPTIONS
    )
    writer.partitionBy(*FOLDER_LEVELS).mode(mode).json(root)


def build_archive_sink(
    messages: DataFrame, root: str, clustered: bool = False
) -> DataStreamWriter:
    """Build an exactly-once sink that archives a message stream partitioned by enqueue hour.

    Set `clustered` to skip the shuffle when each task's messages already span only a few hours.
    """
    writer = (
        _to_archive_records(messages, clustered)
        .writeStream.format("json")
        .options(path=root, **_JSON_OPTIONS, **GZIP_OPTIONS)
    )
    return writer.partitionBy(*FOLDER_LEVELS)


def _to_archive_records(messages: DataFrame, clustered: bool = False) -> DataFrame:
    """Select the fourteen archived fields and any hub metadata, followed by the partition columns."""
    # Rebalancing produces few files per hour regardless of input partitioning, and still splits skewed hours.
    rebalanced = messages.withColumn(
        "_hour", period_index("enqueued_utc", MICROS_PER_HOUR)
    ).hint("rebalance", "_hour")
    formatted = (messages if clustered else rebalanced).withColumn(
        "_enqueued", format_iso_timestamp(to_utc_ntz("enqueued_utc"))
    )
    substring_args = {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hour": (12, 2)}
    return formatted.select(
        F.col("device_id").alias("deviceId"),
        *MESSAGE_FIELDS,
        F.concat("_enqueued", F.lit("Z")).alias("EventEnqueuedUtcTime"),
        F.struct(F.col("message_id").alias("MessageID")).alias("IoTHub"),
        *(
            F.col(name).alias(archive_name)
            for name, archive_name in _HUB_FIELD_MAPPING.items()
            if name in messages.columns
        ),
        *(
            F.substring("_enqueued", *substring_args[level]).alias(level)
            for level in FOLDER_LEVELS
        ),
    )


def _list_committed_files(archive: Location, folder: str) -> list[str]:
    """List the files a stream committed to a partition. Only its manifest distinguishes them from failed writes.

    The manifest lists every file the stream ever wrote, so only this partition's entries are parsed and kept in memory.
    """
    manifest = archive / _STREAM_MANIFEST
    logs = sorted(
        manifest.matching("[0-9]*"), key=lambda name: int(name.partition(".")[0])
    )
    # A compacted log includes the entries of all earlier logs.
    active_logs = logs[
        max(
            (i for i, name in enumerate(logs) if name.endswith(".compact")), default=0
        ) :
    ]
    entries = (
        entry
        for name in active_logs
        for entry in (manifest / name).lines_with(f"/{folder}/")
    )
    return [
        f"{archive.path}/{folder}/{json.loads(entry)['path'].rpartition('/')[2]}"
        for entry in entries
    ]


def _parts(spark: SparkSession, root: str) -> list[str]:
    """List the paths to scan. Restored year directories are added when a streaming manifest would hide them."""
    names = Location(spark, root).names()
    return [
        root,
        *(
            f"{root}/{name}"
            for name in names
            if name.isdigit() and _STREAM_MANIFEST in names
        ),
    ]


def _union_lines(spark: SparkSession, dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs) if dfs else empty_table(spark, LINES_SCHEMA)


def _configure_file_lookup(reader: _Reader, finished_only: bool = True) -> _Reader:
    reader = reader.option("recursiveFileLookup", True)
    return (
        reader.option("pathGlobFilter", _FINISHED_FILES_GLOB)
        if finished_only
        else reader
    )


def _with_file_path(text_df: DataFrame) -> DataFrame:
    return text_df.select(_current_path(), F.col("value").alias("line_text"))


def _current_path() -> Column:
    # Decode twice: once for the URI encoding and once for the unsafe names that `restore_files` escapes.
    name = _percent_decode(_percent_decode(F.col("_metadata.file_name")))
    return F.concat_ws("/", _current_folder(), name).alias("file_path")


def _current_folder() -> Column:
    """Return the input file's hourly partition path, without Hive-style `key=` prefixes."""
    relative_path = F.substring_index(
        "_metadata.file_path", "/", -len(FOLDER_LEVELS) - 1
    )
    return F.regexp_replace(extract_partition_path(relative_path), "[a-z]++=", "")


def _percent_decode(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
