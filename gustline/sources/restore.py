"""Restore archive files from a table with one row per line.

Spark's writers generate their own file names, so tasks write these files directly using Arrow.
"""

import re
import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import floor_div
from gustline.sources.folders import Location, ScratchSpace

LINES_PER_PART = 20_000
ARCHIVE_PATH_PATTERN = re.compile(r"(\d{4}/\d\d/\d\d/\d\d)/([^/]+)")

# File name characters that would make Spark ignore the file, reject its path or try to decompress it.
UNSAFE_NAME_PATTERN = re.compile(
    r"^[._]|[%:]|\.(?=(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$)",
    re.IGNORECASE,
)


def restore_files(lines: DataFrame, root: str) -> int:
    """Write each `file_path` under `root` with its lines ordered by `line_no`, and return the file count.

    Lines are shuffled, sorted and written in parts of bounded length, so a large file is distributed across
    many tasks. Only the final concatenation of a file's parts runs in a single task.
    """
    archive = Location(lines.sparkSession, root)
    scratch = ScratchSpace()
    parts_dir = f"_pieces-{uuid.uuid4().hex}"
    # Arrow expects the s3 scheme rather than Hadoop's s3a or s3n.
    uri = re.sub("^s3[an]:", "s3:", archive.qualified())
    scratch.claim(archive / parts_dir).make_folder()
    part_key = F.concat_ws(
        "#", "file_path", floor_div(F.col("line_no"), LINES_PER_PART)
    )
    file_counts = (
        lines.withColumn("piece", part_key)
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "line_text")
        .mapInArrow(
            partial(_write_parts, f"{uri}/{parts_dir}"),
            "file_path string, number bigint, at string",
        )
        .groupBy("file_path")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "at")))["at"].alias("pieces")
        )
        .mapInArrow(partial(_concatenate_parts, uri), "files bigint")
    )
    total_files = file_counts.agg(F.zeroifnull(F.sum("files"))).first()[0]
    scratch.release(archive / parts_dir)
    return total_files


def to_storage_path(file_path: str) -> str:
    """Return the root-relative storage path with unsafe characters percent-encoded. Readers decode them."""
    match = ARCHIVE_PATH_PATTERN.fullmatch(file_path)
    if not match:
        raise ValueError(f"not a YYYY/MM/DD/HH/name path: {file_path!r}")
    folder, name = match.groups()
    return folder + "/" + UNSAFE_NAME_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", name)


def _write_parts(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each part and yield its location. Unique file names prevent collisions between task attempts."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for part_key, chunks in groupby(_iter_chunks(batches), key=itemgetter(0)):
        path = f"{folder}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(path) as out:
            for _, text in chunks:
                out.writelines([text, b"\n"])
        file_path, _, part_number = part_key.rpartition("#")
        yield pa.record_batch(
            {"file_path": [file_path], "number": [int(part_number)], "at": [path]}
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the key and newline-joined lines of each part in each record batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["piece"])
        lines_by_part = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line_text"]
        )
        newline = pa.scalar("\n", batch["line_text"].type)
        for part_key, text in zip(
            runs.values, pc.binary_join(lines_by_part, newline), strict=True
        ):
            yield part_key.as_py(), text.as_buffer()


def _concatenate_parts(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's parts into a temporary file, then rename it so readers never see a partial file."""
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for file in batch.to_pylist():
            path = f"{root}/{to_storage_path(file['file_path'])}"
            temp_path = f"{file['pieces'][0]}-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as out:
                for part_path in file["pieces"]:
                    with file_system.open_input_stream(part_path) as source:
                        shutil.copyfileobj(source, out)
            file_system.create_dir(path.rpartition("/")[0])
            file_system.move(temp_path, path)
        yield pa.record_batch({"files": [batch.num_rows]})
