"""Build, parse, read and write web archive (WARC, ISO 28500) records as binary columns.

A record spans from its version line to the end of its content block, excluding the two trailing line breaks.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.batches import map_chunks
from gustline.sources.folders import Location

VERSION = "WARC/1.1"
LINE_BREAK = "\r\n"
BYTES_PER_BATCH = 8 * 2**20
GZIP_LEVEL = 6
GZIP_MAGIC = b"\x1f\x8b"

_RECORD_TERMINATOR = 2 * LINE_BREAK
_MAX_LINE_BYTES = 2**20


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """A record with these named fields and its `Content-Length`. Null fields are left out.

    Line breaks in a value become spaces, so no value can pose as a further field.
    """
    lines = (
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
        )
        for name, value in {**headers, "Content-Length": F.length(block)}.items()
    )
    return F.concat(
        F.concat_ws(LINE_BREAK, F.lit(VERSION), *lines, F.lit(LINE_BREAK)).cast(
            "binary"
        ),
        block,
    )


def record_id(name: Column) -> Column:
    """Return a record id built from a name-based UUID, so that it is stable across reruns."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def sha1_digest(data: Column) -> Column:
    """Return the conventional WARC digest: `sha1:` followed by the hash in Base32 (RFC 4648)."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    base32hex = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    base32 = F.translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return F.concat(F.lit("sha1:"), base32)


def head_length(message: Column) -> Column:
    """Return the header length of a record or HTTP message in bytes, including the first blank line.

    If there is no blank line, the result exceeds the message length.
    """
    raw = message.cast("string")
    return F.least(
        *(
            F.octet_length(F.substring_index(raw, delimiter, 1)) + len(delimiter)
            for delimiter in ("\n\r\n", "\n\n")
        )
    )


def head_text(message: Column, length: Column) -> Column:
    """Return a message's header section as text, with continuation lines unfolded."""
    return F.regexp_replace(
        F.make_valid_utf8(F.substring(message, 1, length).cast("string")),
        r"\r?\n[ \t]+",
        " ",
    )


def get_header(header_text: Column, name: str) -> Column:
    """Return the first non-empty value of a header (matched case-insensitively), or null if there is none."""
    return F.get(
        F.regexp_extract_all(header_text, F.lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*\S)")),
        0,
    )


def parse_headers(header_text: Column) -> Column:
    """Parse all headers into `name` and `value` structs, preserving order and duplicates."""
    pattern = F.lit(r"\n([^:\s]++):[ \t]*+([^\r\n]*+)")
    names, values = (
        F.regexp_extract_all(header_text, pattern, group) for group in (1, 2)
    )
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def write_records(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the `record` column to a new directory, as one `.warc.gz` or `.warc` file per partition.

    Each record is compressed separately, as archive tools expect, so readers can seek to any record.
    Null records are skipped.
    """
    # Spark's text writer passes arbitrary bytes through, and commits each file exactly once even if tasks are retried.
    encoded, separator = (
        (_gzip_member(F.col("record")), "\0")
        if compress
        else (F.col("record"), _RECORD_TERMINATOR)
    )
    lines = records.filter("record IS NOT NULL").select(encoded.cast("string"))
    lines.write.text(path, compression="none", lineSep=separator)
    output_dir = Location(records.sparkSession, path)
    for name in output_dir.matching("*.txt"):
        (output_dir / name).move_to(
            output_dir
            / (name.removesuffix(".txt") + (".warc.gz" if compress else ".warc"))
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into `file` and `record` columns.

    Files are streamed, so only individual records must fit in memory. If Arrow cannot open the file system, each
    file is loaded whole through Spark, which limits its stored size to 2 GB. Bytes between records are skipped, and
    truncated records are returned as is. A decompression error yields a null record and skips the rest of the file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    content = (
        F.lit(None).cast("binary")
        if _arrow_can_open(Location(spark, path))
        else F.col("content")
    )
    input_files = files.select("_metadata.file_path", content.alias("content"))
    return input_files.mapInArrow(_read_files, "file string, record binary")


def _gzip_member(record: Column) -> Column:
    """Gzip a record and its terminator, omitting the final zero byte, which the writer's separator supplies."""

    def compress_record(raw: pa.Scalar) -> bytes:
        member = gzip.compress(
            raw.as_py() + _RECORD_TERMINATOR.encode(), GZIP_LEVEL, mtime=0
        )
        # A gzip member ends with the high byte of its uncompressed size, which is non-zero from 16 MiB up.
        # In that case, append an empty member so that the last byte is zero.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return map_chunks(
        lambda chunk: pa.array(map(compress_record, chunk), pa.binary()),
        record,
        "binary",
    )


def _arrow_can_open(location: Location) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(location.qualified())
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, content in (
        file
        for batch in batches
        for file in zip(batch["file_path"].to_pylist(), batch["content"])
    ):
        buffer, buffered_bytes = [], 0
        for record in _iter_records(
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else _open_input_stream(uri)
        ):
            if buffered_bytes > BYTES_PER_BATCH:
                yield _to_record_batch(uri, buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(record)
            buffered_bytes += len(record or b"")
        yield _to_record_batch(uri, buffer)


def _to_record_batch(uri: str, records: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch(
        {"file": pa.repeat(uri, len(records)), "record": pa.array(records, pa.binary())}
    )


def _open_input_stream(uri: str) -> pa.NativeFile:
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_stream(path, compression=None)


def _iter_records(file: pa.NativeFile) -> Iterator[bytes | None]:
    with io.BufferedReader(file) as reader:
        try:
            yield from _split(
                gzip.open(reader) if reader.peek(2).startswith(GZIP_MAGIC) else reader
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _split(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            parts, remaining_bytes = [line], 0
            while line.strip():
                parts.append(line := stream.readline(_MAX_LINE_BYTES))
                name, _, value = line.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    remaining_bytes = int(value)
            while remaining_bytes and (
                part := stream.read(min(remaining_bytes, BYTES_PER_BATCH))
            ):
                parts.append(part)
                remaining_bytes -= len(part)
            yield b"".join(parts)
