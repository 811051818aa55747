"""Tests for WARC read/write round trips and the lineage of derived records. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter
from email.parser import BytesHeaderParser

import pytest

from gustline.llm.derivatives import derive_records
from gustline.llm.warc import read_records, write_records
from tests.llm.corpus import collect_row_counts, table, with_conflicting_columns

PAGE = """<!DOCTYPE html><html><head><title>Rain &amp; shine</title><style>p{margin:0}</style>
<script src="/t.js">var t="</p>";</script></head><body><!-- <p>hidden</p> --><h1>Café\n<b>news</b></h1>
<p>1 < 2 &copy; <a title="a>b" HREF='/more?a=1&amp;b=2'>more</a><br>end<img src=x.png></body></html>"""


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    record_id: object = 0,
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:test:{record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: https://example.com/é\r\nWARC-Block-Digest: {sha1(block)}\r\nX-Note: one\r\n two\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def create_records_df(spark, *records: bytes | None):
    return table(spark, "number int, record binary", list(enumerate(records)))


def get_record_block(record: bytes) -> bytes:
    return record.split(b"\r\n\r\n", 1)[1]


def extract_texts(spark, *records: bytes | None) -> list[str | None]:
    rows = (
        derive_records(with_conflicting_columns(create_records_df(spark, *records)))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    text_by_index = {
        row.origin.number: get_record_block(row.record).decode() for row in rows
    }
    return [text_by_index.get(index) for index in range(len(records))]


def test_response_yields_linked_metadata_and_conversion_records(spark):
    source = make_response_record(
        PAGE.encode(), "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
    )
    conversion, metadata = (
        derive_records(create_records_df(spark, source).select("record"))
        .orderBy("warc_type")
        .collect()
    )
    assert (
        get_record_block(conversion.record).decode() == "Café news\n1 < 2 © more\nend"
    )
    for row in (conversion, metadata):
        headers = BytesHeaderParser().parsebytes(
            row.record.removeprefix(b"WARC/1.1\r\n")
        )
        block = get_record_block(row.record)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert (headers["WARC-Refers-To"], headers["WARC-Date"]) == (
            "<urn:test:0>",
            "2024-05-06T07:08:09Z",
        )
        assert (headers["WARC-Block-Digest"], int(headers["Content-Length"])) == (
            sha1(block),
            len(block),
        )
        assert headers["Source-Payload-Digest"] == sha1(PAGE.encode())
        assert headers["WARC-Concurrent-To"] == (
            conversion.record_id if row is metadata else None
        )
        assert row.target_uri == "https://example.com/é" and row.source_intact

    parsed_metadata = json.loads(get_record_block(metadata.record))
    assert (parsed_metadata["title"], parsed_metadata["http"]["status"]) == (
        "Rain & shine",
        200,
    )
    assert [link["url"] for link in parsed_metadata["links"]] == [
        "/t.js",
        "/more?a=1&b=2",
        "x.png",
    ]
    assert [header["value"] for header in parsed_metadata["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert {"name": "X-Note", "value": "one two"} in parsed_metadata[
        "warc_headers"
    ] and len(parsed_metadata["warc_headers"]) == 8
    assert parsed_metadata["computed"]["block_digest"] == sha1(get_record_block(source))


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress("<p>é</p>".encode())
    chunked_body = b"%x\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        5,
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    assert extract_texts(
        spark,
        make_response_record(
            chunked_body, "Transfer-Encoding: chunked\r\nContent-Encoding: GZIP"
        ),
        make_response_record(b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        make_response_record(b"<meta charset='cp1252'>\xe9"),
        make_response_record(
            b"<b>\xff\r\n\r\n", "Content-Type: text/plain; charset=unheard-of"
        ),
        make_response_record(b"not packed", "Content-Encoding: gzip"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
    ) == ["é", "é", "é", "<b>\ufffd\r\n\r\n", None, None]


def test_converts_empty_large_and_adversarial_pages_without_truncation(spark):
    pages = [
        "",
        "<p>word " * 200_000,
        "a" + "<a href='" * 100_001,
        "b" + "<!--" * 100_000,
        "&#" + "9" * 5000 + ";",
    ]
    assert extract_texts(
        spark, *(make_response_record(page.encode()) for page in pages)
    ) == [*["", "\n".join(["word"] * 200_000), "a", "b", "\ufffd"]]


def test_derive_records_handles_invalid_duplicate_and_empty_input(spark):
    valid_record = make_response_record(b"text")
    edge_cases = [
        None,
        b"",
        b"\xff junk",
        make_response_record(b"x", kind="request"),
        valid_record[:-1],
        valid_record.replace(b"\ntext", b"\nfake"),
    ]
    derived_df = derive_records(
        create_records_df(
            spark,
            *edge_cases,
            b"WARC/1.0\r\nWARC-Type: response",
            valid_record,
            valid_record,
        )
    )
    assert collect_row_counts(derived_df, "origin.number", "source_intact") == {
        **{(index, False): 2 for index in (4, 5, 6)},
        **{(index, True): 2 for index in (7, 8)},
    }
    assert set(
        collect_row_counts(derived_df.filter("source_intact"), "record").values()
    ) == {2}
    assert derive_records(create_records_df(spark)).count() == 0


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_record_bytes(spark, tmp_path, compress):
    records = [
        make_response_record(b""),
        make_response_record(bytes(range(256)) * 40_000),
        make_response_record(b"\r\n\r\n" + make_response_record(b"nested")),
    ]
    write_records(
        create_records_df(spark, *records, None), str(tmp_path / "an archive"), compress
    )
    assert collect_row_counts(
        read_records(spark, str(tmp_path / "an archive")), "record"
    ) == Counter((record,) for record in records)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_response_record(b"first"),
        make_response_record(b"x" * 2**24),
        make_response_record(b"last"),
    ]
    write_records(
        create_records_df(spark, *records).coalesce(1), str(tmp_path / "archive")
    )
    [warc_path] = (tmp_path / "archive").glob("*.warc.gz")
    members, remaining = [], warc_path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [sha1(member) for member in members if member] == [
        sha1(record + b"\r\n\r\n") for record in records
    ]


def test_round_trip_on_hadoop_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawl.link./data", tmp_path.as_uri())
    records = [make_response_record(b"first"), make_response_record(b"second")]
    write_records(create_records_df(session, *records), "viewfs://crawl/data/archive")
    write_records(create_records_df(session), "viewfs://crawl/data/empty")
    assert collect_row_counts(
        read_records(session, "viewfs://crawl/data/archive"), "record"
    ) == Counter((record,) for record in records)
    assert read_records(session, "viewfs://crawl/data/empty").count() == 0


def test_recovers_readable_records_from_corrupt_files(spark, tmp_path):
    first = make_response_record(b"first")
    second = make_response_record(b"second")
    members = gzip.compress(first + b"\r\n\r\n") + gzip.compress(second + b"\r\n\r\n")
    (tmp_path / "members.warc.gz").write_bytes(members + gzip.compress(first)[:12])
    (tmp_path / "cut.warc").write_bytes(
        b"junk\n" + first + b"\r\n\r\nmore junk\n" + second[:-2]
    )
    actual = collect_row_counts(read_records(spark, str(tmp_path)), "record")
    assert actual == Counter([(first,), (second,), (None,), (first,), (second[:-2],)])
