"""Tests for page text extraction across compression formats and charsets. All pages and corruption are synthetic."""

import codecs
import gzip
import zlib

import zstandard
from pyspark.sql import functions as F

from gustline.llm import web_pages
from gustline.llm.web_pages import extract_page_content
from tests.llm.corpus import table

PAGE_HALVES = b"<p>first half</p>", b"<p>second half</p>"
PAGE = b"".join(PAGE_HALVES)
TEXT = "first half\nsecond half"
COMPRESSED_PAYLOADS = [
    (gzip.compress(PAGE), "gzip"),
    (b"".join(map(gzip.compress, PAGE_HALVES)), "gzip"),
    (gzip.compress(PAGE) + b"\r\n", "x-gzip"),
    (zlib.compress(PAGE), "deflate"),
    (zlib.compress(PAGE, wbits=-zlib.MAX_WBITS), "deflate"),
    (b"".join(map(zstandard.compress, PAGE_HALVES)), "zstd"),
]


def extract_page_texts(spark, rows: list[tuple[bytes, str, str]]) -> list[str | None]:
    pages_df = table(spark, "payload binary, content_type string, codings string", rows)
    return [
        row.text
        for row in pages_df.select(
            extract_page_content(*map(F.col, pages_df.columns)).text.alias("text")
        ).collect()
    ]


def test_decompresses_all_members_and_frames(spark):
    rows = [
        (payload, "text/html", encoding) for payload, encoding in COMPRESSED_PAYLOADS
    ]
    assert extract_page_texts(spark, rows) == [TEXT] * len(rows)


def test_corrupt_payloads_and_unsupported_encodings_return_null(spark):
    rows = [
        (b"\xff" * 9, "text/html", encoding)
        for encoding in ("gzip", "deflate", "zstd", "br")
    ]
    assert extract_page_texts(spark, rows) == [None] * len(rows)


def test_page_over_decompression_limit_is_rejected_not_truncated(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_INFLATED_BYTES", len(PAGE) - 1)
    assert not any(
        web_pages._parse_page(payload, "text/html", encoding)
        for payload, encoding in COMPRESSED_PAYLOADS
    )


def test_charset_detection_matches_browsers(spark):
    text = "“café” 5 €"
    rows = [
        (codecs.BOM_UTF8 + text.encode(), "text/html; charset=iso-8859-1"),
        (codecs.BOM_UTF16_LE + text.encode("utf-16-le"), "text/html"),
        (codecs.BOM_UTF16_BE + text.encode("utf-16-be"), "text/plain; charset=utf-8"),
        (text.encode("cp1252"), "text/html; charset=ISO-8859-1"),
        (text.encode(), "text/html; charset=no-such-set"),
    ]
    assert extract_page_texts(spark, [(*row, "") for row in rows]) == [text] * len(rows)
