"""Extract text from HTTP payloads, handling what Spark SQL cannot: HTTP encodings, charsets and HTML entities."""

import codecs
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.llm.warc import GZIP_MAGIC

# A payload that inflates beyond this limit is assumed to be a decompression bomb and treated as unreadable.
MAX_INFLATED_BYTES = 256 * 2**20
PAGES_PER_CHUNK = 500

# HTML elements that do not introduce a line break.
INLINE_TAGS = set(
    "a abbr b bdi bdo cite code em font i kbd mark q s small span strong sub sup time u wbr".split()
)

_PAGE = "struct<title: string, text: string, links: array<struct<tag: string, url: string>>>"
_PAGE_TYPE = pa.struct(
    {
        "title": pa.string(),
        "text": pa.string(),
        "links": pa.list_(pa.struct({"tag": pa.string(), "url": pa.string()})),
    }
)
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (?P<raw>script|style|title)(?![\w-]) (?P<raw_attributes>[^>]*+)>? (?P<content>.*?) (?:</(?P=raw)\s*>|\Z)
           | /?(?P<tag>[a-z][\w:-]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LINK = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}


def extract_page_content(
    payload: Column, content_type: Column, codings: Column
) -> Column:
    """Extract the `title`, visible `text` and `links` from an HTML or plain-text payload.

    Returns null for other content types and for payloads that cannot be decoded.
    """

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), PAGES_PER_CHUNK):
                chunk = (
                    column.slice(start, PAGES_PER_CHUNK).to_pylist()
                    for column in columns
                )
                yield pa.array(list(map(_parse_page, *chunk)), _PAGE_TYPE)

    return F.arrow_udf(parse_batches, _PAGE)(
        payload, F.lower(F.coalesce(content_type, F.lit("text/html"))), F.lower(codings)
    )


def _parse_page(payload: bytes, content_type: str, codings: str) -> dict | None:
    is_html = "html" in content_type
    if not is_html and not content_type.startswith("text/plain"):
        return None
    try:
        for encoding in reversed(re.findall(r"[\w-]+", codings)):
            payload = _decode_content_encoding(payload, encoding)
    except (ValueError, zlib.error, zstandard.ZstdError):
        return None
    text = _decode_text(payload, content_type)
    return _parse_html(text) if is_html else {"title": None, "text": text, "links": []}


def _decode_content_encoding(payload: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return payload
    if encoding == "chunked":
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + size, len(payload))
            chunks.append(payload[size_match.end() : offset])
        # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
        return b"".join(chunks) if chunks or size_match else payload
    decompressed = _decompress(payload, encoding, MAX_INFLATED_BYTES + 1)
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise ValueError("the payload inflates too far")
    return decompressed


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding == "zstd":
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(payload, read_across_frames=True)
            .read(max_bytes)
        )
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"cannot undo the coding {encoding}")
    try:
        return _inflate_members(payload, max_bytes)
    except zlib.error:
        if encoding != "deflate":
            raise
    # Some servers send deflate without its zlib wrapper.
    return zlib.decompressobj(-zlib.MAX_WBITS).decompress(payload, max_bytes)


def _inflate_members(payload: bytes, max_bytes: int) -> bytes:
    """Decompress zlib or gzip data, including concatenated gzip members. Truncated input yields partial output."""
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
        decompressed += decompressor.decompress(payload, max_bytes - len(decompressed))
        payload = decompressor.unused_data
        if len(decompressed) == max_bytes or not payload.startswith(GZIP_MAGIC):
            return bytes(decompressed)


def _decode_text(payload: bytes, content_type: str) -> str:
    try:
        return (
            payload.decode(_detect_charset(payload, content_type), errors="replace")
            .encode()
            .decode("utf-8-sig")
        )
    except (LookupError, UnicodeError):
        return payload.decode("utf-8-sig", errors="replace")


def _detect_charset(payload: bytes, content_type: str) -> str:
    """Detect the charset as browsers do: a BOM overrides the declaration, and Latin-1 and ASCII map to Windows-1252."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return charset
    declared = _CHARSET.search(content_type.encode() + b" " + payload[:1024])
    charset = codecs.lookup(declared[1].decode()).name if declared else "utf-8"
    return "cp1252" if charset in ("iso8859-1", "ascii") else charset


def _parse_html(page: str) -> dict:
    titles, links = [], []

    def replace_markup(match: re.Match) -> str:
        raw_tag, raw_attributes, content, tag, attributes = match.groups("")
        tag = (raw_tag or tag).lower()
        if tag == "title":
            titles.append(_collapse_whitespace(content))
        if (attributes := raw_attributes or attributes) and (
            link := _LINK.search(attributes)
        ):
            links.append(
                {"tag": tag, "url": link[link.lastindex].strip().replace("&amp;", "&")}
            )
        return "\n" if tag and tag not in INLINE_TAGS else ""

    lines = map(
        _collapse_whitespace,
        _MARKUP.sub(replace_markup, page.replace("\n", " ")).split("\n"),
    )
    return {
        "title": titles[0] if titles else None,
        "text": "\n".join(filter(None, lines)),
        "links": links,
    }


def _collapse_whitespace(text: str) -> str:
    if "&" in text:
        text = html.unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
    return " ".join(text.split())
