"""Derive metadata and plain-text records from WARC response records, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import prevent_pushdown
from gustline.llm.warc import (
    head_length,
    head_text,
    get_header,
    parse_headers,
    record_id,
    sha1_digest,
    build_warc_record,
)
from gustline.llm.web_pages import extract_page_content


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each response in the binary column `record`.

    The metadata is JSON: all WARC and HTTP headers of the source, its declared and computed digests, and the
    page's title and links. The conversion is the page's visible text. Both reference the response in `WARC-Refers-To`
    and keep its URI and date, and the metadata references the conversion in `WARC-Concurrent-To`.

    Returns one row per derived record: `warc_type`, `record_id`, `refers_to`, `target_uri`, `date`, `content_type`,
    `content_length`, `block_digest`, `source_block_digest`, `source_payload_digest`, `source_intact` and the
    `record` itself. Any other input columns, regardless of name, are passed through in the `origin` struct.

    Null and non-response records are dropped, and empty input produces empty output. A response that is not
    readable HTML or plain text produces only metadata. Empty pages produce empty conversions, and long pages are
    never truncated. A response with a length or SHA-1 digest mismatch is converted with `source_intact` set to false.
    Missing headers are null. Ids are derived from the source, so reruns and duplicate responses produce identical
    records.
    """
    passthrough = (
        [F.struct("*").dropFields("record").alias("origin")]
        if len(records.columns) > 1
        else []
    )
    origin_cols = ["origin"] * len(passthrough)
    responses = _parse_responses(
        records.select(F.col("record").cast("binary").alias("record"), *passthrough)
    )

    conversion_id = F.when(F.isnotnull("page.text"), _derived_id("conversion"))
    structs = F.array(
        _build_record_struct(
            "metadata",
            _derived_id("metadata"),
            "application/json",
            _build_metadata_json(),
            conversion_id,
        ),
        _build_record_struct(
            "conversion",
            conversion_id,
            "text/plain; charset=utf-8",
            F.col("page.text"),
            F.lit(None),
        ),
    )
    source_cols = ("refers_to", "target_uri", "date")
    digest_cols = ("source_block_digest", "source_payload_digest", "source_intact")
    derived = responses.select(
        *source_cols, *digest_cols, *origin_cols, F.inline(structs)
    ).filter("block IS NOT NULL")
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Source-Block-Digest": "source_block_digest",
        "Source-Payload-Digest": "source_payload_digest",
        "Content-Type": "content_type",
    }
    return derived.withColumn("block_digest", sha1_digest(F.col("block"))).select(
        "warc_type",
        "record_id",
        *source_cols,
        "content_type",
        F.length("block").cast("bigint").alias("content_length"),
        "block_digest",
        *digest_cols,
        build_warc_record(
            {name: F.col(column) for name, column in headers.items()}, F.col("block")
        ).alias("record"),
        *origin_cols,
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse response records, check their integrity and extract their page content."""
    record, head, block, http, payload, offset = map(
        F.col, ("record", "head", "block", "http_head", "payload", "cut")
    )
    declared_length = get_header(head, "Content-Length").try_cast("int")
    is_http = F.substring(block, 1, 5) == F.lit(b"HTTP/")
    parts = (
        records.withColumn("cut", head_length(record))
        .withColumn("head", prevent_pushdown(head_text(record, offset)))
        .filter(
            head.startswith("WARC/")
            & (F.lower(get_header(head, "WARC-Type")) == "response")
        )
        .withColumn(
            "block",
            F.substring(
                record, offset + 1, F.coalesce(declared_length, F.length(record))
            ),
        )
        .withColumn("cut", F.when(is_http, head_length(block)).otherwise(0))
        .withColumns(
            {
                "http_head": head_text(block, offset),
                "payload": F.substr(block, offset + 1),
            }
        )
        .withColumns(
            {"block_sha1": sha1_digest(block), "payload_sha1": sha1_digest(payload)}
        )
    )
    media_type = F.when(offset > 0, get_header(http, "Content-Type")).otherwise(
        get_header(head, "Content-Type")
    )
    encodings = F.concat_ws(
        ",", get_header(http, "Content-Encoding"), get_header(http, "Transfer-Encoding")
    )
    parsed = parts.withColumns(
        {
            "refers_to": get_header(head, "WARC-Record-ID"),
            "target_uri": get_header(head, "WARC-Target-URI"),
            "date": get_header(head, "WARC-Date"),
            "source_block_digest": F.coalesce(
                get_header(head, "WARC-Block-Digest"), "block_sha1"
            ),
            "source_payload_digest": F.coalesce(
                get_header(head, "WARC-Payload-Digest"), "payload_sha1"
            ),
            "page": extract_page_content(payload, media_type, encodings),
        }
    )
    is_intact = (
        declared_length.eqNullSafe(F.length(block))
        & _is_digest_valid("block")
        & _is_digest_valid("payload")
    )
    return parsed.withColumn("source_intact", is_intact)


def _is_digest_valid(part: str) -> Column:
    """Check the declared SHA-1 digest, in base32 or hex. Digests from other algorithms are assumed valid."""
    declared = F.lower(f"source_{part}_digest")
    matches = (declared == F.lower(f"{part}_sha1")) | (
        declared == F.concat(F.lit("sha1:"), F.sha1(part))
    )
    return matches | ~declared.startswith("sha1:")


def _derived_id(warc_type: str) -> Column:
    return record_id(F.concat_ws(" ", F.lit(warc_type), "head", "block_sha1"))


def _build_metadata_json() -> Column:
    http = F.struct(
        F.regexp_extract("http_head", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        parse_headers(F.col("http_head")).alias("headers"),
    )
    computed = F.struct(
        F.col("block_sha1").alias("block_digest"),
        F.col("payload_sha1").alias("payload_digest"),
        F.length("payload").alias("payload_length"),
        F.col("source_intact").alias("intact"),
    )
    warc_headers = parse_headers(F.col("head")).alias("warc_headers")
    return F.to_json(
        F.struct(
            warc_headers,
            http.alias("http"),
            computed.alias("computed"),
            "page.title",
            "page.links",
        )
    )


def _build_record_struct(
    warc_type: str,
    warc_id: Column,
    content_type: str,
    content: Column,
    concurrent_to: Column,
) -> Column:
    return F.struct(
        F.lit(warc_type).alias("warc_type"),
        warc_id.alias("record_id"),
        concurrent_to.cast("string").alias("concurrent_to"),
        F.lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )
