"""Validate archive lines against the message schema.

Spark's JSON reader is too permissive in two ways. It ignores trailing content after an object, so each line
is wrapped in an envelope that is only valid if it contains exactly one value. It also coerces any value in
a string field to a string, so the few lines that may be affected are parsed again to check their types.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_utc_time
from gustline.functions.columns import prevent_pushdown
from gustline.schemas import ARCHIVE_RECORD, MESSAGE_FIELDS

GOOD = "good"
BLANK = "blank"
MESSAGE_COLUMNS = ["device_id", *MESSAGE_FIELDS, "enqueued_utc", "message_id"]
KNOWN_FIELDS = ("deviceId", *MESSAGE_FIELDS, "EventEnqueuedUtcTime", "IoTHub")

_TEXT_FIELDS = ("deviceId", "rec_time", "wind_pos", "EventEnqueuedUtcTime")
_TEXT_VARIANT_SCHEMA = ", ".join(
    [*(f"{name} variant" for name in _TEXT_FIELDS), "IoTHub struct<MessageID variant>"]
)
_JSON_LITERAL_PATTERN = r'^(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation `outcome` and message columns, which are only meaningful for valid lines.

    The outcome is the first match among 'blank', 'malformed' (not one complete JSON object),
    'wrong_type', 'no_device', 'no_time' and 'good'.
    """
    record = F.col("_record")
    is_object = parse_json_object("struct<_none string>", F.isnotnull)
    maybe_coerced = reduce(
        or_, (text.rlike(_JSON_LITERAL_PATTERN) for text in _get_text_columns(record))
    )
    outcome = (
        F.when(record.isNull() & (F.trim("line_text") == ""), BLANK)
        .when(record.isNull(), F.when(is_object, "wrong_type").otherwise("malformed"))
        .when(
            maybe_coerced
            & ~parse_json_object(
                f"struct<{_TEXT_VARIANT_SCHEMA}>", _contains_only_strings
            ),
            "wrong_type",
        )
        .when(record["deviceId"].isNull(), "no_device")
        .when(F.col("enqueued_utc").isNull(), "no_time")
        .otherwise(GOOD)
    )
    validated = (
        lines.withColumn(
            "_record", prevent_pushdown(parse_json_object(f"struct<{ARCHIVE_RECORD}>"))
        )
        .withColumn(
            "enqueued_utc",
            prevent_pushdown(parse_utc_time("_record.EventEnqueuedUtcTime")),
        )
        .withColumn("outcome", prevent_pushdown(outcome))
    )
    return validated.select(
        *lines.columns,
        "outcome",
        record["deviceId"].alias("device_id"),
        *(f"_record.{name}" for name in MESSAGE_FIELDS),
        "enqueued_utc",
        F.col("_record.IoTHub.MessageID").alias("message_id"),
    )


def extract_valid_messages(lines: DataFrame) -> DataFrame:
    """Return the messages from valid lines, each with its `file_path`."""
    return (
        validate_lines(lines)
        .filter(F.col("outcome") == GOOD)
        .select("file_path", *MESSAGE_COLUMNS)
    )


def parse_json_object(
    schema: str, transform: Callable[[Column], Column] = lambda parsed: parsed
) -> Column:
    """Parse `line_text`, yielding null unless it is exactly one JSON object matching `schema`, then apply `transform`."""
    # Use the line's hash as a sentinel: it cannot occur in the line by accident, so it proves the whole line parsed.
    sentinel = F.xxhash64("line_text")
    wrapped = F.concat(
        F.lit('{"line":['),
        "line_text",
        F.lit('],"seal":'),
        sentinel.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped,
        f"line array<{schema}>, seal bigint, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        is_valid = (
            envelope["unparsed"].isNull()
            & (envelope["seal"] == sentinel)
            & (F.size(envelope["line"]) == 1)
        )
        return transform(F.when(is_valid, F.get(envelope["line"], 0)))

    return F.transform(F.array(parsed), unwrap)[0]


def _get_text_columns(record: Column) -> list[Column]:
    return [*(record[name] for name in _TEXT_FIELDS), record["IoTHub"]["MessageID"]]


def _contains_only_strings(variants: Column) -> Column:
    checks = (
        F.schema_of_variant(value).isin("STRING", "VOID") | value.isNull()
        for value in _get_text_columns(variants)
    )
    return reduce(and_, checks, variants.isNotNull())
