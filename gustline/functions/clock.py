"""Helpers for a message's two timestamp types: UTC and local without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `to_date` and `date_format` depend on the session time zone. These functions
do not, so results are the same in every session and local timestamps are unaffected by daylight saving gaps.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column
from gustline.functions.numbers import floor_div

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_SECONDS_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def add_micros(instant: ColumnOrName, micros: int | Column) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def period_index(instant: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `instant`, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), period_micros)


def period_start(instant: ColumnOrName, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length UTC period."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)))


def hour_ending(instant: ColumnOrName) -> Column:
    """Return the end of a timestamp's UTC hour, e.g. 10:00:00 maps to 11:00."""
    return add_micros(period_start(instant, MICROS_PER_HOUR), MICROS_PER_HOUR)


def local_hour_ending(local_time: ColumnOrName) -> Column:
    """Return the end of a local timestamp's hour, in local time."""
    midnight = as_column(local_time).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(local_time) + 1, midnight)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, MICROS_PER_DAY).cast("int"))


def utc_day_of_hour(hour_end: ColumnOrName = "enq_utctime") -> Column:
    """Return the UTC start date of the hour ending at `hour_end`."""
    return utc_day(add_micros(hour_end, -MICROS_PER_HOUR))


def local_hour_start(hour_end: ColumnOrName = "rec_datetime") -> Column:
    """Return the local start time of the hour ending at `hour_end`."""
    return as_column(hour_end) - F.expr("INTERVAL 1 HOUR")


def local_day_of_hour(hour_end: ColumnOrName = "rec_datetime") -> Column:
    """Return the local start date of the hour ending at `hour_end`."""
    return local_hour_start(hour_end).cast("date")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH))


def ntz_to_micros(local_time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, interpreting it as UTC."""
    seconds = (as_column(local_time) - F.expr(_NTZ_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def parse_local_time(text: ColumnOrName = "rec_time") -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss.SSSSSS as TIMESTAMP_NTZ. Return null for any other format."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_SECONDS_PATTERN + r"\.\d{6}\z"), text.try_cast("timestamp_ntz")
    )


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss[.fraction]Z as a timestamp. Return null for any other format."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_SECONDS_PATTERN + r"(\.\d+)?Z\z"), text.try_cast("timestamp")
    )


def format_iso_timestamp(local_time: ColumnOrName) -> Column:
    """Format a TIMESTAMP_NTZ as yyyy-MM-ddTHH:mm:ss.SSSSSS."""
    without_trailing_zeros = F.replace(
        as_column(local_time).cast("string"), F.lit(" "), F.lit("T")
    )
    return F.overlay(F.lit("0000-00-00T00:00:00.000000"), without_trailing_zeros, 1)


def utc_seconds_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    return to_utc_ntz(period_start(instant, MICROS_PER_SECOND)).cast("string")


def utc_hour_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH in UTC."""
    hour = F.pmod(period_index(instant, MICROS_PER_HOUR), F.lit(24)).cast("string")
    return F.concat(utc_day(instant).cast("string"), F.lit("-"), F.lpad(hour, 2, "0"))
