"""Message id helpers. Clients reset their counter to 0 on every restart, so ids are not unique keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

# Prefixes that clients prepend to their counter to form message and correlation ids.
MESSAGE_PREFIX = "message_"
CORRELATION_PREFIX = "correlation_"


def format_id(prefix: str, number: ColumnOrName) -> Column:
    """Build an id from a prefix and a number, e.g. message_7."""
    return F.concat(F.lit(prefix), as_column(number).cast("string"))


def message_sequence(message_id: ColumnOrName) -> Column:
    """Extract the second underscore-delimited field of an id, or null if it has no underscore."""
    return F.get(F.split(message_id, "_"), 1)


def parse_sequence_number(sequence: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for any other string."""
    sequence = as_column(sequence)
    return F.when(sequence.rlike(r"^[0-9]{1,18}\z"), sequence.try_cast("bigint"))


def message_number(message_id: ColumnOrName) -> Column:
    """Extract N from an id that exactly matches message_N. Return null for any other id."""
    return F.regexp_extract(
        message_id, rf"^{MESSAGE_PREFIX}([0-9]{{1,18}})\z", 1
    ).try_cast("bigint")


def is_well_formed(message_id: ColumnOrName) -> Column:
    """Check whether an id is the message prefix followed only by digits. Return false for null."""
    return F.coalesce(
        as_column(message_id).rlike(rf"^{MESSAGE_PREFIX}[0-9]+\z"), F.lit(False)
    )
