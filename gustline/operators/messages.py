"""Flatten and deduplicate hub messages for downstream operators."""

from pyspark.sql import DataFrame


def flatten_envelopes(hub_messages: DataFrame) -> DataFrame:
    """Replace the `envelope` struct with its `message_id` and `temperature_alert` fields."""
    return hub_messages.select(
        "*", "envelope.message_id", "envelope.temperature_alert"
    ).drop("envelope")


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `hub_seq` with its `device_id` and the given columns.

    Hub redeliveries are exact duplicates, so `distinct` is sufficient, and its partial aggregation
    removes most of them before the shuffle.
    """
    return messages.select("hub_seq", "device_id", *columns).distinct()
