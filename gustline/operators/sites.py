"""Enrich rows with site settings from the station registry, which grows with the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.lookup import join_lookup_table

UNKNOWN_DISTRICT = "(unknown)"


def with_station_setting(
    df: DataFrame, stations: DataFrame, setting: str, spread_by: str | None = None
) -> DataFrame:
    """Left join the registry's `setting` column, which is null for unregistered devices.

    Raw messages and readings can be skewed by device, so pass `spread_by`, the column used to distribute
    them in the join. Rows that are already aggregated per device do not need it.
    """
    registry = stations.select("device_id", setting)
    if spread_by:
        return join_lookup_table(df, registry, ["device_id"], spread_by)
    return df.join(registry, "device_id", "left")


def with_district(
    df: DataFrame, stations: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add each row's `district` from the registry, defaulting to '(unknown)'."""
    enriched = with_station_setting(df, stations, "district", spread_by)
    return enriched.withColumn(
        "district", F.coalesce("district", F.lit(UNKNOWN_DISTRICT))
    )
