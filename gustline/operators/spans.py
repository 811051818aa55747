"""Time range predicates for data skipping, built from the timestamps present in a DataFrame."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gustline.functions.clock import timestamp_literal, period_index

MAX_SPANS = 32


def build_time_range_filter(df: DataFrame, time: str, slot_micros: int) -> Column:
    """Build a filter on the `time` column whose ranges cover all rows of `df` and exclude the largest gaps.

    With a single min/max range, one outlier could force a scan of the whole history. This collects one row
    per non-empty slot of `slot_micros` to the driver, so the amount is bounded by the time span of the data.
    """
    return build_slot_filter(collect_occupied_slots(df, time, slot_micros), time)


def collect_occupied_slots(
    df: DataFrame, time: str, slot_micros: int, *periods: Column
) -> list[Row]:
    """Collect the `low` and `high` epoch microseconds per non-empty slot and `periods`, sorted by slot."""
    bounds = F.unix_micros(F.min(time)).alias("low"), F.unix_micros(F.max(time)).alias(
        "high"
    )
    return sorted(
        df.groupBy(period_index(time, slot_micros), *periods).agg(*bounds).collect()
    )


def build_slot_filter(slots: list[Row], time: str) -> Column:
    """Build a filter on `time` that covers the result of `collect_occupied_slots` in at most `MAX_SPANS` ranges."""
    if not slots:
        return F.lit(False)
    indices_by_gap_desc = sorted(
        range(1, len(slots)), key=lambda i: slots[i - 1].high - slots[i].low
    )
    predicate = F.lit(False)
    for start, end in pairwise(
        [0, *sorted(indices_by_gap_desc[: MAX_SPANS - 1]), len(slots)]
    ):
        predicate |= F.col(time).between(
            timestamp_literal(slots[start].low), timestamp_literal(slots[end - 1].high)
        )
    return predicate
