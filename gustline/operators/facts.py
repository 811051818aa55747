"""Weather metrics aggregated from messages: hourly facts, device summaries and the legacy report."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.archive_paths import extract_partition_path
from gustline.functions.clock import (
    hour_ending,
    local_hour_ending,
    parse_local_time,
    to_utc_ntz,
)
from gustline.functions.columns import ColumnOrName
from gustline.functions.message_ids import message_sequence, parse_sequence_number
from gustline.functions.numbers import exact_difference, exact_mean, to_hundredths
from gustline.schemas import FACT_FIELDS, HOUR_KEY
from gustline.workspace import materialize

# The nine hourly metrics, and the message fields for which a summary stores both min and max.
METRIC_COLUMNS = [
    name for name in FACT_FIELDS if name not in (*HOUR_KEY, "rec_datetime")
]
_RANGE_SOURCE_COLUMNS = {
    "rain": "rain_total",
    "temp": "temp_out",
    "humidity": "hum_out",
    "air_pressure": "abs_pres",
}


def rainfall(counter: ColumnOrName = "rain_total") -> Column:
    """Aggregate rainfall as the rain counter's max minus its min. A counter reset inflates the result."""
    return exact_difference(F.max(counter), F.min(counter))


def summary_aggs() -> list[Column]:
    """Return mergeable partial aggregates for a group of messages. Nulls are ignored."""
    range_aggs = {
        f"{name}_{agg_func.__name__}": agg_func(field)
        for name, field in _RANGE_SOURCE_COLUMNS.items()
        for agg_func in (F.min, F.max)
    }
    return [
        F.count("*").alias("messages"),
        F.max(parse_local_time()).alias("rec_time_max"),
        *(agg_expr.alias(name) for name, agg_expr in range_aggs.items()),
        F.max("wind_gust").alias("wind_gust_max"),
        F.sum(to_hundredths("wind_avg")).alias("wind_sum"),
        F.count("wind_avg").alias("wind_count"),
    ]


def merge_metric(name: str) -> Column:
    """Build the aggregate that merges a summary column: min or max according to its suffix, otherwise sum."""
    return (
        {"min": F.min, "max": F.max}
        .get(name.rpartition("_")[2], F.sum)(name)
        .alias(name)
    )


def merge_summaries(
    summaries: DataFrame, key: Sequence[str] = tuple(HOUR_KEY)
) -> DataFrame:
    """Merge summaries into one row per key, keeping the same columns."""
    return summaries.groupBy(*key).agg(
        *(merge_metric(name) for name in summaries.columns if name not in key)
    )


def with_derived_metrics(summaries: DataFrame) -> DataFrame:
    """Add rainfall and mean wind speed, the two metrics that cannot be re-aggregated."""
    mean_wind = exact_mean(F.col("wind_sum"), F.col("wind_count"))
    return summaries.withColumns(
        {
            "rainfall_hour": exact_difference("rain_max", "rain_min"),
            "wind_avg": mean_wind,
        }
    )


def hourly_summaries(messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate messages by device, UTC enqueue hour and any `extra_keys`, such as the source file."""
    hour = hour_ending("enqueued_utc").alias("enq_utctime")
    return messages.groupBy(*extra_keys, "device_id", hour).agg(*summary_aggs())


def summaries_to_facts(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert hourly summaries to hourly facts, with `extra_columns` after the fact columns."""
    with_local_hour = summaries.withColumn(
        "rec_datetime", local_hour_ending("rec_time_max")
    )
    return with_derived_metrics(with_local_hour).select(*FACT_FIELDS, *extra_columns)


def hourly_facts(messages: DataFrame) -> DataFrame:
    """Compute one row of metrics per device and UTC enqueue hour in a single aggregation."""
    return summaries_to_facts(hourly_summaries(messages))


def device_summary(messages: DataFrame) -> DataFrame:
    """Compute one row of metrics per device over all its messages, with its lexicographically largest sequence."""
    last_sequence = F.max(message_sequence("message_id")).alias("last_sequence")
    device_metrics = with_derived_metrics(
        messages.groupBy("device_id").agg(last_sequence, *summary_aggs())
    )
    return device_metrics.select(
        "device_id", "last_sequence", *METRIC_COLUMNS
    ).withColumnRenamed("rainfall_hour", "rainfall")


def last_message_per_hour(messages: DataFrame) -> DataFrame:
    """Return the lexicographic and numeric maximum message sequence for each local hour and each UTC hour."""
    sequence = message_sequence("message_id")
    max_sequences = messages.groupBy(
        local_hour_ending(parse_local_time()).alias("local"),
        hour_ending("enqueued_utc").alias("utc"),
    ).agg(
        F.max(sequence).alias("last_text"),
        F.max(parse_sequence_number(sequence)).alias("last_number"),
    )
    return (
        max_sequences.withColumn("utc", to_utc_ntz("utc"))
        .unpivot(["last_text", "last_number"], ["local", "utc"], "clock", "hour_end")
        .filter(F.col("hour_end").isNotNull())
        .groupBy("clock", "hour_end")
        .agg(
            F.max("last_text").alias("last_text"),
            F.max("last_number").alias("last_number"),
        )
    )


def legacy_hourly_report(
    messages: DataFrame,
    unit: Literal["folder", "file_path"] = "folder",
    numeric_ids: bool = False,
) -> DataFrame:
    """Reproduce the legacy report, which joins devices to hours on their maximum message sequence.

    Metrics cover a device's whole folder or file. Within it, the sequence is the only join key, so devices
    can be dropped, duplicated or matched to another device's hours. Use this to explain old loads, and
    `hourly_facts` for new ones. Sequences compare as strings ('99' > '100') unless `numeric_ids` is set.
    """
    return _join_on_sequence(_finest_grain_summaries(messages, unit, numeric_ids), unit)


def diff_legacy_report(messages: DataFrame) -> DataFrame:
    """Find and classify the device hours where the per-folder legacy report differs from the hourly facts.

    An hour is `dropped` (no legacy row), `phantom` (no messages), `repeated` (multiple legacy rows), `mislabelled`
    (different local hour) or otherwise `wrong_figures` (different metrics). Both sides share one scan of the messages.
    """
    summaries = _finest_grain_summaries(messages, "folder", numeric_ids=False)
    metrics = F.struct(*METRIC_COLUMNS)
    expected = summaries_to_facts(
        merge_summaries(summaries.drop("folder", "rec_datetime", "sequence_max")),
        "messages",
    )
    legacy = (
        _join_on_sequence(summaries, "folder")
        .groupBy(HOUR_KEY)
        .agg(
            F.count("*").alias("legacy_rows"),
            F.sum("rainfall_hour").cast("decimal(18,1)").alias("legacy_rainfall"),
            F.min("rec_datetime").alias("legacy_datetime"),
            F.min(metrics).alias("legacy_figures"),
        )
    )
    difference = (
        F.when(F.isnull("legacy_rows"), "dropped")
        .when(F.isnull("messages"), "phantom")
        .when(F.col("legacy_rows") > 1, "repeated")
        .when(~F.equal_null("rec_datetime", "legacy_datetime"), "mislabelled")
        .when(metrics != F.col("legacy_figures"), "wrong_figures")
    )
    compared = expected.join(legacy, HOUR_KEY, "full").select(
        *HOUR_KEY,
        difference.alias("difference"),
        F.zeroifnull("legacy_rows").alias("legacy_rows"),
        F.zeroifnull("messages").alias("good_lines"),
        "rec_datetime",
        "rainfall_hour",
        "legacy_rainfall",
    )
    return compared.filter(F.isnotnull("difference"))


def _finest_grain_summaries(
    messages: DataFrame, unit: str, numeric_ids: bool
) -> DataFrame:
    """Aggregate by all keys of the legacy report, so that each of its groupings can be rolled up from the result."""
    sequence = message_sequence("message_id")
    with_keys = messages.withColumns(
        {
            "folder": extract_partition_path(),
            "rec_datetime": local_hour_ending(parse_local_time()),
            "enq_utctime": hour_ending("enqueued_utc"),
        }
    )
    last_sequence = F.max(
        parse_sequence_number(sequence) if numeric_ids else sequence
    ).alias("sequence_max")
    return materialize(
        with_keys.groupBy(unit, "rec_datetime", *HOUR_KEY).agg(
            last_sequence, *summary_aggs()
        )
    )


def _join_on_sequence(summaries: DataFrame, unit: str) -> DataFrame:
    hour_columns = ("rec_datetime", "enq_utctime")
    report = with_derived_metrics(
        merge_summaries(summaries.drop(*hour_columns), [unit, "device_id"])
    )
    for hour_column in hour_columns:
        report = report.join(
            summaries.groupBy(unit, hour_column).agg(merge_metric("sequence_max")),
            [unit, "sequence_max"],
        )
    return report.select(unit, *FACT_FIELDS)
