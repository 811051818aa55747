"""Dashboard views of the hot path: latest conditions and line charts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import to_micros, period_start
from gustline.operators.messages import deduplicate_messages
from gustline.operators.timeline import Timeline, total

TILE_MEASURES = ["temp_out", "hum_out", "abs_pres", "wind_avg", "wind_gust"]
CHART_SERIES = {"temperature": "temp_out", "pressure": "abs_pres", "gust": "wind_gust"}
HUB_ORDER = ["enqueued_utc", "hub_seq"]


def latest_message() -> Column:
    """Build the `latest` struct aggregate: the last enqueued message's time, sequence number and tile measures."""
    return F.max(F.struct(*HUB_ORDER, *TILE_MEASURES)).alias("latest")


def latest_conditions(messages: DataFrame) -> DataFrame:
    """Return each device's most recently enqueued measures from a batch or streaming DataFrame."""
    return (
        messages.groupBy("device_id")
        .agg(latest_message())
        .select("device_id", "latest.*")
    )


def live_series(messages: DataFrame) -> DataFrame:
    """Convert messages to chart points, numbered from 1 per device and series. Null values are skipped."""
    deduplicated = deduplicate_messages(
        messages, "enqueued_utc", *CHART_SERIES.values()
    )
    return number_chart_points(
        deduplicated, Timeline.fit(messages, ["device_id"], HUB_ORDER)
    )


def number_chart_points(messages: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute `live_series` for messages that are already deduplicated."""
    prior_counts = {
        series: total(F.isnotnull(measure)) for series, measure in CHART_SERIES.items()
    }
    with_counts = timeline.look_back(messages, **prior_counts)
    points = [
        F.struct(
            F.lit(series).alias("series"),
            (F.col(series) + 1).alias("point_no"),
            F.col(measure).alias("reading"),
        )
        for series, measure in CHART_SERIES.items()
    ]
    return (
        with_counts.select("device_id", *HUB_ORDER, F.inline(F.array(*points)))
        .filter(F.col("reading").isNotNull())
        .select("device_id", "series", "point_no", "hub_seq", "enqueued_utc", "reading")
    )


def downsample_chart(
    messages: DataFrame, bucket: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum point per time bucket, preserving peaks."""
    buckets = (
        deduplicate_messages(messages, "enqueued_utc", *CHART_SERIES.values())
        .groupBy(
            "device_id",
            period_start("enqueued_utc", to_micros(bucket)).alias("bucket_start"),
        )
        .agg(
            F.array(
                *(
                    _ohlc_agg(series, measure)
                    for series, measure in CHART_SERIES.items()
                )
            ).alias("candles")
        )
    )
    ohlc = buckets.select("device_id", "bucket_start", F.inline("candles")).filter(
        "points > 0"
    )
    return ohlc.select("device_id", "series", *ohlc.drop("device_id", "series").columns)


def _ohlc_agg(series: str, measure: str) -> Column:
    """Build the open/high/low/close (OHLC) aggregate for one series within a bucket."""
    value = F.col(measure)

    def struct_if_not_null(*fields: Column | str) -> Column:
        return F.when(value.isNotNull(), F.struct(*fields))

    return F.struct(
        F.lit(series).alias("series"),
        F.count(value).alias("points"),
        F.min(struct_if_not_null(*HUB_ORDER, measure))[measure].alias("open_value"),
        F.max(struct_if_not_null(*HUB_ORDER, measure))[measure].alias("close_value"),
        F.min(value).alias("low_value"),
        F.max(value).alias("high_value"),
        F.min(struct_if_not_null(value, "enqueued_utc"))["enqueued_utc"].alias(
            "low_at"
        ),
        F.min(struct_if_not_null(-value, "enqueued_utc"))["enqueued_utc"].alias(
            "high_at"
        ),
    )
