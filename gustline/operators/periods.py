"""Roll up hourly facts by period and district. Means always come from hourly values, not intermediate means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day_of_hour
from gustline.operators.facts import hourly_facts
from gustline.operators.sites import with_district
from gustline.schemas import HOUR_KEY

GRAINS = ("hour", "day", "week", "month")


def total_rainfall() -> Column:
    """Return an aggregate expression that sums hourly rainfall."""
    return F.sum("rainfall_hour").cast("decimal(18,1)").alias("rainfall")


def weather_extremes() -> list[Column]:
    """Return aggregate expressions for minimum and maximum temperature and maximum wind gust."""
    return [
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.max("wind_gust_max").alias("wind_gust_max"),
    ]


def rollup_period(hourly: DataFrame, grain: str) -> DataFrame:
    """Aggregate each device's hourly facts by local hour, day, week (starting Monday) or month."""
    return hourly.sparkSession.sql(build_rollup_sql("{hours}", grain), hours=hourly)


def build_rollup_sql(relation: str, grain: str) -> str:
    """Build the `rollup_period` query over `relation` as Spark SQL, so it can be stored as a catalog view."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    hour_start = "rec_datetime - INTERVAL 1 HOUR"
    day = f"CAST({hour_start} AS date)"
    period = {"hour": hour_start, "day": day}.get(grain, f"trunc({day}, '{grain}')")
    return f"""
        SELECT device_id, CAST({period} AS timestamp_ntz) AS period_start, count(*) AS hours,
               CAST(sum(rainfall_hour) AS decimal(18,1)) AS rainfall,
               min(temp_min) AS temp_min, max(temp_max) AS temp_max, max(wind_gust_max) AS wind_gust_max,
               CAST(try_divide(sum(wind_avg), count(wind_avg)) AS decimal(10,1)) AS wind_avg,
               min(humidity_min) AS humidity_min, max(humidity_max) AS humidity_max,
               min(air_pressure_min) AS air_pressure_min, max(air_pressure_max) AS air_pressure_max
        FROM {relation} WHERE rec_datetime IS NOT NULL GROUP BY ALL"""


def build_merged_daily_view(stored_hours: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate stored hours by device and UTC day, falling back to messages for hours not yet loaded."""
    metrics = F.struct("rainfall_hour", "temp_min", "temp_max", "wind_gust_max")
    stored = stored_hours.select(*HOUR_KEY, metrics.alias("stored"))
    live = hourly_facts(messages).select(*HOUR_KEY, metrics.alias("live"))
    merged = stored.join(live, HOUR_KEY, "full").withColumn(
        "chosen", F.coalesce("stored", "live")
    )
    return (
        merged.select(
            *HOUR_KEY, F.col("stored").isNotNull().alias("is_stored"), "chosen.*"
        )
        .groupBy("device_id", utc_day_of_hour().alias("utc_day"))
        .agg(
            F.count_if("is_stored").alias("stored_hours"),
            F.count_if(~F.col("is_stored")).alias("live_hours"),
            total_rainfall(),
            *weather_extremes(),
        )
    )


def aggregate_device_days(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly facts by device and UTC day, including the counts needed for downstream means."""
    return hourly.groupBy("device_id", utc_day_of_hour().alias("utc_day")).agg(
        F.count("*").alias("hours"),
        F.count("rainfall_hour").alias("gauged_hours"),
        total_rainfall(),
        *weather_extremes(),
    )


def rollup_by_district(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate metrics by district and UTC day, with subtotals per dimension and a fleet-wide total."""
    levels = F.lit(["district_day", "district", "day", "fleet"])
    cube = (
        with_district(aggregate_device_days(hourly), stations)
        .cube("district", "utc_day")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("rollup_level"),
            F.count_distinct("device_id").alias("devices"),
            F.sum("hours").alias("device_hours"),
            *weather_extremes(),
            F.try_divide(F.sum("rainfall").cast("double"), F.sum("gauged_hours")).alias(
                "mean_hourly_rain"
            ),
        )
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def daily_top_stations(hourly: DataFrame, places: int = 10) -> DataFrame:
    """Rank the hottest, coldest, wettest and gustiest devices per UTC day, breaking ties by lowest id.

    Spark applies the limit on `place` in every task before the shuffle, so no task ranks a whole day.
    """
    categories = {
        "hottest": F.col("temp_max"),
        "coldest": F.col("temp_min"),
        "wettest": F.when(F.col("rainfall") > 0, F.col("rainfall").cast("double")),
        "gustiest": F.col("wind_gust_max"),
    }
    scores = (
        aggregate_device_days(hourly)
        .withColumns(categories)
        .unpivot(["utc_day", "device_id"], list(categories), "category", "score")
        .filter(F.col("score").isNotNull())
        .withColumn(
            "merit",
            F.when(F.col("category") == "coldest", -1).otherwise(1) * F.col("score"),
        )
    )
    rank_window = Window.partitionBy("utc_day", "category").orderBy(
        F.desc("merit"), "device_id"
    )
    ranked = scores.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select("utc_day", "category", "place", "device_id", "score")
