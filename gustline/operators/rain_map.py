"""Daily rainfall interpolated from the stations onto a grid of latitudes and longitudes."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.geometry import (
    EARTH_RADIUS_M,
    ROUNDING_TOLERANCE_M,
    distance_m,
    to_cartesian,
)
from gustline.operators.periods import aggregate_device_days


def interpolate_daily_rainfall(
    hours: DataFrame,
    stations: DataFrame,
    spacing: Decimal = Decimal("0.25"),
    radius_m: int = 25_000,
    min_distance_m: int = 1_000,
    min_gauged_hours: int = 20,
) -> DataFrame:
    """Interpolate nearby gauge totals per UTC day and grid point using inverse distance weighting (power 2).

    Each gauge is exploded to the few grid points within `radius_m`, so the full grid is never built.
    """
    gauge_days = aggregate_device_days(hours).filter(
        F.col("gauged_hours") >= min_gauged_hours
    )
    weight = F.pow(F.greatest("distance_m", F.lit(min_distance_m)), -2)
    return (
        gauge_days.join(
            _find_grid_points_in_radius(stations, spacing, radius_m), "device_id"
        )
        .groupBy("utc_day", "grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("gauges"),
            (F.sum(weight * F.col("rainfall")) / F.sum(weight)).alias("rainfall"),
        )
    )


def _find_grid_points_in_radius(
    stations: DataFrame, spacing: Decimal, radius_m: int
) -> DataFrame:
    if spacing <= 0 or 180 % spacing or spacing % Decimal("0.01"):
        raise ValueError("spacing must be whole hundredths of a degree and divide 180")
    steps_per_180 = int(180 / spacing)
    angular_radius = (radius_m + ROUNDING_TOLERANCE_M) / EARTH_RADIUS_M

    def grid_index_range(centre_col: str, radius_deg: float | Column) -> Column:
        lower = F.col(centre_col) - radius_deg
        upper = F.col(centre_col) + radius_deg
        return F.sequence(
            F.floor(lower / float(spacing)), F.ceil(upper / float(spacing))
        )

    # A circle spans more degrees of longitude towards the poles, and all of them if it contains a pole.
    sin_lon_radius = math.sin(angular_radius) / F.cos(F.radians("latitude"))
    contains_pole = F.abs("latitude") + math.degrees(angular_radius) >= 90
    lon_indices = grid_index_range(
        "longitude",
        F.when(contains_pole, 180).otherwise(F.degrees(F.asin(sin_lon_radius))),
    )
    wrapped_indices = F.transform(
        lon_indices,
        lambda index: F.pmod(index + steps_per_180, F.lit(2 * steps_per_180))
        - steps_per_180,
    )
    return (
        stations.dropna(subset=["latitude", "longitude"])
        .withColumn(
            "north",
            F.explode(grid_index_range("latitude", math.degrees(angular_radius))),
        )
        .filter(F.abs("north") * 2 <= steps_per_180)
        .withColumn("east", F.explode(F.array_distinct(wrapped_indices)))
        .withColumn("grid_lat", (F.col("north") * spacing).cast("decimal(5,2)"))
        .withColumn("grid_lon", (F.col("east") * spacing).cast("decimal(5,2)"))
        .withColumn(
            "distance_m",
            distance_m(
                to_cartesian("latitude", "longitude"),
                to_cartesian("grid_lat", "grid_lon"),
            ),
        )
        .filter(F.col("distance_m") <= radius_m)
        .select("device_id", "grid_lat", "grid_lon", "distance_m")
    )
