"""Spatial queries over the station network."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import neighbours, pressure_network, rain_areas, rain_map
from gustline.plans import inputs
from gustline.plans.sql_parts import (
    HOUR_DAY,
    GEOLOCATED_STATIONS,
    STORED_HOURS,
    distance_sql,
)
from gustline.sources.tables import save_table
from gustline.workspace import make_unique_path


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours, whose tiles are a fallback when it stops reporting."""
    return neighbours.find_nearest_stations(inputs.stations(spark, data_dir))


NEAREST_STATIONS_SQL = f"""
    SELECT device_id,
           row_number() OVER (PARTITION BY device_id ORDER BY distance_m, neighbour_id)::INT AS neighbour_no,
           neighbour_id, distance_m
    FROM (SELECT a.device_id, b.device_id AS neighbour_id, {distance_sql("a", "b")} AS distance_m
          FROM {GEOLOCATED_STATIONS} a JOIN {GEOLOCATED_STATIONS} b
            ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5 AND a.device_id <> b.device_id)
    WHERE distance_m <= 50000 QUALIFY neighbour_no <= 5"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's hourly temperature against its neighbours to detect poor siting and faulty sensors."""
    hourly_facts = inputs.stored_hours(spark, data_dir)
    return neighbours.check_neighbour_temperatures(
        hourly_facts, nearest_stations(spark, data_dir)
    )


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
    WITH hours AS (SELECT * FROM {STORED_HOURS} WHERE temp_max IS NOT NULL)
    SELECT own.device_id, own.enq_utctime, own.temp_max, count(*) AS neighbours,
           median(other.temp_max)::DECIMAL(10, 2) AS neighbour_median,
           (own.temp_max - neighbour_median)::DECIMAL(10, 2) AS deviation, abs(deviation) > 5 AS suspect
    FROM hours own JOIN ({NEAREST_STATIONS_SQL}) USING (device_id)
    JOIN hours other ON other.device_id = neighbour_id AND other.enq_utctime = own.enq_utctime
    GROUP BY own.device_id, own.enq_utctime, own.temp_max HAVING count(*) >= 2"""


def daily_rainfall_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the stations' daily rainfall onto a 0.25-degree grid."""
    return rain_map.interpolate_daily_rainfall(
        inputs.stored_hours(spark, data_dir), inputs.stations(spark, data_dir)
    )


DAILY_RAINFALL_MAP_SQL = f"""
    WITH gauge_days AS (
        SELECT device_id, {HOUR_DAY} AS utc_day, sum(rainfall_hour) AS total
        FROM {STORED_HOURS} GROUP BY ALL HAVING count(rainfall_hour) >= 20
    ), grid AS (
        SELECT latitude, unnest(range(-720, 720)) / 4 AS longitude
        FROM (SELECT unnest(range(-360, 361)) / 4 AS latitude)
    ), in_reach AS (
        SELECT device_id, g.*, {distance_sql("s", "g")} AS distance_m
        FROM {GEOLOCATED_STATIONS} s JOIN grid g ON g.latitude BETWEEN s.latitude - 0.25 AND s.latitude + 0.25
        WHERE distance_m <= 25000)
    SELECT utc_day, latitude::DECIMAL(5, 2) AS grid_lat, longitude::DECIMAL(5, 2) AS grid_lon,
           count(*) AS gauges,
           sum(total / greatest(distance_m, 1000) ^ 2) / sum(1 / greatest(distance_m, 1000) ^ 2) AS rainfall
    FROM gauge_days JOIN in_reach USING (device_id) GROUP BY ALL"""


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain systems across the network by linking wet device-hours that are adjacent in space and time."""
    return rain_areas.find_rain_systems(
        inputs.stored_hours(spark, data_dir), inputs.stations(spark, data_dir)
    )


def pressure_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and save the bias corrections that align neighbouring barometers."""
    hourly_facts = inputs.stored_hours(spark, data_dir)
    stations = inputs.stations(spark, data_dir)
    corrections = pressure_network.estimate_pressure_corrections(hourly_facts, stations)
    return save_table(
        corrections, make_unique_path(spark, "pressure-corrections")
    ).drop("correction")
