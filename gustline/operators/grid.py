"""Spatial proximity search using equi-joins on 3D grid cells to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column
from gustline.functions.geometry import (
    AXES,
    bounding_box,
    min_box_distance,
    to_cartesian,
)


def get_station_locations(stations: DataFrame) -> DataFrame:
    """Return the `device_id` and Cartesian position (`place`) of stations that have both latitude and longitude."""
    return stations.dropna(subset=["latitude", "longitude"]).select(
        "device_id", to_cartesian("latitude", "longitude").alias("place")
    )


def explode_nearby_cells(
    df: DataFrame, box: ColumnOrName, radius: float | Column, cell_size: float | Column
) -> DataFrame:
    """Explode each row into one row per grid cell (`cube`) within `radius` of its bounding box on every axis."""
    for axis in AXES:
        first_cell = F.floor((as_column(box)["low"][axis] - radius) / cell_size)
        last_cell = F.floor((as_column(box)["high"][axis] + radius) / cell_size)
        df = df.withColumn(axis, F.explode(F.sequence(first_cell, last_cell)))
    return df.withColumn("cube", F.struct(*AXES)).drop(*AXES)


def find_nearby_cell_pairs(
    locations: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Find occupied cell pairs (`cube`, `other_cube`) whose points may be within `radius`, including self-pairs."""
    cells = locations.groupBy("cube").agg(bounding_box("place").alias("box"))
    candidates = explode_nearby_cells(
        cells.toDF("other_cube", "other_box"), "other_box", radius, cell_size
    )
    nearby_pairs = candidates.join(cells, "cube").filter(
        min_box_distance("box", "other_box") <= radius
    )
    return nearby_pairs.select("cube", "other_cube")
