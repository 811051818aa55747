"""Geospatial helpers using Earth-centred Cartesian coordinates in metres.

3D coordinates need no special handling for the poles or the antimeridian, and a chord is never longer
than its arc. A cubic grid therefore finds all points within a given radius of any location.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Distances are rounded to whole metres, so the search radius must be padded by this tolerance.
ROUNDING_TOLERANCE_M = 1.0


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return _vector(
        [
            xy_radius * F.cos(lon_rad),
            xy_radius * F.sin(lon_rad),
            F.sin(lat_rad) * EARTH_RADIUS_M,
        ]
    )


def distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance between two points, rounded to whole metres."""
    half_angle = F.asin(
        F.least(chord_distance(point_a, point_b) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    )
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)


def chord_distance(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(
        [as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES]
    )


def grid_cell(point: ColumnOrName, cell_size: float | Column) -> Column:
    """Return the cell containing `point` in a cubic grid with edge length `cell_size`."""
    return _vector([F.floor(as_column(point)[axis] / cell_size) for axis in AXES])


def bounding_box(point_col: str) -> Column:
    """Aggregate points into an axis-aligned bounding box with `low` and `high` corners."""
    low, high = (
        _vector([agg_fn(f"{point_col}.{axis}") for axis in AXES])
        for agg_fn in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def point_to_box(point: ColumnOrName) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(as_column(point).alias("low"), as_column(point).alias("high"))


def min_box_distance(box_a: ColumnOrName, box_b: ColumnOrName) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _euclidean_norm(
        [F.greatest(*gaps, F.lit(0.0)) for gaps in _axis_gaps(box_a, box_b)]
    )


def max_box_distance(box_a: ColumnOrName, box_b: ColumnOrName) -> Column:
    """Return the maximum Euclidean distance between a point in `box_a` and a point in `box_b`."""
    return _euclidean_norm([F.least(*gaps) for gaps in _axis_gaps(box_a, box_b)])


def _axis_gaps(box_a: ColumnOrName, box_b: ColumnOrName) -> list[tuple[Column, Column]]:
    """Return the signed gaps per axis: each box's lower bound minus the other's upper bound."""
    box_a, box_b = as_column(box_a), as_column(box_b)
    return [
        (
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
        )
        for axis in AXES
    ]


def _vector(components: list[Column]) -> Column:
    return F.struct(
        *(
            component.alias(axis)
            for component, axis in zip(components, AXES, strict=True)
        )
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(
        reduce(
            lambda left, right: left + right,
            (component * component for component in components),
        )
    )
