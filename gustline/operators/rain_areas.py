"""Rain system tracking: spatiotemporal clustering of wet station-hours across the network."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, period_index
from gustline.functions.geometry import (
    AXES,
    EARTH_RADIUS_M,
    ROUNDING_TOLERANCE_M,
    bounding_box,
    point_to_box,
    grid_cell,
    distance_m,
    min_box_distance,
)
from gustline.operators.components import connected_components
from gustline.operators.grid import find_nearby_cell_pairs, get_station_locations
from gustline.operators.periods import total_rainfall
from gustline.workspace import materialize

PATCH_KEY = ["cube", "hour"]

# Resolution of the finer grid used to compare the boundary stations of two patches.
CELLS_PER_RADIUS = 32


def find_rain_systems(
    hours: DataFrame, stations: DataFrame, radius_m: int = 25_000
) -> DataFrame:
    """Group wet station-hours into connected components and summarise each as a rain system.

    Two wet hours are connected if they are at most an hour and `radius_m` apart. To avoid a pairwise join
    of stations, the grid is sized so that all wet stations in one cube and hour are connected. They form a
    single vertex, called a patch, so the graph grows with the area covered rather than with station density.
    """
    cube_diagonal_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cube_side_m = cube_diagonal_m / math.sqrt(len(AXES))
    locations = get_station_locations(stations).withColumn(
        "cube", grid_cell("place", cube_side_m)
    )
    wet_hours = materialize(
        hours.filter(F.col("rainfall_hour") > 0)
        .select(
            "row_id",
            "device_id",
            "rainfall_hour",
            period_index("enq_utctime", MICROS_PER_HOUR).alias("hour"),
        )
        .join(locations, "device_id")
    )
    extreme_points = [
        agg_fn("place", f"place.{axis}")
        for axis in AXES
        for agg_fn in (F.min_by, F.max_by)
    ]
    patches = materialize(
        wet_hours.groupBy(PATCH_KEY).agg(
            F.min("row_id").alias("patch"),
            bounding_box("place").alias("box"),
            F.array_distinct(F.array(*extreme_points)).alias("outposts"),
        )
    )
    nearby_cubes = find_nearby_cell_pairs(
        locations, cube_side_m, radius_m + ROUNDING_TOLERANCE_M
    )
    systems = connected_components(
        _find_connected_patches(wet_hours, patches, nearby_cubes, radius_m)
    )
    membership = patches.join(systems.toDF("patch", "system"), "patch", "left").select(
        *PATCH_KEY, F.coalesce("system", "patch").alias("system")
    )
    return (
        wet_hours.join(membership, PATCH_KEY)
        .groupBy("system")
        .agg(
            F.timestamp_micros(F.min("hour") * MICROS_PER_HOUR).alias("first_hour"),
            F.min(F.struct("hour", "device_id"))["device_id"].alias("first_device"),
            F.timestamp_micros(F.max("hour") * MICROS_PER_HOUR).alias("last_hour"),
            F.count("*").alias("cells"),
            F.count_distinct("device_id").alias("devices"),
            total_rainfall(),
            F.max("rainfall_hour").alias("peak_rainfall"),
        )
        .drop("system")
    )


def _find_connected_patches(
    wet_hours: DataFrame, patches: DataFrame, nearby_cubes: DataFrame, radius_m: int
) -> DataFrame:
    """Return the edges (`a`, `b`) between connected patches.

    Bounding boxes prune most candidate pairs, and the extreme points on each axis confirm most others.
    Boundary stations are compared only for the pairs that remain unresolved.
    """
    search_radius_m = radius_m + ROUNDING_TOLERANCE_M
    other_patches = patches.toDF(*(f"other_{name}" for name in patches.columns))
    extremes_in_range = F.exists(
        "outposts",
        lambda point: F.exists(
            "other_outposts",
            lambda other_point: distance_m(point, other_point) <= radius_m,
        ),
    )
    candidate_pairs = materialize(
        patches.join(nearby_cubes, "cube")
        .withColumn("other_hour", F.explode(F.array("hour", F.col("hour") + 1)))
        .filter(
            (F.col("hour") < F.col("other_hour"))
            | (F.col("cube") < F.col("other_cube"))
        )
        .join(other_patches, ["other_cube", "other_hour"])
        .filter(min_box_distance("box", "other_box") <= search_radius_m)
        .withColumn("proven", extremes_in_range)
        .withColumnsRenamed({"patch": "a", "other_patch": "b"})
        .drop("outposts", "other_outposts")
    )

    def get_boundary_points(
        cube_col: str, hour_col: str, other_box_col: str
    ) -> DataFrame:
        unresolved_pairs = candidate_pairs.filter(~F.col("proven")).select(
            "a", "b", cube_col, hour_col, other_box_col
        )
        points = unresolved_pairs.toDF("a", "b", *PATCH_KEY, "facing").join(
            wet_hours, PATCH_KEY
        )
        return (
            points.filter(
                min_box_distance(point_to_box("place"), "facing") <= search_radius_m
            )
            .select("a", "b", "place")
            .distinct()
        )

    left, right = key_by_cell_pair(
        get_boundary_points("cube", "hour", "other_box"),
        get_boundary_points("other_cube", "other_hour", "box"),
        radius_m,
    )
    join_condition = (F.col("meeting") == F.col("far_meeting")) & (
        distance_m("place", "far_place") <= radius_m
    )
    confirmed = left.join(
        right.toDF("far_meeting", "far_place"), join_condition, "semi"
    )
    return (
        candidate_pairs.filter("proven")
        .select("a", "b")
        .unionByName(confirmed.select("meeting.a", "meeting.b").distinct())
    )


def key_by_cell_pair(
    left: DataFrame, right: DataFrame, radius_m: int
) -> tuple[DataFrame, DataFrame]:
    """Give the boundary points of each patch pair (`a`, `b`) one join key, `meeting`, per candidate cell pair.

    A point is paired only with cells whose bounding box is in range. Two dense clusters just out of range thus
    leave few points to compare, spread over many keys. The grid bounds the number of cells per patch, and
    therefore the number of keys per patch pair.
    """
    search_radius_m = radius_m + ROUNDING_TOLERANCE_M
    cell_key = ["a", "b", "cell"]
    cell = grid_cell("place", radius_m / CELLS_PER_RADIUS)
    left, right = (
        materialize(points.withColumn("cell", cell)) for points in (left, right)
    )
    left_boxes, right_boxes = (
        points.groupBy(cell_key).agg(bounding_box("place").alias("box"))
        for points in (left, right)
    )
    cell_pairs = (
        left_boxes.join(right_boxes.toDF("a", "b", "far_cell", "far_box"), ["a", "b"])
        .filter(min_box_distance("box", "far_box") <= search_radius_m)
        .withColumn("meeting", F.struct(*cell_key, "far_cell"))
    )

    def assign_join_keys(
        points: DataFrame, cell_col: str, other_box_col: str
    ) -> DataFrame:
        candidates = points.join(
            cell_pairs.select(
                "a", "b", F.col(cell_col).alias("cell"), other_box_col, "meeting"
            ),
            cell_key,
        )
        return candidates.filter(
            min_box_distance(point_to_box("place"), other_box_col) <= search_radius_m
        ).select("meeting", "place")

    return assign_join_keys(left, "cell", "far_box"), assign_join_keys(
        right, "far_cell", "box"
    )
