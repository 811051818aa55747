"""Find each station's nearest neighbours and check its measurements against theirs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import utc_day_of_hour
from gustline.functions.geometry import (
    ROUNDING_TOLERANCE_M,
    bounding_box,
    point_to_box,
    chord_distance,
    grid_cell,
    distance_m,
    max_box_distance,
)
from gustline.functions.numbers import from_hundredths, to_hundredths, array_median
from gustline.operators.grid import get_station_locations, explode_nearby_cells
from gustline.operators.lookup import join_lookup_table
from gustline.schemas import HOUR_KEY
from gustline.workspace import materialize

MIN_CUBE_SIZE_M = 20


def find_nearest_stations(
    stations: DataFrame, count: int = 5, radius_m: int = 50_000
) -> DataFrame:
    """Return each station's `count` nearest neighbours within `radius_m`, breaking ties by lowest id.

    The result is exact but avoids an all-pairs join in dense areas: co-located stations share one search,
    and each location's search radius is limited to a distance guaranteed to include enough stations.
    """
    # Materialize the locations: they are join keys, and sines may differ in their last bit between machines.
    locations = materialize(get_station_locations(stations))
    # Keep one extra candidate because a station also matches itself.
    candidates = materialize(
        _find_nearest_candidates(
            _group_by_location(locations, count + 1), count + 1, radius_m
        )
    )
    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["neighbour_id"] != F.col("device_id")
    )
    return (
        join_lookup_table(locations, candidates, ["place"], spread_by="device_id")
        .select("device_id", F.posexplode(F.slice(neighbours, 1, count)))
        .select(
            "device_id",
            (F.col("pos") + 1).alias("neighbour_no"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def with_neighbour_values(
    hourly: DataFrame, neighbours: DataFrame, *metrics: str
) -> DataFrame:
    """Add a `<metric>_nearby` array per metric, holding the neighbours' values for the same hour.

    Hourly rows are grouped into arrays by station and day. This gives the joins 24 times fewer rows, and
    limits skew by spreading a station that neighbours many others over one join key per day.
    """
    hourly_array = F.collect_list(F.struct(hourly.drop("device_id").columns))
    daily = materialize(
        hourly.groupBy("device_id", utc_day_of_hour().alias("day")).agg(
            hourly_array.alias("hours")
        )
    )
    metric_values = F.arrays_zip(
        *(F.col(f"hours.{name}").alias(name) for name in metrics)
    )
    values_by_hour = F.map_from_arrays("hours.enq_utctime", metric_values)
    neighbour_days = daily.select(
        F.col("device_id").alias("neighbour_id"), "day", values_by_hour.alias("offer")
    )
    neighbour_lists = neighbours.groupBy("device_id").agg(
        F.collect_list("neighbour_id").alias("neighbour_ids")
    )
    # Without the hint, Spark may broadcast `daily` and run the whole join on the few partitions of `neighbour_lists`.
    nearby_values = (
        daily.join(neighbour_lists.hint("shuffle_hash"), "device_id")
        .select("device_id", "day", F.explode("neighbour_ids").alias("neighbour_id"))
        .join(neighbour_days, ["neighbour_id", "day"])
        .groupBy("device_id", "day")
        .agg(F.collect_list("offer").alias("offers"))
    )
    exploded = daily.join(nearby_values, ["device_id", "day"], "left").select(
        "device_id", "offers", F.inline("hours")
    )
    enriched = exploded.withColumn(
        "nearby", F.transform("offers", lambda hour_map: hour_map[F.col("enq_utctime")])
    )
    nearby_columns = (
        F.array_compact(f"nearby.{name}").alias(f"{name}_nearby") for name in metrics
    )
    return enriched.select(*hourly.columns, *nearby_columns)


def check_neighbour_temperatures(
    hourly: DataFrame,
    neighbours: DataFrame,
    min_neighbours: int = 2,
    tolerance: float = 5.0,
) -> DataFrame:
    """Compare each station's hourly maximum temperature with its neighbours' median and flag outliers."""
    enriched = with_neighbour_values(
        hourly.select(*HOUR_KEY, "temp_max").dropna(), neighbours, "temp_max"
    )
    median = to_hundredths(array_median("temp_max_nearby"))
    deviation = from_hundredths(to_hundredths("temp_max") - median, "decimal(10,2)")
    return (
        enriched.select(
            *HOUR_KEY,
            "temp_max",
            F.size("temp_max_nearby").cast("bigint").alias("neighbours"),
            from_hundredths(median, "decimal(10,2)").alias("neighbour_median"),
            deviation.alias("deviation"),
        )
        .filter(F.col("neighbours") >= min_neighbours)
        .withColumn("suspect", F.abs("deviation") > tolerance)
    )


def _group_by_location(locations: DataFrame, k: int) -> DataFrame:
    """Return one row per location with its `k` lowest device ids; higher ids always lose the tie-break."""
    rank = F.row_number().over(Window.partitionBy("place").orderBy("device_id"))
    top_k = locations.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.groupBy("place").agg(F.collect_list("device_id").alias("members"))


def _find_nearest_candidates(locations: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return the `k` stations nearest to each location as a `shortlist` array sorted by distance."""
    max_radius = radius_m + ROUNDING_TOLERANCE_M
    max_level = max(0, math.floor(math.log2(max_radius / MIN_CUBE_SIZE_M)))
    cell_sizes = F.lit([max_radius / 2**level for level in range(max_level + 1)])
    gridded = locations.withColumn("side", F.explode(cell_sizes)).withColumn(
        "cube", grid_cell("place", F.col("side"))
    )
    searches = _compute_search_radius(gridded, k, max_radius).withColumn(
        "side",
        F.array_min(
            F.filter(cell_sizes, lambda cell_size: cell_size >= F.col("reach"))
        ),
    )
    candidates = (
        explode_nearby_cells(
            searches, point_to_box("place"), F.col("reach"), F.col("side")
        )
        .join(gridded.withColumnRenamed("place", "other"), ["side", "cube"])
        .filter(chord_distance("place", "other") <= F.col("reach"))
        .select(
            "place",
            distance_m("place", "other").alias("distance_m"),
            F.explode("members").alias("neighbour_id"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
    rank = F.row_number().over(
        Window.partitionBy("place").orderBy("distance_m", "neighbour_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "shortlist"
            )
        )
    )


def _compute_search_radius(gridded: DataFrame, k: int, max_radius: float) -> DataFrame:
    """Bound each location's search radius by the extent of its smallest grid cell with at least `k` stations."""
    dense_cells = materialize(
        gridded.groupBy("side", "cube")
        .agg(
            F.sum(F.size("members")).alias("stations"),
            bounding_box("place").alias("box"),
        )
        .filter(F.col("stations") >= k)
    )
    radius_bound = (
        F.min(max_box_distance(point_to_box("place"), "box")) + ROUNDING_TOLERANCE_M
    )
    with_boxes = gridded.join(dense_cells, ["side", "cube"], "left")
    return with_boxes.groupBy("place").agg(
        F.least(radius_bound, F.lit(max_radius)).alias("reach")
    )
