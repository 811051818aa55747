"""Estimate corrections to site pressure offsets so that neighbouring barometers agree."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import MICROS_PER_HOUR, period_index
from gustline.functions.geometry import (
    AXES,
    EARTH_RADIUS_M,
    ROUNDING_TOLERANCE_M,
    grid_cell,
)
from gustline.functions.numbers import floor_div
from gustline.functions.weather import midpoint
from gustline.operators.grid import find_nearby_cell_pairs, get_station_locations
from gustline.operators.levelling import solve_network_levels
from gustline.workspace import materialize

STATIONS_PER_TILE = 512
HOURS_PER_BLOCK = 4096


def estimate_pressure_corrections(
    hourly: DataFrame,
    stations: DataFrame,
    radius_m: int = 25_000,
    min_common_hours: int = 24,
    shrinkage: float = 0.1,
    tile_stations: int = STATIONS_PER_TILE,
    block_hours: int = HOURS_PER_BLOCK,
) -> DataFrame:
    """Estimate the additive `correction` in hPa for each station that has a comparable neighbour.

    Stations within `radius_m` with enough overlapping hours form an edge holding their mean pressure difference.
    The corrections minimize those differences by least squares, and `shrinkage` regularizes them towards zero.
    """
    pressures = hourly.withColumn("pressure", midpoint("air_pressure")).filter(
        F.col("pressure").isNotNull()
    )
    hour = period_index("enq_utctime", MICROS_PER_HOUR)
    blocks = materialize(
        pressures.groupBy("device_id", floor_div(hour, block_hours).alias("block")).agg(
            F.min("row_id").alias("first_row"),
            F.sum("pressure").alias("total"),
            F.collect_list(F.struct(hour.alias("hour"), "pressure")).alias("series"),
        )
    )
    barometers = materialize(
        blocks.groupBy("device_id")
        .agg(
            F.min("first_row").alias("node"),
            (F.sum("total") / F.sum(F.size("series"))).alias("mean_pressure"),
        )
        .join(get_station_locations(stations), "device_id")
    )
    block_stats = _compare_station_pairs(barometers, blocks, radius_m, tile_stations)
    pairs = block_stats.groupBy("a", "b").agg(
        F.sum("common").alias("common"), F.sum("summed").alias("summed")
    )
    edges = pairs.filter(F.col("common") >= min_common_hours).selectExpr(
        "a", "b", "summed / common AS difference"
    )
    biases = solve_network_levels(edges, shrinkage)
    return barometers.join(biases, "node").select(
        "device_id",
        "links",
        "mean_pressure",
        (F.col("mean_pressure") - F.col("level")).alias("adjusted_pressure"),
        (-F.col("level")).alias("correction"),
    )


def _compare_station_pairs(
    barometers: DataFrame, blocks: DataFrame, radius_m: int, tile_stations: int
) -> DataFrame:
    """Compute the `common` hour count and `summed` difference per time block for nearby stations `a` and `b`.

    Overlapping hours must be computed for each pair, but a self-join on hourly rows would multiply the
    history by the number of nearby stations. Instead, each grid cell is split into tiles of bounded
    size, and nearby tiles are compared using matrix products, one time block per task.
    """
    search_radius = radius_m + ROUNDING_TOLERANCE_M
    cell_size = 2 * search_radius
    gridded = barometers.withColumn("cube", grid_cell("place", cell_size))
    tile_counts = gridded.groupBy("cube").agg(
        F.ceil(F.count("*") / tile_stations).alias("tiles")
    )
    nearby_tiles = (
        find_nearby_cell_pairs(gridded, cell_size, search_radius)
        .join(tile_counts, "cube")
        .join(tile_counts.toDF("other_cube", "other_tiles"), "other_cube")
        .withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        )
    )
    own_tile = F.struct("cube.*", F.pmod(F.xxhash64("node"), "tiles").alias("tile"))
    other_tile = F.struct("other_cube.*", F.col("other_tile").alias("tile"))
    pair_members = gridded.join(nearby_tiles, "cube").select(
        F.least(own_tile, other_tile).alias("first_tile"),
        F.greatest(own_tile, other_tile).alias("second_tile"),
        (own_tile <= other_tile).alias("in_first"),
        (own_tile >= other_tile).alias("in_second"),
        "device_id",
        "node",
        "place.*",
    )
    with_series = pair_members.join(
        blocks.select("device_id", "block", "series"), "device_id"
    ).drop("device_id")
    return with_series.groupBy("first_tile", "second_tile", "block").applyInArrow(
        lambda tiles: _compare_tiles(tiles, radius_m),
        "a bigint, b bigint, common double, summed double",
    )


def _compare_tiles(tiles: pa.Table, radius_m: int) -> pa.Table:
    """Compare stations across two tiles, or within one tile if both are the same."""
    first, second = (
        np.flatnonzero(tiles[name].to_numpy()) for name in ("in_first", "in_second")
    )
    points = np.column_stack([tiles[axis].to_numpy() for axis in AXES])
    chords = np.linalg.norm(points[first, None] - points[second], axis=2)
    distances = np.floor(
        2 * EARTH_RADIUS_M * np.arcsin(chords / (2 * EARTH_RADIUS_M)) + 0.5
    )
    common_hours, diff_sums = _compute_overlap_stats(
        tiles["series"].combine_chunks(), first, second
    )
    a, b = np.meshgrid(
        tiles["node"].to_numpy()[first], tiles["node"].to_numpy()[second], indexing="ij"
    )
    mask = (distances <= radius_m) & (common_hours > 0)
    if np.array_equal(first, second):
        mask &= a < b
    return pa.table(
        {
            "a": a[mask],
            "b": b[mask],
            "common": common_hours[mask],
            "summed": diff_sums[mask],
        }
    )


def _compute_overlap_stats(
    series: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count overlapping hours and sum their pressure differences for each station pair in `first` x `second`."""
    station_idx = pc.list_parent_indices(series).to_numpy()
    hour, pressure = (field.to_numpy() for field in series.flatten().flatten())
    unique_hours, hour_idx = np.unique(hour, return_inverse=True)
    present, values = np.zeros((2, len(series), len(unique_hours)))
    present[station_idx, hour_idx], values[station_idx, hour_idx] = 1, pressure
    diff_sums = values[first] @ present[second].T - present[first] @ values[second].T
    return present[first] @ present[second].T, diff_sums
