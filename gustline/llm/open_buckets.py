"""Find the edges that star comparisons miss, between members of a bucket that are still in different components.

Most unresolved buckets come from a passage shared by unrelated documents, and counting shingles rules those
documents out in linear time. Each remaining node outside a bucket's largest component then becomes the centre
of a new star. These stars are evaluated in tiles of bounded size, which avoids producing one row per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import flatten_lists
from gustline.llm.skew import salted_join, with_group_aggregates
from gustline.workspace import materialize

SHINGLES_PER_BLOCK = 250_000


def find_remaining_edges(
    stars: DataFrame, shingle_sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all components that have similar members in the same bucket."""
    labelled = stars.filter("node != centre").join(components, "node", "left")
    members = labelled.select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("component")
    )
    members = materialize(_filter_unresolved_buckets(members))

    # Sets of sizes m and n meet the threshold if they share at least (m + n) * percent / (100 + percent) shingles.
    min_match_size = F.greatest(
        F.col("smallest"), F.floor(F.col("size") * percent / 100)
    )
    may_match = (
        F.col("foreign") * (100 + percent) >= (F.col("size") + min_match_size) * percent
    )
    candidates = materialize(
        members.join(
            _count_cross_component_shingles(members, shingle_sets), "node"
        ).filter(may_match)
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_connecting_edges(tile, percent)

    tiles = _assign_tiles(candidates).join(shingle_sets.hint("merge"), "node")
    return materialize(
        tiles.groupBy("group", "row", "column").applyInArrow(
            find_tile_edges, "a bigint, b bigint"
        )
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    min_size = F.min("size").alias("smallest")
    return with_group_aggregates(
        members, "bucket", "node", min_size, _has_multiple_components(), having="open"
    ).drop("open")


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("open")


def _count_cross_component_shingles(
    members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Count each node's shingles that also occur in another component, an upper bound on any new edge's overlap."""
    node_sets = (
        members.select("node", "component")
        .distinct()
        .join(shingle_sets.hint("merge"), "node")
    )
    occurrences = node_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    cross_component = with_group_aggregates(
        occurrences, "shingle", "node", _has_multiple_components(), having="open"
    )
    return cross_component.groupBy("node").agg(F.count("*").alias("foreign"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles in one grid per `group`, with blocks of centres as rows and of all members as columns.

    Buckets with identical members form one group. Nodes in the largest component are never centres, so a very
    large cluster with a few nodes outside it needs only one row of tiles.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("volume"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    grids = component_stats.groupBy("bucket").agg(
        _has_multiple_components(),
        F.bit_xor("group").alias("group"),
        F.max(F.struct("volume", "component"))["component"].alias("main"),
        F.ceil((F.sum("volume") - F.max("volume")) / SHINGLES_PER_BLOCK).alias("rows"),
        F.ceil(F.sum("volume") / SHINGLES_PER_BLOCK).alias("columns"),
    )
    grid_members = salted_join(
        members, grids.filter("open"), "bucket", spread_by="node"
    )
    grid_members = grid_members.select(
        "group", "node", "component", "main", "rows", "columns"
    ).distinct()

    def make_assignment(row: Column, column: Column, is_centre: bool) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(is_centre).alias("is_centre"),
        )

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    node_row, node_column = (
        F.pmod(F.xxhash64("node"), F.col(count_col))
        for count_col in ("rows", "columns")
    )
    as_member = F.transform(
        index_range("rows"), lambda row: make_assignment(row, node_column, False)
    )
    as_centre = F.transform(
        index_range("columns"), lambda column: make_assignment(node_row, column, True)
    )
    assignments = F.when(F.col("component") == F.col("main"), as_member).otherwise(
        F.concat(as_member, as_centre)
    )
    return grid_members.select("group", "node", "component", F.inline(assignments))


def _find_connecting_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Compare each centre in a tile with the tile's members, and return one edge per component merged into another."""
    tile = tile.sort_by("is_centre").combine_chunks()
    num_members = int(np.searchsorted(tile["is_centre"].to_numpy(), True))
    hashes, offsets = flatten_lists(tile["shingles"].chunk(0))
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for centre in range(num_members, len(tile)):
        if (labels[:num_members] == labels[centre]).all():
            continue
        in_centre = np.zeros(len(vocabulary), bool)
        in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
        overlap = np.add.reduceat(
            in_centre[shingle_ids[: offsets[num_members]]],
            offsets[:num_members],
            dtype=np.int64,
        )
        is_similar = (
            overlap * (100 + percent) >= (sizes[:num_members] + sizes[centre]) * percent
        )
        labels[np.isin(labels, labels[:num_members][is_similar])] = labels[centre]
    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
