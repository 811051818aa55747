"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.workspace import materialize

MAX_EDGES_IN_MEMORY = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`: bigint) with its `component`, the id of one member node.

    Each task contracts its local edges. A node that appears in several tasks links the roots they assigned
    to it, and those links form a much smaller graph for the next iteration. The number of iterations is
    logarithmic in the size of the graph and does not grow with its diameter.
    """
    label_stack: list[DataFrame] = []
    while True:
        symmetric_edges = edges.select(
            F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
        )
        contract = partial(_contract_edges, salt=len(label_stack))
        # Contraction depends on row order, so materialize it to keep a retry from recomputing only part of it.
        contracted = materialize(
            symmetric_edges.hint("rebalance", "a").mapInArrow(
                contract, "node bigint, root bigint"
            )
        )
        # A node has one row per task that saw it, so window partitions stay small even for high-degree nodes.
        labelled = contracted.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
        label_stack.append(labelled.select("node", "component").distinct())
        edges = (
            labelled.filter("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = label_stack.pop()
    for previous_labels in reversed(label_stack):
        component_mapping = materialize(labels.toDF("component", "merged_into"))
        labels = previous_labels.join(component_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _find_local_roots(np.hstack(buffer), salt)
            buffer, num_edges = [], 0
    if buffer:
        yield _find_local_roots(np.hstack(buffer), salt)


def _find_local_roots(endpoints: np.ndarray, salt: int) -> pa.RecordBatch:
    """Map each node to the lowest-hash node in its local component. The hash order is the same in all tasks."""
    _, first_indices, ranks = np.unique(
        _hash_ids(endpoints.ravel(), salt), return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    left, right = ranks.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _hash_ids(ids: np.ndarray, salt: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit ids, so that a path of increasing ids contracts as fast as any other."""
    hashes = ids.astype(np.uint64) + np.uint64(salt)
    for _ in range(2):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes
