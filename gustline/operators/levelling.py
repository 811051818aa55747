"""Least-squares network adjustment: estimate node values from the differences measured along graph edges.

With L the graph Laplacian, the least-squares levels solve (L + shrinkage * I) x = r, where r sums each
node's measured differences. The matrix is positive definite, so the conjugate gradient method applies.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.components import connected_components
from gustline.workspace import materialize

MAX_EDGES_PER_TASK = 5_000_000
LISTS_PER_NODE = 16
# Convergence threshold for the maximum absolute residual, relative to its initial value.
TOLERANCE = 1e-12

_NON_CONVERGENCE_MESSAGE = "the levels do not converge; are all differences finite?"
_BIDIRECTIONAL_EDGES_SQL = """
    array(struct(a AS node, b AS other, difference), struct(b AS node, a AS other, -difference AS difference))"""


def solve_network_levels(
    edges: DataFrame, shrinkage: float, max_local_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `level` and degree (`links`) of each `node`, given edges (`a`, `b`, `difference`: a minus b).

    Connected components are independent. Those with up to `max_local_links` edges are each solved
    in a single task, and larger ones use the distributed solver.
    """
    if shrinkage <= 0:
        raise ValueError("without a positive shrinkage the levels are not unique")
    edges = materialize(edges)
    component_edges = edges.join(connected_components(edges).toDF("a", "part"), "a")
    large_components = materialize(
        component_edges.groupBy("part").count().filter(F.col("count") > max_local_links)
    )

    def solve_per_component(df: DataFrame) -> DataFrame:
        return df.groupBy("part").applyInArrow(
            lambda component: _solve_in_task(component, shrinkage),
            "node bigint, links bigint, level double",
        )

    if large_components.isEmpty():
        return solve_per_component(component_edges)
    distributed_levels = _solve_distributed(
        component_edges.join(large_components, "part", "semi"), shrinkage
    )
    return solve_per_component(
        component_edges.join(large_components, "part", "anti")
    ).unionByName(distributed_levels)


def _solve_in_task(edges: pa.Table, shrinkage: float) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices, degree = np.unique(
        endpoints, return_inverse=True, return_counts=True
    )
    a, b = node_indices.reshape(2, -1)

    def signed_sum_by_node(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(a, edge_values, len(nodes)) - np.bincount(
            b, edge_values, len(nodes)
        )

    level = np.zeros(len(nodes))
    residual = signed_sum_by_node(edges["difference"].to_numpy())
    direction = np.zeros(len(nodes))
    rho = 1.0
    threshold = TOLERANCE * np.abs(residual).max()
    for _ in range(_max_iterations(degree.max(), shrinkage)):
        if np.abs(residual).max() <= threshold:
            return pa.table({"node": nodes, "links": degree, "level": level})
        preconditioned = residual / (degree + shrinkage)
        rho, prev_rho = residual @ preconditioned, rho
        direction = preconditioned + rho / prev_rho * direction
        matvec = signed_sum_by_node(direction[a] - direction[b]) + shrinkage * direction
        step = rho / (direction @ matvec)
        level = level + step * direction
        residual = residual - step * matvec
    raise ArithmeticError(_NON_CONVERGENCE_MESSAGE)


def _solve_distributed(edges: DataFrame, shrinkage: float) -> DataFrame:
    """Run the conjugate gradient solver on DataFrames, collecting only three scalars per iteration.

    Edges are grouped into a few adjacency lists per node, so iterations shuffle lists and sums, not single edges.
    """
    directed_edges = edges.select(F.inline(F.expr(_BIDIRECTIONAL_EDGES_SQL)))
    adjacency = materialize(
        directed_edges.groupBy(
            "node", F.pmod(F.xxhash64("other"), F.lit(LISTS_PER_NODE)).alias("list")
        ).agg(
            F.collect_list("other").alias("others"),
            F.sum("difference").alias("difference"),
        )
    )
    state = materialize(
        adjacency.groupBy("node")
        .agg(
            F.sum(F.size("others")).alias("links"),
            F.sum("difference").alias("residual"),
        )
        .withColumns({"level": F.lit(0.0), "direction": F.lit(0.0)})
    )
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("links") + shrinkage
    max_degree, threshold = state.agg(
        F.max("links"), TOLERANCE * F.max(F.abs(residual))
    ).first()
    prev_rho = 1.0
    for _ in range(_max_iterations(max_degree, shrinkage)):
        max_residual, rho = state.agg(
            F.max(F.abs(residual)), F.sum(residual * residual / diagonal)
        ).first()
        if not math.isfinite(rho):
            break
        if max_residual <= threshold:
            return state.select("node", "links", "level")
        state = state.withColumn(
            "direction", residual / diagonal + rho / prev_rho * direction
        )
        neighbour_sums = (
            adjacency.join(state.select("node", "direction"), "node")
            .select(F.explode("others").alias("node"), "direction")
            .groupBy("node")
            .agg(F.sum("direction").alias("pull"))
        )
        matvec = diagonal * direction - F.col("pull")
        state = materialize(
            state.join(neighbour_sums, "node")
            .withColumn("response", matvec)
            .drop("pull")
        )
        step = rho / state.agg(F.sum(direction * F.col("response"))).first()[0]
        state = state.withColumns(
            {
                "level": F.col("level") + step * direction,
                "residual": residual - step * F.col("response"),
            }
        )
        prev_rho = rho
    raise ArithmeticError(_NON_CONVERGENCE_MESSAGE)


def _max_iterations(max_degree: int, shrinkage: float) -> int:
    """Return twice the conjugate gradient iteration bound for the graph's worst-case condition number."""
    return math.ceil(
        math.sqrt(2 * max_degree / shrinkage + 2) * math.log(2 / TOLERANCE)
    )
