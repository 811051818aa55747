"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Input tables have `vec_id` and `embedding` columns. Rows are hash-partitioned into shards by id, so clustered or
duplicate vectors do not cause skew. A task processes one *tile* at a time: a shard paired with a block of queries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.batches import to_list_array, flatten_lists, lengths_to_offsets
from gustline.llm.hnsw import BATCH_SIZE, NO_NODE, Graph
from gustline.workspace import make_unique_path

QUERIES_PER_BLOCK = 32_768

# Each tile needs its own copy of a shard, so query blocks run in waves of this many tiles (at least one per shard).
# This keeps shuffle size independent of the query count, and losing an executor only recomputes part of one wave.
TILES_PER_WAVE = 4096

_NODES = "dimension int, shard bigint, node int, ids array<bigint>, vector array<double>, neighbours array<int>"
_ANSWERS = "query_id bigint, rank int, vec_id bigint, score double"
_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's nodes and vectors, and returns a function that maps a query batch to candidate nodes, best first.
SearchFactory = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters: links per node and layer, build beam width, maximum average shard size and minimum shards."""

    degree: int = 24
    beam: int = 96
    shard_rows: int = 32_768
    min_shards: int = 6

    def __post_init__(self) -> None:
        if self.degree < 2 or min(self.beam, self.shard_rows, self.min_shards) < 1:
            raise ValueError(
                "the degree must be at least 2, and all other settings positive"
            )


@dataclass(frozen=True)
class VectorIndex:
    """A Parquet-backed index with one row per graph node: its vector, its `ids` and its flattened `neighbours`.

    Indexing and search both skip rows with a null id, and vectors that are null, empty, all zero or contain a null
    or non-finite component. Only vectors of the same dimension are compared. Identical vectors share a node, and
    ties are broken by ascending id. A duplicate indexed id appears once per result set, with its best score. A
    duplicate query id gets one result set, with the best scores across its vectors. Other columns are ignored, and
    empty input produces empty output.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index all valid rows and write the index to `path`, which must not exist."""

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard_graph(rows, settings)

        num_shards = max(
            settings.min_shards, -(-vectors.count() // settings.shard_rows)
        )
        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_partition_id("id", num_shards)
        )
        sharded = sharded.repartition(_num_partitions(num_shards), "dimension", "shard")
        sharded.groupBy("dimension", "shard").applyInArrow(
            build_shard, _NODES
        ).write.parquet(path)
        return cls.load(vectors.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load a saved index."""
        return cls(spark.read.schema(_NODES).parquet(path))

    def search(self, queries: DataFrame, k: int, beam: int = 256) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query, excluding its own id.

        The result has `query_id`, `rank`, `vec_id` and the exact `score`. The search runs eagerly, one wave at a
        time, and writes its results to the shared workspace.
        """
        return self._merged_answers(
            queries, k, partial(_make_graph_search, beam=max(beam, 2 * k + 2))
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the brute-force equivalent of `search`, as ground truth for `compute_recall`."""
        return self._merged_answers(queries, k, _make_brute_force_search)

    def _merged_answers(
        self, queries: DataFrame, k: int, search_factory: SearchFactory
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        spark = self.nodes.sparkSession
        num_shards = 1 + (self.nodes.agg(F.max("shard")).first()[0] or 0)
        num_blocks = 1 + queries.count() // QUERIES_PER_BLOCK
        blocks_per_wave = max(1, TILES_PER_WAVE // num_shards)
        blocked_queries = _filter_valid_vectors(queries).withColumn(
            "block", _hash_partition_id("id", num_blocks)
        )
        output_path = make_unique_path(spark, "neighbours")
        for first_block in range(0, num_blocks, blocks_per_wave):
            wave = range(first_block, min(first_block + blocks_per_wave, num_blocks))
            self._wave_answers(
                blocked_queries, wave, range(num_shards), k, search_factory
            ).write.mode("append").parquet(output_path)
        return spark.read.schema(_ANSWERS).parquet(output_path)

    def _wave_answers(
        self,
        queries: DataFrame,
        blocks: range,
        shards: range,
        k: int,
        search_factory: SearchFactory,
    ) -> DataFrame:
        """Return the final top-k results for the given query blocks. All vectors of an id are in the same block."""

        def search_tile(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(nodes, query_block, k, search_factory)

        keys = ("dimension", "shard", "block")
        num_partitions = _num_partitions(len(shards) * len(blocks))
        sides = (
            self.nodes.withColumn("block", _explode_partition_ids(blocks)),
            queries.where(F.col("block").between(blocks[0], blocks[-1])).withColumn(
                "shard", _explode_partition_ids(shards)
            ),
        )
        grouped_nodes, grouped_queries = (
            side.repartition(num_partitions, *keys).groupBy(*keys) for side in sides
        )
        matches = grouped_nodes.cogroup(grouped_queries).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_rows.distinct().withColumn("dimension", F.size("vector"))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions))


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(
        F.sequence(F.lit(partition_ids[0]).cast("bigint"), F.lit(partition_ids[-1]))
    )


def _num_partitions(num_groups: int) -> int:
    """Over-partition so that groups rarely share a task: they need more compute than their size suggests to Spark."""
    return min(4 * num_groups, 2**17)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["vector"].combine_chunks())[0].reshape(len(rows), -1)


def _build_shard_graph(rows: pa.Table, settings: IndexSettings) -> pa.Table:
    """Build a shard's graph. The result is independent of row order, so task retries are deterministic."""
    unique_vectors, row_to_vector = np.unique(
        _to_matrix(rows), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[row_to_vector]
    ids = rows["id"].to_numpy()
    return pa.table(
        {
            "dimension": pa.repeat(rows["dimension"][0], len(vectors)),
            "shard": pa.repeat(rows["shard"][0], len(vectors)),
            "node": np.arange(len(vectors), dtype=np.int32),
            "ids": to_list_array(
                ids[np.lexsort((ids, row_to_node))],
                lengths_to_offsets(np.bincount(row_to_node)),
            ),
            "vector": to_list_array(
                vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
            ),
            "neighbours": to_list_array(
                *Graph.build(vectors, settings.degree, settings.beam).flat()
            ),
        }
    )


def _make_graph_search(
    nodes: pa.Table, vectors: np.ndarray, beam: int
) -> Callable[[np.ndarray], np.ndarray]:
    return partial(
        Graph.from_flat(
            vectors, *flatten_lists(nodes["neighbours"].combine_chunks())
        ).search,
        beam=beam,
    )


def _make_brute_force_search(
    _: pa.Table, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda queries: np.argsort(-(queries @ vectors.T), axis=1)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, search_factory: SearchFactory
) -> pa.Table:
    """Return each query's top `k` matches in one shard, excluding its own id."""
    if not len(nodes) or not len(queries):
        return _MATCHES.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    query_vectors = _to_matrix(queries)
    query_ids = queries["id"].to_numpy()
    search, (ids, offsets) = search_factory(nodes, vectors), flatten_lists(
        nodes["ids"].combine_chunks()
    )
    # Over-fetch, because self-matches and duplicate ids are removed from the candidates later.
    num_candidates = k + 1 + len(ids) - len(np.unique(ids))
    results = []
    for start in range(0, len(query_vectors), BATCH_SIZE):
        batch = query_vectors[start : start + BATCH_SIZE]
        query_idx, node_idx, scores = _rerank_exact(
            batch, vectors, search(batch), num_candidates
        )
        # A node's ids all tie, so only its smallest k + 1 can reach the top k once the self-match is removed.
        match_idx, id_idx = np.nonzero(
            np.arange(k + 1) < np.diff(offsets)[node_idx, None]
        )
        columns = (
            query_ids[start + query_idx[match_idx]],
            ids[offsets[node_idx[match_idx]] + id_idx],
            scores[match_idx],
        )
        results.append(
            _top_k_excluding_self(
                pd.DataFrame(dict(zip(_MATCHES.names, columns, strict=True))), k
            )
        )
    return pa.Table.from_pandas(
        _top_k_excluding_self(pd.concat(results), k), _MATCHES, preserve_index=False
    )


def _rerank_exact(
    queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, top_n: int
) -> tuple[np.ndarray, ...]:
    """Rescore candidate nodes in double precision and return the best `top_n` per query, including ties."""
    scores = np.where(candidates == NO_NODE, np.nan, 0.0)
    # A fixed left-to-right summation order gives identical vectors exactly the same score in every shard.
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        scores += query_component[:, None] * vector_component[candidates]
    threshold = -np.sort(-scores, axis=1)[:, min(top_n, candidates.shape[1]) - 1, None]
    query_idx, candidate_idx = np.nonzero(
        (candidates != NO_NODE) & ~(scores < threshold)
    )
    return (
        query_idx,
        candidates[query_idx, candidate_idx],
        scores[query_idx, candidate_idx],
    )


def _top_k_excluding_self(matches: pd.DataFrame, k: int) -> pd.DataFrame:
    ranked = matches[matches["query_id"] != matches["vec_id"]].sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    return ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
