"""Tests that compare sharded HNSW search with brute-force nearest-neighbour search."""

from collections import Counter
from math import inf, isfinite, nan

import numpy as np
import pytest

from gustline.llm import queries, vector_search
from gustline.llm.hnsw import Graph
from gustline.llm.vector_search import IndexSettings, VectorIndex, compute_recall
from tests.llm.corpus import collect_row_counts, table, with_conflicting_columns


def vectors(spark, rows: list[tuple]):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_vectors(vector_rows: list[tuple]) -> list[tuple]:
        nonzero_rows = [
            (row_id, vector)
            for row_id, vector in vector_rows
            if row_id is not None and vector and any(vector)
        ]
        return [
            (row_id, vector)
            for row_id, vector in nonzero_rows
            if None not in vector and all(map(isfinite, vector))
        ]

    scores_by_query = {}
    candidates = filter_valid_vectors(rows)
    for query_id, query in filter_valid_vectors(query_rows):
        scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in candidates:
            if vec_id != query_id and len(vector) == len(query):
                scores[vec_id] = max(
                    scores.get(vec_id, -inf),
                    float(np.cumsum(np.multiply(query, vector))[-1]),
                )
    return [
        (query_id, rank, *match)
        for query_id, scores in scores_by_query.items()
        for rank, match in enumerate(
            sorted(scores.items(), key=lambda match: (-match[1], match[0]))[:k], 1
        )
    ]


def test_nearest_neighbours_report_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read_corpus_table(spark, medium_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_top_k(
        rows, [row for row in rows if row.vec_id % 20 == 0], 20
    )
    assert collect_row_counts(queries.nearest_neighbours(spark, medium_dir)) == Counter(
        expected
    )


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "clusters"])
def test_approximate_search_has_high_recall(spark, tmp_path, shape):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 32))
    if shape == "clusters":
        points += 10 * rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "uneven lengths":
        points *= rng.lognormal(size=(4000, 1))
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    VectorIndex.build(
        vectors_df,
        str(tmp_path / "index"),
        IndexSettings(degree=8, beam=48, shard_rows=2000, min_shards=1),
    )
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.nodes.selectExpr(
        "count(DISTINCT shard)", "sum(size(ids))"
    ).first() == (2, 4000)
    assert (
        compute_recall(
            index.search(queries_df, 10, beam=48), index.search_exactly(queries_df, 10)
        )
        >= 0.9
    )


@pytest.mark.parametrize("tiles_per_wave", [1, 12, vector_search.TILES_PER_WAVE])
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(
    spark, tmp_path, monkeypatch, tiles_per_wave
):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 100)
    monkeypatch.setattr(vector_search, "TILES_PER_WAVE", tiles_per_wave)
    rows = [(n, [float(n % 3), float(n % 5) - 2]) for n in range(60)] + [
        (n, [1.0, 2.0]) for n in range(100, 300)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [2.0**100, 1.0],
        [1.0],
        [-3.0],
        [1.0, 1.0, 1.0],
    ]
    rows += [
        *enumerate(edge_cases, 300),
        (None, [9.0, 9.0]),
        (5, [2.0, -2.0]),
        (5, [7.0, 7.0]),
        (5, [8.0, 7.0]),
    ]
    vectors_df = vectors(spark, rows)
    index = VectorIndex.build(vectors_df, str(tmp_path / "index"))
    expected = Counter(brute_force_top_k(rows, rows, 4))
    assert (
        collect_row_counts(index.search(vectors_df, 4))
        == collect_row_counts(index.search_exactly(vectors_df, 4))
        == expected
    )


def test_empty_index_returns_no_rows(spark, tmp_path):
    index = VectorIndex.build(vectors(spark, []), str(tmp_path / "index"))
    result_df = index.search(vectors(spark, [(0, [1.0])]), 3)
    assert result_df.count() == 0 and compute_recall(result_df, result_df) == 1


@pytest.mark.parametrize("count", [1, 2, 5, 300])
def test_graph_serialization_round_trips_and_all_nodes_are_reachable(count):
    points = np.random.default_rng(4).lognormal(sigma=2, size=(count, 3))
    graph = Graph.build(points, degree=4, beam=8)
    restored = Graph.from_flat(points, *graph.flat())
    assert all(
        np.array_equal(*pair)
        for pair in zip(graph.layers, restored.layers, strict=True)
    )
    assert sorted(restored.search(points[:1], beam=count)[0]) == list(range(count))
