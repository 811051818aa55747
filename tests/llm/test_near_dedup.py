"""Tests that near-duplicate clusters match a brute-force comparison of all pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import open_buckets, queries
from gustline.llm.minhash import MinHasher, compute_shingle_sets, compute_signatures
from gustline.llm.near_dedup import NearDuplicateDetector
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    replace_words,
    make_clean_text,
    table,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for src, dst in edges:
        for node in (merged := components[src] | components[dst]):
            components[node] = merged
    return components


def find_similar_pairs(shingle_sets: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    keep_ids = [
        min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        for members in find_connected_components(
            len(rows), find_similar_pairs(shingle_sets)
        )
    ]
    return Counter(
        (row[0], len(shingle_set), keep_id, row[0] == keep_id)
        for row, shingle_set, keep_id in zip(rows, shingle_sets, keep_ids)
    )


def test_near_duplicate_report_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    assert collect_row_counts(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == brute_force_dedup(rows, 4)


def test_transitive_chains_borderline_clusters_and_edge_cases_match_brute_force(spark):
    rng = Random(1)
    passage = make_clean_text("passage", 100)
    long_text = make_clean_text("long", 100_000)
    texts = [
        replace_words(make_clean_text("chain", 200), range(4, 8 * step, 8), "chain")
        for step in range(25)
    ]
    texts += [
        replace_words(
            make_clean_text("lost original", 100),
            rng.sample(range(0, 100, 9), 2),
            "same",
        )
        for _ in range(40)
    ]
    texts += [
        f"{passage} {make_clean_text(n, rng.choice([3, 10, 14, 20, 60]))}"
        for n in range(150)
    ]
    texts += [
        " ".join(make_clean_text("edge", 13).split()[:count]) for count in (13, 11, 9)
    ]
    texts += [
        long_text,
        f"{long_text} and more",
        f"{long_text[: len(long_text) // 2]} {make_clean_text('other', 50_000)}",
    ]
    texts += [None, "", " \n", " \n", "one", "ONE", "one two", " One\tTWO ", "é", "É"]
    texts += ["a a a a a a", "a a a a", "a a a"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "all alone"),
        (3, texts[3]),
        (3, "same id, other text"),
    ]
    actual_df = NearDuplicateDetector(MinHasher(shingle_words=4)).classify(
        documents(spark, rows)
    )
    assert collect_row_counts(actual_df) == brute_force_dedup(rows, 4)


def test_finds_edges_between_non_centre_nodes_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(open_buckets, "SHINGLES_PER_BLOCK", 200)
    rng = Random(2)
    shingle_sets = [
        {-1},
        *(set(rng.sample(range(26), rng.randint(16, 19))) for _ in range(80)),
    ]
    bucket_rows = [
        (0, node, len(shingle_set), 0) for node, shingle_set in enumerate(shingle_sets)
    ]
    edges_df = open_buckets.find_remaining_edges(
        table(
            spark, "bucket bigint, node bigint, size bigint, centre bigint", bucket_rows
        ),
        table(
            spark,
            "node bigint, shingles array<bigint>",
            list(enumerate(map(sorted, shingle_sets))),
        ),
        table(spark, "node bigint, component bigint", []),
        percent=80,
    )
    expected = find_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets)
    )
    assert (
        find_connected_components(len(shingle_sets), edges_df.collect()) == expected
        and 10 < len(set(expected)) < 75
    )


def test_deduplicate_keeps_one_full_row_per_cluster(spark):
    text = make_clean_text("text", 200)
    docs_df = documents(
        spark,
        [
            (5, text, "x"),
            (2, replace_words(text, [9], 0)),
            (2, replace_words(text, [9], 0)),
            (7, ""),
            (8, None),
        ],
    )
    deduped_df = NearDuplicateDetector().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) == collect_row_counts(
        docs_df.filter("doc_id != 5").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().classify(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    word_lists = [
        [f"w{pair}x{n}" for n in range(count)]
        for pair in range(200)
        for count in (size, size * 4 // 5)
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(
            pa.array([" ".join(words).encode() for words in word_lists]), 1
        ),
        160,
    )
    matches = signatures[0::2] == signatures[1::2]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.015)
    assert matches.reshape(200, 32, 5).all(axis=2).any(axis=1).all()
