"""Tests that source mixing meets its water-filling targets and is deterministic."""

from collections import Counter
from fractions import Fraction

import pytest

from gustline.llm import queries
from gustline.llm.mixing import Mixture, named_weights, cyclic_weights
from tests.llm.corpus import collect_row_counts, documents, split_words


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining = sizes.total() - sum(capped_targets.values())
        shares = {
            source: Fraction(remaining * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_mixed_to_target(allocation_df, rows: list[tuple]) -> None:
    actual = allocation_df.collect()
    sizes = Counter()
    allocated = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), count in Counter(rows).items():
        sizes[source] += count * len(split_words(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], count * len(split_words(text))
        )
    targets = expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) <= 1
        allocated[row.source] += row.taken
    assert all(
        abs(allocated[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_source_mix_report_meets_all_targets(spark, medium_dir):
    rows = (
        queries.read_corpus_table(spark, medium_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mixed_to_target(
        queries.source_mix(spark, medium_dir), list(map(tuple, rows))
    )


def test_allocation_handles_cascading_caps_and_edge_cases_deterministically(spark):
    counts = {"B": 3, "a": 40, "b": 3000, "\uffff": 420, "😀": 900, None: 500}
    rows = [
        (n, "w " * (1 + n % 7), source)
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [
        (None, "one\u00a0word\tand\x0bthree", "b"),
        (1, None, "void"),
        (2, "", "b"),
        (3, "x " * 2000, "b"),
    ]
    rows += [(-1, "said twice", None)] * 2
    docs_df = documents(spark, rows)
    allocation_df = queries.STANDARD_MIXTURE.allocate(docs_df)
    assert_mixed_to_target(allocation_df, rows)
    assert collect_row_counts(allocation_df) == collect_row_counts(
        queries.STANDARD_MIXTURE.allocate(docs_df.repartition(5))
    )


def test_mix_resamples_full_rows_by_seed(spark):
    docs_df = documents(
        spark,
        [
            (n, "word", "big" if n < 80 else "small" if n < 96 else "unwanted")
            for n in range(100)
        ],
    )
    first_df, second_df = (
        Mixture(named_weights({"big": 3, "small": 2}), seed=seed).mix(docs_df)
        for seed in (0, 1)
    )
    assert first_df.columns == docs_df.columns
    assert (
        collect_row_counts(first_df, "source")
        == collect_row_counts(second_df, "source")
        == {("big",): 60, ("small",): 40}
    )
    assert set(collect_row_counts(first_df)) <= set(
        collect_row_counts(docs_df)
    ) and collect_row_counts(first_df) != collect_row_counts(second_df)


def test_excess_budget_is_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "word " * 300_000, "a"), (2, "word", "b")])
    allocation_df = Mixture(cyclic_weights([1]), max_epochs=2, budget=10).allocate(
        docs_df
    )
    assert collect_row_counts(allocation_df, "doc_id", "taken") == Counter(
        [(1, 600_000), (2, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.STANDARD_MIXTURE.allocate(documents(spark, [])).count() == 0
