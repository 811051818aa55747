"""Tests that token-length histogram statistics match those computed from a sorted list of all lengths."""

from collections import Counter
from fractions import Fraction
from math import ceil

from gustline.llm import queries
from gustline.llm.token_counts import LengthHistogram
from tests.llm.corpus import collect_row_counts, documents, make_clean_text, table


def test_totals_quantiles_and_truncations_are_exact(spark, tokenizer, encoding):
    rows = [(n, make_clean_text(n % 40, n % 40)) for n in range(94)] + [
        (None, None),
        (1, ""),
        (2, make_clean_text(0, 60_000)),
    ]
    rows += [(3, make_clean_text(0, 4000))] * 3
    lengths = sorted(len(encoding.encode_ordinary(text or "")) for _, text in rows)
    histogram = LengthHistogram.of_documents(documents(spark, rows), tokenizer)
    assert tuple(histogram.totals().first()) == (100, sum(lengths), lengths[-1])

    probabilities = [percent / 100 for percent in range(101)] + [0.955]
    quantiles = [
        (p, lengths[max(ceil(Fraction(str(p)) * 100), 1) - 1]) for p in probabilities
    ]
    assert collect_row_counts(histogram.quantiles(probabilities)) == Counter(quantiles)

    def compute_truncation_stats(limit: int) -> tuple:
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            retained_tokens,
            sum(lengths) - retained_tokens,
            sum(length > limit for length in lengths),
        )

    limits = [
        *range(90),
        4096,
        lengths[-2],
        lengths[-2] + 1,
        lengths[-1] - 1,
        lengths[-1],
        10**6,
    ]
    assert collect_row_counts(histogram.truncations(limits)) == Counter(
        map(compute_truncation_stats, limits)
    )


def test_histogram_report_has_one_row_per_length(spark, small_dir, encoding):
    lengths = [
        len(encoding.encode_ordinary(row.text))
        for row in queries.read_corpus_table(spark, small_dir).collect()
    ]
    rows = queries.token_length_histogram(spark, small_dir).collect()
    assert {row.n_tokens: row.documents for row in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.share_at_most == sum(
            length <= row.n_tokens for length in lengths
        ) / len(lengths)


def test_merging_histograms_sums_counts(spark):
    partial_df = LengthHistogram.of_counts(
        table(spark, "n_tokens bigint, documents bigint", [(2, 3), (5, 1)])
    ).table
    assert tuple(
        LengthHistogram.of_counts(partial_df.union(partial_df)).totals().first()
    ) == (8, 22, 5)


def test_empty_input_has_zero_totals(spark, tokenizer):
    histogram = LengthHistogram.of_documents(documents(spark, []), tokenizer)
    assert tuple(histogram.totals().first()) == (0, 0, None)
    assert histogram.quantiles([0.5]).count() == histogram.truncations([8]).count() == 0
