"""Exact token statistics for a corpus, computed from a single histogram of document lengths."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.bpe import Tokenizer
from gustline.workspace import materialize

LENGTHS_PER_BLOCK = 4096


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram with one row per distinct length `n_tokens`. Statistics are computed without rescanning the texts.

    - `documents` counts documents of this length; `next_shorter` is the next smaller length (null for the shortest).
    - `documents_at_least` and `tokens_at_least` are the suffix sums over this and all greater lengths.
    - `total_documents` and `total_tokens` are corpus totals.
    - `share_at_most` is the cumulative fraction of documents up to and including this length.
    - `truncated_tokens` is the token total if every document is truncated to this length.
    """

    table: DataFrame

    @classmethod
    def of_documents(cls, docs: DataFrame, tokenizer: Tokenizer) -> "LengthHistogram":
        """Build a histogram by tokenizing each full `text` once.

        Null and empty texts have length 0, and duplicate rows are counted separately. Other columns are ignored.
        Empty input gives an empty histogram, with zero totals and no quantiles or truncations.
        """
        lengths = docs.select(
            tokenizer.count("text").alias("n_tokens"), F.lit(1).alias("documents")
        )
        return cls.of_counts(lengths)

    @classmethod
    def of_counts(cls, counts: DataFrame) -> "LengthHistogram":
        """Build a histogram by summing `documents` per `n_tokens`, for example over a union of histogram tables."""
        histogram = materialize(
            counts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
        )
        cumulative_docs = (
            F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
        )
        metrics = {
            "share_at_most": cumulative_docs / F.col("total_documents"),
            "truncated_tokens": _truncated_token_total(F.col("n_tokens")),
        }
        return cls(_with_suffix_sums(histogram).withColumns(metrics))

    def totals(self) -> DataFrame:
        """Return one row with the total `documents` and `tokens`, and the `longest` length."""
        return self.table.selectExpr(
            "coalesce(max(documents_at_least), 0) AS documents",
            "coalesce(max(tokens_at_least), 0) AS tokens",
            "max(n_tokens) AS longest",
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each probability (`share`), return the smallest `n_tokens` whose cumulative fraction reaches it."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("shares must be between 0 and 1")
        # Use decimals to avoid floating-point error: 7% of 100 documents must be exactly 7.
        decimal_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
            "array<decimal(16,15)>"
        )
        rank = F.greatest(F.ceil(F.col("share") * F.col("total_documents")), F.lit(1))
        num_shorter = F.col("total_documents") - F.col("documents_at_least")
        exploded = self.table.withColumn("share", F.explode(decimal_probabilities))
        matched = exploded.filter(
            (num_shorter < rank) & (rank <= num_shorter + F.col("documents"))
        )
        return matched.select(F.col("share").cast("double"), "n_tokens")

    def truncations(self, limits: Sequence[int]) -> DataFrame:
        """Return `tokens_kept`, `tokens_lost` and `documents_cut` when truncating to each `context_limit`."""
        if not all(limit >= 0 for limit in limits):
            raise ValueError("context limits must not be negative")
        limit = F.col("context_limit")
        length = F.col("n_tokens")
        num_longer = F.col("documents_at_least") - F.col("documents")
        exploded = self.table.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        # Match each limit to the smallest length at or above it, falling back to the maximum length.
        matched = exploded.filter(
            (F.coalesce("next_shorter", F.lit(-1)) < limit)
            & ((limit <= length) | (num_longer == 0))
        )
        tokens_kept = _truncated_token_total(F.least(limit, length))
        return matched.select(
            limit,
            tokens_kept.alias("tokens_kept"),
            (F.col("total_tokens") - tokens_kept).alias("tokens_lost"),
            F.when(limit < length, F.col("documents_at_least"))
            .otherwise(num_longer)
            .alias("documents_cut"),
        )


def _truncated_token_total(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Compute suffix sums at two levels: within each block of lengths, and across block totals.

    Only the cross-block sum runs in a single task. Spark strings are limited to 2 GB, so it has at most 2^19 rows.
    """
    rows = histogram.selectExpr(
        "*",
        "n_tokens * documents AS tokens",
        f"n_tokens DIV {LENGTHS_PER_BLOCK} AS block",
    )
    block_totals = rows.groupBy("block").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    sum_cols = ("documents", "tokens")
    cross_block_window = Window.orderBy(F.desc("block"))
    global_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        F.lead("longest").over(cross_block_window).alias("longest_below"),
        *(
            (F.sum(name).over(cross_block_window) - F.col(name)).alias(f"{name}_above")
            for name in sum_cols
        ),
        *(F.sum(name).over(global_window).alias(f"total_{name}") for name in sum_cols),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return rows.join(block_offsets, "block").select(
        "n_tokens",
        "documents",
        F.coalesce(F.lead("n_tokens").over(block_window), "longest_below").alias(
            "next_shorter"
        ),
        *(
            (F.sum(name).over(block_window) + F.col(f"{name}_above")).alias(
                f"{name}_at_least"
            )
            for name in sum_cols
        ),
        "total_documents",
        "total_tokens",
    )
