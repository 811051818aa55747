"""Mix sources to target weights using capped water-filling and seeded sampling.

The sampling plan is computed from document sizes alone and has one row per source. A document's copy count
depends only on that row and the document's hash, so the text does not need to be shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.documents import WORD_PATTERN, document_id, text_or_empty
from gustline.operators.lookup import join_lookup_table
from gustline.workspace import materialize

# The leading bits of the sampling hash (`draw`) identify its stratum. The search for a source's cutoff narrows
# through these prefix lengths, so only about a millionth of each source's documents are ever sorted.
STRATUM_BITS = (10, 20, 64)

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get `default`."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        source_weight = F.try_element_at(
            weight_map.cast("map<string,double>"), F.col("source")
        )
        return sources.withColumn(
            "weight", F.coalesce(source_weight, F.lit(float(default)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to the sources, sorted in code point order with null last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative ones")

    def assign_weights(sources: DataFrame) -> DataFrame:
        by_name = F.asc_nulls_last("source")
        sorted_sources = materialize(
            sources.orderBy(by_name).withColumn("range", F.spark_partition_id())
        )
        counts = sorted_sources.groupBy("range").count()
        offsets = counts.select(
            "range",
            (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias(
                "start"
            ),
        )
        rank = (
            F.col("start")
            + F.row_number().over(Window.partitionBy("range").orderBy(by_name))
            - 1
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (rank % len(weights)).cast("int"),
        )
        return sorted_sources.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates `budget` times the corpus word count across sources by `weights`, capping each at `max_epochs`.

    Every document in a source is repeated for the same number of full epochs. For the fractional epoch, documents
    get one extra copy in seeded random order as long as that moves the source closer to its target, so the
    error is at most half a document. Results are deterministic regardless of input partitioning.

    A document's size is its word count. Null and empty texts have size zero, and long texts are not truncated.
    Null is treated as a regular source. Sources with no words or zero weight are not sampled. Rows with the same
    id (including null) and text all count, and are sampled together as one document. If the caps total less than
    the budget, every weighted source stops at its cap. Empty input produces empty output.
    """

    weights: Weights
    max_epochs: float = 3.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs <= 0 or self.budget < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget must not be negative"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return the allocation for each input row.

        The columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken` (words sampled),
        `copies` and `source`.
        """
        doc_sizes = self._sizes(docs)
        return _with_copies(doc_sizes, self._plan(doc_sizes)).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "origin.source",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row by its copy count. Columns are preserved regardless of name."""
        keyed = docs.select(
            _source_join_key(), self._draw(), F.struct("*").alias("row")
        )
        repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        return (
            _with_copies(keyed, self._plan(self._sizes(docs)))
            .select("row", F.explode(repeats))
            .select("row.*")
        )

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), document_id(), text_or_empty()).alias(
            "draw"
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
        return materialize(
            docs.select(
                document_id(),
                _source_join_key(),
                self._draw(),
                word_count.alias("size"),
            )
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each source's size, target, full `epochs` and inclusive cutoff for an extra copy (`last_draw`)."""
        sources = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = allocate_word_targets(
            self.weights(sources), self.max_epochs, self.budget
        ).select(_source_join_key(), "source_size", "target", epochs.alias("epochs"))
        remainders = targets.selectExpr(
            "origin", "target - epochs * source_size AS wanted"
        ).filter("wanted > 0")
        return materialize(
            targets.join(
                _find_sampling_cutoffs(doc_sizes, remainders), "origin", "left"
            )
        )


def allocate_word_targets(
    sources: DataFrame, max_epochs: float, budget: float
) -> DataFrame:
    """Add a `target` word count to sources that have `source_size` and `weight` columns.

    Each iteration caps the sources whose share exceeds their limit and redistributes the remaining budget by
    weight. Shares only increase, so a capped source stays capped. The loop ends when no new source is capped.
    """
    sources = materialize(sources)
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    is_capped, prev_num_capped = F.lit(False), -1
    while True:
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        share = (
            weight * remaining_words / remaining_weight
            if remaining_weight
            else F.lit(0.0)
        )
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn(
                "target", F.when(is_capped, cap).otherwise(F.least(share, cap))
            )
        is_capped = share > cap
        prev_num_capped = num_capped


def _find_sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the stratum where each source's cumulative word count reaches `wanted`, and refine it to a single hash."""
    cutoffs, keys = remainders, ["origin"]
    preceding_words = F.sum("size").over(
        Window.partitionBy("origin").orderBy("stratum")
    ) - F.col("size")
    for bits in STRATUM_BITS:
        matched = join_lookup_table(
            sizes, cutoffs.select(*keys, "wanted"), keys, spread_by="draw"
        ).filter("wanted IS NOT NULL")
        stratum = F.shiftright("draw", 64 - bits).alias("stratum")
        keys = ["origin", "stratum"]
        strata = matched.groupBy("origin", "wanted", stratum).agg(
            F.sum("size").alias("size")
        )
        remaining = strata.withColumn("wanted", F.col("wanted") - preceding_words)
        cutoffs = materialize(remaining.filter("0 < wanted AND wanted <= size"))
        sizes = sizes.withColumn("stratum", stratum)
    return cutoffs.selectExpr(
        "origin",
        "if(wanted >= size / 2, stratum, try_subtract(stratum, 1)) AS last_draw",
    )


def _with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return join_lookup_table(docs, plan, ["origin"], spread_by="draw").withColumn(
        "copies", F.col("epochs") + extra_copy
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")
