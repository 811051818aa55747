"""Near-duplicate clustering using MinHash LSH buckets and star graphs of candidate edges.

Documents with identical shingle sets collapse into one *node*. Within each bucket, every node is compared with
a single centre, so the pair count is linear rather than quadratic in the bucket size. This misses members that
are similar to each other but not to the centre; `open_buckets` finds those edges exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.documents import document_key, filter_documents_by_key, text_or_empty
from gustline.llm.minhash import MinHasher
from gustline.llm.open_buckets import find_remaining_edges
from gustline.llm.skew import salted_join, with_group_aggregates
from gustline.operators.components import connected_components
from gustline.workspace import materialize


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose Jaccard similarity is at least `percent`, verified on the full shingle sets.

    Null texts and texts without words never match, not even each other. Long texts are not truncated.
    Rows with duplicate ids are each compared by their own text, and null ids sort last. Other columns
    are ignored, and empty input produces empty output.
    """

    hasher: MinHasher = MinHasher()
    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def classify(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a near-duplicate cluster.

        The columns are `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`
        (whether the row has that id).
        """
        return self._with_leaders(docs).selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "key.doc_id <=> leader.doc_id AS kept",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
        return filter_documents_by_key(
            docs, self._with_leaders(docs).filter("key = leader")
        )

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, its shingle set `size` and the key of its cluster representative (`leader`)."""
        sketches = docs.select(
            document_key().alias("key"), self.hasher.sketch("text").alias("sketch")
        )
        sketch_rows = materialize(
            sketches.select(
                "key", "sketch.*", F.monotonically_increasing_id().alias("row")
            )
        )
        sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "row")
        distinct_sets = (
            sketch_rows.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min(sort_key).alias("first"))
        )
        nodes = materialize(
            distinct_sets.select(
                F.col("first.row").alias("node"), "digest", "size", "first"
            )
        )

        stars = materialize(_build_bucket_stars(sketch_rows, nodes))
        shingle_sets = materialize(
            self._full_sets(
                docs, nodes.join(stars.select("node").distinct(), "node", "semi")
            )
        )
        components = materialize(
            connected_components(self._confirmed_rays(stars, shingle_sets))
        )
        components = _merge_components(
            components,
            find_remaining_edges(stars, shingle_sets, components, self.percent),
        )

        linked = with_group_aggregates(
            nodes.join(components, "node"),
            "component",
            "node",
            F.min("first").alias("least"),
        )
        representatives = nodes.join(
            linked.select("node", "least"), "node", "left"
        ).select("digest", F.coalesce("least.key", "first.key").alias("leader"))
        labelled = salted_join(
            sketch_rows.drop("buckets"),
            representatives,
            "digest",
            spread_by="row",
            how="left",
        )
        return labelled.select(
            "key", "size", F.coalesce("leader", "key").alias("leader")
        )

    def _full_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Recompute shingle sets for candidate nodes only, shuffling the texts because they are smaller than sets."""
        texts = docs.groupBy(document_key().alias("key")).agg(
            F.any_value(text_or_empty()).alias("text")
        )
        candidate_texts = texts.join(
            nodes.select("first.key", "node").hint("merge"), "key"
        )
        return candidate_texts.select(
            "node", self.hasher.shingles("text").alias("shingles")
        )

    def _confirmed_rays(self, stars: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the centre-to-member edges (`a`, `b`) whose full shingle sets meet the similarity threshold."""
        size_filter = (
            F.least("size", "centre_size") * 100
            >= F.greatest("size", "centre_size") * self.percent
        )
        edges = (
            stars.filter((F.col("node") != F.col("centre")) & size_filter)
            .select("node", "centre")
            .distinct()
        )
        centres = shingle_sets.toDF("centre", "centre_shingles")
        pairs = salted_join(
            materialize(edges), centres, "centre", spread_by="node"
        ).join(shingle_sets.hint("merge"), "node")
        overlap = F.size(F.array_intersect("shingles", "centre_shingles")).cast(
            "bigint"
        )
        size_sum = F.size("shingles").cast("bigint") + F.size("centre_shingles")
        return pairs.filter(
            overlap * (100 + self.percent) >= size_sum * self.percent
        ).selectExpr("centre AS a", "node AS b")


def _build_bucket_stars(sketch_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members (`node`, `size`) of each multi-member `bucket`, with its `centre` and `centre_size`.

    The centre is the member with the most collisions across all its buckets. Among edited copies this is the
    original, which is similar to the most copies. Most buckets pick the same centre, so their edges deduplicate.
    """
    sketches = sketch_rows.withColumnRenamed("row", "node").join(
        nodes.select("node").hint("merge"), "node", "semi"
    )
    members = sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    colliding = with_group_aggregates(
        members, "bucket", "node", F.count("*").alias("members"), having="members > 1"
    )
    scored = colliding.withColumn(
        "meetings", F.sum("members").over(Window.partitionBy("node"))
    )
    centre = F.max(F.struct("meetings", "node", "size")).alias("best")
    return with_group_aggregates(scored, "bucket", "node", centre).selectExpr(
        "bucket", "node", "size", "best.node AS centre", "best.size AS centre_size"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`, in which a node without a component appears under its own id."""
    if edges.isEmpty():
        return components
    merged = materialize(connected_components(edges))
    joined = salted_join(
        components,
        merged.toDF("component", "union"),
        "component",
        spread_by="node",
        how="left",
    )
    return (
        joined.select("node", F.coalesce("union", "component").alias("component"))
        .union(merged)
        .distinct()
    )
