"""Exact deduplication against a persistent index of digests."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.documents import document_key, filter_documents_by_key, text_or_empty
from gustline.llm.skew import salted_join
from gustline.sources.folders import Location
from gustline.workspace import materialize

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETS_MARKER = "_buckets-"


def text_digest() -> Column:
    """Return the binary SHA-256 digest of `text` in UTF-8, after lowercasing ASCII letters only."""
    return F.unhex(
        F.sha2(F.translate(text_or_empty(), UPPER_CASE, UPPER_CASE.lower()), 256)
    )


class DigestIndex:
    """An index of the digests of all ingested texts, stored as a Parquet table bucketed and sorted by digest.

    Each delivery (a named batch of documents) is shuffled into the index's buckets for a sort-merge join, so the
    index itself is never shuffled. All state is stored under `path`, so any later session can reopen it. `buckets`
    only applies to a new index and defaults to the session's shuffle partitions. Use one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        index_dir = Location(spark, path)
        self.buckets = _resolve_bucket_count(
            index_dir, buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.table = f"digest_index_{hashlib.sha256(index_dir.qualified().encode()).hexdigest()[:24]}"
        location = index_dir.absolute().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, delivery string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'
        """)

    def entries(self) -> DataFrame:
        """Return each indexed `digest`, the `keep_id` of its canonical document, and the `delivery` that added it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "anti")

    def admit(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Append a delivery's new digests to the index and return a deduplication result for each input row.

        Returns `doc_id`, `keep_id`, `group_size` (the number of rows in the delivery with that text), `kept`,
        `digest` and the document's `key`. The canonical document for a text is the one with the largest id in the
        first delivery that contained it. Rerunning a delivery under the same name is idempotent, even after a
        crash, and returns the same results.

        Null texts are treated as empty, and texts are hashed without truncation. Null ids rank lowest. Exactly one
        of a set of duplicate rows is kept. Other columns are ignored, and empty input produces empty output.
        """
        hashed = materialize(
            docs.select(
                document_key().alias("key"),
                text_digest().alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        candidate = F.max(F.struct("key", "row")).alias("best")
        group_size = F.count("*").alias("group_size")
        # Materialize so Spark cannot push the anti-join below the aggregation and shuffle every duplicate to one task.
        groups = materialize(hashed.groupBy("digest").agg(candidate, group_size))
        self._append(
            self.unseen(groups).select("digest", "best.key.doc_id", F.lit(delivery))
        )
        indexed_groups = groups.join(self.entries().hint("merge"), "digest")
        is_canonical = F.expr("row = best.row AND key.doc_id <=> keep_id") & (
            F.col("delivery") == delivery
        )
        return salted_join(hashed, indexed_groups, "digest", spread_by="row").select(
            "key.doc_id",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            "digest",
            "key",
        )

    def deduplicate(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index a delivery with `admit` and return its deduplicated rows with all their columns."""
        return filter_documents_by_key(docs, self.admit(docs, delivery).filter("kept"))

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Compact the index into a new `path` with one sorted file per bucket, optionally with more `buckets`.

        Every delivery adds a file to each bucket, so run this periodically. The source index is unchanged, and
        a rerun only adds missing entries.
        """
        compacted = DigestIndex(self.spark, path, buckets or self.buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted

    def _append(self, entries: DataFrame) -> None:
        entries.repartition(self.buckets, "digest").write.insertInto(self.table)


def _resolve_bucket_count(index_dir: Location, default_buckets: int) -> int:
    """Return the bucket count from the marker file, creating it with `default_buckets` if it is missing.

    Reading the index with a different bucket count would silently miss matches.
    """
    markers = index_dir.matching(f"{_BUCKETS_MARKER}*")
    if markers:
        return int(markers[0].removeprefix(_BUCKETS_MARKER))
    (index_dir / f"{_BUCKETS_MARKER}{default_buckets}").touch()
    return default_buckets
