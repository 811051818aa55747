"""Shared helpers for document tables, which have at least `doc_id` and `text` columns.

Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast `text` to a string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def document_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return a compact, non-null key that sorts by id and distinguishes different texts with the same id."""
    return F.struct(document_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def filter_documents_by_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each `document_key` in the `key` column of `keys_to_keep`.

    Rows with the same id and text are deduplicated deterministically. They are aggregated map-side before the only
    shuffle of the texts, so heavily duplicated rows cannot overload a task.
    """
    metadata = F.to_json(F.struct("*").dropFields("text"))
    keyed = docs.select(
        document_key().alias("key"),
        F.struct("*").alias("row"),
        F.xxhash64(metadata).alias("rank"),
    )
    deduplicated = keyed.groupBy("key").agg(F.min_by("row", "rank").alias("row"))
    return deduplicated.join(
        keys_to_keep.select("key").distinct().hint("merge"), "key"
    ).select("row.*")
