"""Prepare training tokens from raw documents: quality filtering, exact and near dedup, source mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage's output is written to the shared directory and read back, so executor loss only recomputes part of one
stage. All stages except the last leave row contents unchanged and preserve extra columns, regardless of name.
They process full texts, treat null text as empty, allow nulls in all other columns, and return empty output
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.near_dedup import NearDuplicateDetector
from gustline.llm.queries import (
    STANDARD_MIXTURE,
    create_digest_index,
    fit_quality_classifier,
    read_corpus_table,
    tokenize_documents,
)
from gustline.session import build_session
from gustline.sources.tables import save_table
from gustline.workspace import make_unique_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a classifier trained on `labels`, including duplicates. Without labels, keep all rows."""
    return fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return create_digest_index(spark).deduplicate(docs, delivery="documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts with 80% five-word shingle overlap, keeping the smallest id. Texts without words are kept."""
    return NearDuplicateDetector().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to source weights of 5, 2 and 1, assigned in order with the null source last."""
    return STANDARD_MIXTURE.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip verification digests for every row, including duplicates."""
    return tokenize_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    staging_dir = make_unique_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
