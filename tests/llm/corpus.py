"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    key row rank size digest node bucket origin draw copies epochs target score kept n_tokens documents spans word
    pattern id vector shard part end rendered head block page _salt col a.b""".split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame (`doc_id`, `text`, optional `source`) with extra columns to test name conflicts."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: object, num_words: int) -> list[str]:
    rng = Random(str(seed))
    syllables = (
        "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le".split()
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_clean_text(seed: object, num_words: int = 120) -> str:
    return " ".join(random_words(seed, num_words))


def make_junk_text(seed: object, num_words: int = 120) -> str:
    rng = Random(str(seed))
    return " ".join(
        word + rng.choice(["###", "$$$", "&&&", "!!"])
        for word in random_words(seed, num_words)
    )


def replace_words(text: str, positions: list[int] | range, tag: object) -> str:
    """Replace the words at `positions` with placeholders unique to `tag`."""
    return " ".join(
        f"edit{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )
