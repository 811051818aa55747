"""Group aggregations and joins for heavily skewed keys, without broadcasting.

Rows are salted, and each key's data is replicated only to the salt values that its rows actually use.
A key with one row therefore needs one copy, while a key with billions is spread over `NUM_SALTS` tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    *aggregates: Column,
    having: Column | str = "true"
) -> DataFrame:
    """Add per-`key` aggregates to each row, like a window function, and keep the groups that satisfy `having`.

    The key must not be null. The salt is derived from `spread_by`, which should vary within a group.
    """
    salted = _with_salt(df, spread_by)
    groups = (
        salted.groupBy(key)
        .agg(*aggregates, F.collect_set("_salt").alias("_salt"))
        .filter(having)
    )
    return _join_on_salted_key(salted, groups, key, "inner")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table of any size that has one row per `key`; `how` is `inner` or `left`."""
    salted = _with_salt(df, spread_by)
    salts_by_key = salted.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    return _join_on_salted_key(
        salted, salts_by_key.join(lookup.hint("merge"), key), key, how
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("smallint")
    )


def _join_on_salted_key(
    salted: DataFrame, groups: DataFrame, key: str, how: str
) -> DataFrame:
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")
