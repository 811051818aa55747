"""Skew-tolerant joins against lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
SALTS = 64


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `lookup` to `df`, which may be a streaming DataFrame.

    Measure the lookup table first and broadcast it if it is small. Otherwise use a salted join: replicate
    each lookup row once per salt, and salt `df` by hashing `spread_by`, which should vary within a join key.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), "left")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], "left").drop(
        "_salt"
    )


def prefilter_by_keys(df: DataFrame, reference: DataFrame, key: Column) -> DataFrame:
    """Keep rows whose `key` appears in `reference`, if its distinct keys are small enough to broadcast.

    Otherwise return `df` unchanged. This is only an optimization, so callers must tolerate unmatched rows.
    """
    keys = reference.select(key.alias("_wanted")).distinct()
    return (
        df.join(F.broadcast(keys), key == F.col("_wanted"), "semi")
        if fits_broadcast(keys)
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, based on its size when serialized as JSON."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
