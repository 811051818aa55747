"""Helpers for intermediate results, kept in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared directory that is unique across runs."""
    return f"{get_shared_folder(spark)}/gustline/{prefix}-{uuid.uuid4().hex}"


def make_unique_name(prefix: str) -> str:
    """Return a catalog identifier that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that repeated reads do not recompute it."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order.

    All actions finish before any error is raised, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    # Without this setting, a small cached result keeps every shuffle partition, and each use runs as many tasks.
    conf = rows.sparkSession.conf
    previous_value = conf.get(_COALESCE_CACHES)
    conf.set(_COALESCE_CACHES, "true")
    try:
        rows.persist()
    finally:
        conf.set(_COALESCE_CACHES, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
