"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from panelcast.functions.expressions import alias_columns
from panelcast.operators.relational import shuffle_partitions
from panelcast.session import temporary_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task that writes or reads a disk cache keeps its last 100 row batches in memory.
_CACHE_BATCH_SIZE_CONF = ("spark.sql.inMemoryColumnarStorage.batchSize", "1000")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="panelcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and return a reliable checkpoint of it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def observe_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed ``df`` and a getter for its aggregate ``metrics``, ready after an action.

    The metrics are collected during that action, so they trigger no extra job.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    return (
        df.observe(observation, *map(expr, alias_columns(metrics))),
        lambda: observation.get,
    )


def materialize_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` on ``df`` and collect the aggregate ``metrics`` in the same job."""
    observed_df, get_metrics = observe_metrics(df, **metrics)
    return materialize(observed_df), get_metrics()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lost partitions are recomputed from lineage.

    The cache is disk-only. A panel is many times the size of its bars, and would fill the executor
    heaps just when the colocated Python workers need memory.
    """
    # By default, Spark caches one partition per shuffle partition, however small.
    with (
        temporary_setting(df.sparkSession, _COALESCE_CACHED_PARTITIONS_SETTING, "true"),
        temporary_setting(df.sparkSession, *_CACHE_BATCH_SIZE_CONF),
    ):
        df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as soon as their query ends."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def shuffles_for(df: DataFrame, rows_per_task: int) -> Iterator[int]:
    """Temporarily use at least one shuffle partition per ``rows_per_task`` rows of ``df``.

    Yields the partition count. Intended for results written to storage, so Spark may delete shuffle
    files as soon as their query ends.
    """
    num_partitions = max(shuffle_partitions(df), math.ceil(df.count() / rows_per_task))
    with (
        temporary_setting(
            df.sparkSession, "spark.sql.shuffle.partitions", str(num_partitions)
        ),
        eager_shuffle_cleanup(df.sparkSession),
    ):
        yield num_partitions
