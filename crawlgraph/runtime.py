"""Spark session setup, shared scratch storage, and materialization helpers that tolerate executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Narrow rows per task. Below the minimum, scheduling costs more than the work; the maximum must fit in task memory.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000
MIN_PARTITIONS = 2
# Markers take about 20x their on-disk size in memory. These approximate limits cap the input of a task that sorts or
# groups them: in rows for a shuffle, and in bytes for file splits and coalesced shuffle partitions.
SMALL_TASK_ROWS = 200_000
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 4 << 20,
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
SMALL_BATCH_BYTES = 2 << 20

Result = TypeVar("Result")

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# Per session and config key: the original value (keyed by None), followed by the override of each active scope.
_active_conf_overrides: dict[
    tuple[SparkSession, str], dict[object, str | int | bool | None]
] = {}
_conf_overrides_lock = threading.Lock()


def build_session(name: str = "crawlgraph") -> SparkSession:
    """Return the session for a command-line job; ``spark-submit`` supplies master and resources."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A row can hold a whole web page, so keep Arrow batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        # Capturing the Python call site of every Column doubles the time it takes to build large expressions.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The extraction plans are large: cache their generated code, and do not print them in full for each query.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses as many cores as the row count justifies and caps the rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        MIN_PARTITIONS,
        min(cores, math.ceil(rows / MIN_TASK_ROWS)),
        math.ceil(rows / MAX_TASK_ROWS),
    )


def small_partitions_for(spark: SparkSession, rows: int) -> int:
    """Like :func:`partitions_for`, for wide rows such as markers."""
    return max(partitions_for(spark, rows), math.ceil(rows / SMALL_TASK_ROWS))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set the checkpoint directory if it is unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="crawlgraph-")
    if checkpoint_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return files.qualify_path(
        spark, f"{_scratch_parent(spark)}/{name}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, name: str) -> files.ScratchFolder:
    """Create a directory under the shared directory, for data that may be deleted before the job ends."""
    return files.ScratchFolder(spark, _scratch_parent(spark), name)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place all scratch paths created in this context under one temporary directory, and delete it on exit.

    DataFrames are lazy and may read scratch tables, so write or collect them before the context exits.
    """
    with files.temporary_folder(spark, _scratch_root(spark)) as temp_dir:
        token = _scratch_scope.set(temp_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so that later steps do not recompute its lineage."""
    return save_table(df, new_scratch_path(df.sparkSession, name))


def materialize_with_count(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count without a second pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows")), name
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a temporary table that is deleted when the context exits."""
    spark = df.sparkSession
    with files.temporary_folder(spark, _scratch_root(spark)) as temp_dir:
        yield save_table(df, f"{temp_dir}/table")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Its lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override SQL config values and restore them on exit, even if contexts overlap across threads."""
    scope_id = object()
    with _conf_overrides_lock:
        for key, value in overrides.items():
            _active_conf_overrides.setdefault(
                (spark, key), {None: spark.conf.get(key, None)}
            )[scope_id] = value
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in overrides:
                _remove_conf_override(spark, key, scope_id)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs in threads that inherit the caller's scratch directory and job group, and return their results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core. Spark's default is one task per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def use_small_tasks(spark: SparkSession, rows: int = 0) -> AbstractContextManager[None]:
    """Temporarily cap task size, so that more input means more tasks. ``rows`` is the largest shuffle's row count.

    By default, Spark splits the input evenly across cores, up to 128 MiB of compressed files per task. As with any
    config override, this applies only to actions that run inside the context.
    """
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_num = int(
        spark.conf.get(initial_num_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return settings(
        spark,
        SMALL_TASK_CONF
        | {initial_num_key: max(current_num, math.ceil(rows / SMALL_TASK_ROWS))},
    )


def reuse_join_partitioning(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily skip the shuffle for a join side already split into ``partitions`` on a subset of the join keys.

    By default, Spark reshuffles it on all join keys, in case the subset is skewed.
    """
    overrides = {
        "spark.sql.requireAllClusterKeysForCoPartition": False,
        "spark.sql.shuffle.partitions": partitions,
    }
    return settings(spark, overrides)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to a few megabytes, for rows holding whole files or payloads."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SMALL_BATCH_BYTES}
    )


def _remove_conf_override(spark: SparkSession, key: str, scope_id: object) -> None:
    values_by_scope = _active_conf_overrides[spark, key]
    del values_by_scope[scope_id]
    *earlier_values, value = values_by_scope.values()
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if not earlier_values:
        del _active_conf_overrides[spark, key]


def _scratch_parent(spark: SparkSession) -> str:
    return _scratch_scope.get() or _scratch_root(spark)


def _scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/crawlgraph"
