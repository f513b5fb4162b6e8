"""Helpers for partitioning, concurrent jobs and persisting intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spellclock.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TASK_COUNT_KEY = "spark.spellclock.tasks"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark's minimum input split size. Text processing is CPU-bound and benefits from much smaller partitions.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 512 * 1024

LOCAL_TASKS_PER_CORE = 2
MAX_THREADS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or checkpoint_dir
        or _temporary_folder(sc.master)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/spellclock-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to disk within the context. Unlike a checkpoint, the planner still sees its partitioning."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a surrogate key column, `row`, and checkpoint the result so the IDs are stable across retries."""
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def stage_as_parquet(
    rows: DataFrame, label: str, scratch_dir: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and accurate size statistics.

    Data staged in a `scratch_folder` is deleted along with that directory.
    """
    path = (
        f"{scratch_dir}/{label}"
        if scratch_dir
        else new_folder_path(rows.sparkSession, label)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory under the shared one, for copies of job input that must be deleted on exit."""
    return HadoopFileSystem(spark).temporary_folder(get_shared_folder(spark))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, since Spark only cleans up unused shuffle files after one."""
    spark.sparkContext._jvm.System.gc()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores, ahead of expensive text processing.

    Large inputs are returned unchanged to avoid a shuffle.
    """
    size_bytes = rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else rows
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for expensive stages: `spark.spellclock.tasks` if set, else the shuffle partition count.

    The current core count is only a lower bound on that fallback, because a cluster may scale up. In local mode
    with neither option set, the task count is derived from the core count.
    """
    sc = spark.sparkContext
    if configured_count := spark.conf.get(TASK_COUNT_KEY, None):
        return int(configured_count)
    if _is_local(sc.master) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return LOCAL_TASKS_PER_CORE * sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def repartition_by_keys(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition by `keys` into `tasks` partitions (default: `get_task_count`).

    Grouping by the same keys needs no further shuffle. Use this for CPU-bound stages, such as word comparison,
    that adaptive query execution would coalesce into too few partitions.
    """
    return rows.repartition(tasks or get_task_count(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs in a thread pool so that small jobs do not leave the cluster idle.

    Results are returned in submission order. If a job fails, its exception is raised after all jobs finish.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def _temporary_folder(master: str) -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    if not _is_local(master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="spellclock-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
