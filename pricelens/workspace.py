"""Helpers for materializing intermediate results that survive executor loss, and for tuning parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.documents import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SMALL_INPUT_BYTES_PER_CORE = 16 << 20
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2
FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
FILE_OPEN_COST_BYTES = 32 << 10


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pricelens-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/pricelens/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that downstream consumers don't recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, for consumers that need column pruning or more partitions than ``rows`` has.

    The data is written to a new temporary folder, which is deleted when the application exits.
    """
    path = new_temp_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Repartitioning by an explicit count prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the inputs to ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to occupy them. Use before expensive per-row work.

    A small input has only a few row groups and is cheap to shuffle. Larger inputs keep their partitioning.
    """
    if rows.isStreaming:
        return rows
    num_cores = get_total_cores(rows.sparkSession)
    return (
        rows.repartition(num_cores)
        if estimate_input_bytes(rows) < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism, unless the session sets it explicitly.

    By default, Spark runs one task per file or subfolder, whose overhead in time and result size exceeds the listing.
    """
    return _temporary_conf_default(
        spark, LISTING_PARALLELISM_KEY, LISTING_TASKS_PER_CORE * get_total_cores(spark)
    )


def lower_file_open_cost(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost to pack more small files per task, unless the session sets it explicitly.

    With Spark's default of 4 MB, task count and task result size scale with file count rather than data size.
    """
    return _temporary_conf_default(spark, FILE_OPEN_COST_KEY, FILE_OPEN_COST_BYTES)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inherit_properties(job)) for job in jobs]
        return [future.result() for future in futures]
