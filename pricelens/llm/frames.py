"""DataFrame utilities shared by the corpus operators."""

import ctypes
import gc
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from pricelens.llm.arrays import is_run_start
from pricelens.llm.words import SLICE_BYTES, iter_text_slices
from pricelens.operators.columns import with_column_evaluated_once
from pricelens.sources.documents import resolve_hadoop_path
from pricelens.workspace import get_total_cores, materialize

# Sized so that one task can sort a shard's words or windows in memory.
TEXT_BYTES_PER_SHARD = 4 << 20
# Hashes are bucketed into this many slots, which bounds the broadcast size for a set of any size.
FILTER_SLOTS = 1 << 22
# Checkpoint partitions are coalesced if their average size is below this.
STORED_BYTES_PER_TASK = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Parameter codes for glibc's mallopt.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string, and any extra columns."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with the given DDL schema from one array or list per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``SLICE_BYTES``, unless it is already configured.

    Spark's default is so large that the JVM and Python both map new memory for each batch instead of reusing buffers.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return rows


def configure_worker_memory() -> None:
    """Tune the worker's allocator to reuse memory between slices and avoid repeated page faults.

    Takes effect once per worker. Workers run GC after every task, so existing objects such as modules are frozen.
    """
    if (
        platform.libc_ver()[0] == "glibc"
        and pa.default_memory_pool().backend_name != "system"
    ):
        gc.freeze()
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_TRIM_THRESHOLD, 256 << 20)
        mallopt(_M_MMAP_THRESHOLD, 32 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of rows with a ``text`` column. It must yield the output columns."""
    to_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        for batch in batches:
            for text_slice in iter_text_slices(batch):
                yield from map(to_batch, func(text_slice))

    return limit_arrow_batch_size(rows).mapInArrow(process_partition, schema)


def with_text_columns(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    **inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text`` and the named ``inputs``, one output row per input row.

    Other columns never leave the JVM, and a downstream filter on the new ones doesn't re-evaluate the UDF.
    """
    inputs = {"text": F.col("text").cast("string"), **inputs}
    input_names = list(inputs)
    to_batch = make_batch_builder(schema)

    @F.arrow_udf(schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        configure_worker_memory()
        text_slices = iter_text_slices(pa.record_batch(list(columns), input_names))
        return pa.concat_arrays(
            [to_batch(func(text_slice)).to_struct_array() for text_slice in text_slices]
        )

    struct_col = unique_column_name(docs_df, "found")
    new_cols = {
        name: F.col(struct_col)[name] for name in StructType.fromDDL(schema).names
    }
    return (
        with_column_evaluated_once(
            limit_arrow_batch_size(docs_df),
            struct_col,
            compute_columns(*inputs.values()),
        )
        .withColumns(new_cols)
        .drop(struct_col)
    )


def estimate_shard_count(texts_df: DataFrame) -> int:
    """Estimate the number of shards needed to hold one entry per word, based on total text size."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(text_bytes / TEXT_BYTES_PER_SHARD),
        get_total_cores(texts_df.sparkSession),
    )


def map_shards(
    rows: DataFrame,
    shards: int,
    func: Callable[[pa.Table], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``shard`` group, using ``shards`` partitions. It must yield the output columns."""
    to_batch = make_batch_builder(schema)

    def process_shard(shard: pa.Table) -> pa.Table:
        configure_worker_memory()
        return pa.Table.from_batches(list(map(to_batch, func(shard))))

    return (
        rows.repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, each sorted by ``order``. It must yield the output columns.

    ``func`` also receives each row's zero-based group id within the batch. Batching groups avoids the overhead of
    one call per small group. Keys must be non-null integers, and the caller must bound the group size.
    """
    to_batch = make_batch_builder(schema)

    def get_group_ids(batch: pa.RecordBatch) -> np.ndarray:
        return is_run_start(*(batch[key].to_numpy() for key in keys)).cumsum() - 1

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_ids = get_group_ids(batch)
            last_group_start = np.searchsorted(group_ids, group_ids[-1])
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield from map(
                    to_batch,
                    func(
                        batch.slice(0, last_group_start), group_ids[:last_group_start]
                    ),
                )
        for last_group in pending:
            yield from map(to_batch, func(last_group, get_group_ids(last_group)))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``settle`` wrapper for temporary tables. Its checkpoints are deleted when the context exits."""
    checkpoint_paths = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        checkpointed_df = settle(rows)
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        for checkpoint_path in checkpoint_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_path)
            fs.delete(hadoop_path, True)


class CheckpointedRows(NamedTuple):
    """A checkpointed DataFrame and its row count."""

    rows: DataFrame
    size: int


def store(rows: DataFrame) -> CheckpointedRows:
    """Checkpoint with ``settle``, observe row count and estimated size in the same pass, and coalesce by size.

    A checkpoint keeps its partition count even if partitions are nearly empty, and shuffle cost grows with map tasks
    times reduce tasks. The target partition count is never below the number of cores.
    """
    observation = Observation()
    row_bytes = sum(map(_estimate_value_bytes, rows.schema))
    checkpointed_df = settle(
        rows.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    num_partitions = math.ceil((observation.get["bytes"] or 0) / STORED_BYTES_PER_TASK)
    return CheckpointedRows(
        checkpointed_df.coalesce(
            max(num_partitions, get_total_cores(rows.sparkSession))
        ),
        observation.get["rows"],
    )


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name)).cast("long")
    return (
        8 + 8 * F.zeroifnull(F.array_size(field.name))
        if isinstance(field.dataType, ArrayType)
        else F.lit(8)
    )


def split_by_digest_membership(
    rows: DataFrame, digest: Column, digests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, by whether ``digest`` may be in the single-column ``digests_df``."""
    slots_df = F.broadcast(
        digests_df.select(
            F.pmod(*digests_df.columns, F.lit(FILTER_SLOTS)).alias("slot")
        ).distinct()
    )
    join_condition = F.pmod(digest, F.lit(FILTER_SLOTS)) == slots_df["slot"]
    return rows.join(slots_df, join_condition, "left_semi"), rows.join(
        slots_df, join_condition, "left_anti"
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_prefilter(
    key: str, sample_size: int, distinct_count: Column | int
) -> Column:
    """Return a coarse prefilter for sampling the ``sample_size`` smallest hashes among ``distinct_count`` keys.

    About twice the sample size passes, so the input to the tasks that merge the sample stays small for any corpus.
    """
    return deterministic_uniform(key) * distinct_count < 2 * sample_size + 100


def sample_documents(
    docs_df: DataFrame, eligible_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``eligible_df`` by ``doc_id`` hash and join in their text.

    Only sampled rows are broadcast, and only their texts are shuffled. If an id has several texts, the minimum is used.
    """
    distinct_count = eligible_df.agg(F.approx_count_distinct("doc_id")).first()[0]
    candidates_df = eligible_df.where(
        F.col("doc_id").isNotNull() & sample_prefilter("doc_id", limit, distinct_count)
    )
    sampled_df = (
        candidates_df.distinct()
        .orderBy(deterministic_uniform("doc_id"), *eligible_df.columns)
        .limit(limit)
    )
    joined_df = select_id_and_text(docs_df).join(F.broadcast(sampled_df), "doc_id")
    return joined_df.groupBy(*eligible_df.columns).agg(F.min("text").alias("text"))
