"""Exact distributed selection of the k-th smallest key without a sort, using the weighted median of partition medians.

See Saukas and Song, "Efficient selection algorithms on distributed memory computers" (1998).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.frames import make_batch_builder, store

# Collect the candidate keys to the driver once at most this many remain.
LAST_KEYS = 64
# Re-materialize the candidate keys once they have shrunk by this factor, so later iterations scan less data.
_SHRINKAGE = 16
_BELOW, _EQUAL, _ABOVE = range(3)

Key = tuple[int, ...]


def composite_key(column_names: Sequence[str], values: Key | None = None) -> Column:
    """Build a lexicographically comparable struct of longs from the named columns, or from literal ``values``."""
    fields = map(F.col, column_names) if values is None else map(F.lit, values)
    return F.struct(
        *(field.cast("long").alias(name) for field, name in zip(fields, column_names))
    )


def kth_key(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based, counting duplicates) of a DataFrame of non-null long columns.

    Each partition reports its median and row count, and the weighted median of those medians becomes the pivot. Half
    of the keys are in partitions with a median <= the pivot and half in partitions with a median >= the pivot, so
    keeping only the side with the target key discards at least a quarter of the keys per iteration, regardless of
    skew. A single pass computes the counts and medians of both sides.
    """
    column_names, (keys, stored_count) = keys.columns, store(keys)
    if not 1 <= k <= stored_count:
        raise ValueError(f"There is no key number {k} among {stored_count}.")
    remaining = stored_count
    medians = _medians(keys, F.lit(_BELOW))[_BELOW]
    while remaining > LAST_KEYS:
        pivot = _weighted_median(medians)
        key_col = composite_key(column_names)
        pivot_col = composite_key(column_names, pivot)
        side = (
            F.when(key_col < pivot_col, _BELOW)
            .when(key_col == pivot_col, _EQUAL)
            .otherwise(_ABOVE)
        )
        medians_by_side = _medians(keys, side)
        n_below, n_equal, n_above = (
            sum(size for _, size in side_medians) for side_medians in medians_by_side
        )
        if n_below < k <= n_below + n_equal:
            return pivot
        target_side, remaining, k = (
            (_BELOW, n_below, k)
            if k <= n_below
            else (_ABOVE, n_above, k - n_below - n_equal)
        )
        keys = keys.filter(side == target_side)
        medians = medians_by_side[target_side]
        if remaining * _SHRINKAGE <= stored_count and remaining > LAST_KEYS:
            keys, stored_count = store(keys)
    return sorted(map(tuple, keys.collect()))[k - 1]


def _weighted_median(medians: Sequence[tuple[Key, int]]) -> Key:
    keys, sizes = zip(*sorted(medians))
    total = sum(sizes)
    return next(
        key
        for key, cumulative_size in zip(keys, accumulate(sizes))
        if 2 * cumulative_size >= total
    )


def _medians(keys: DataFrame, side: Column) -> list[list[tuple[Key, int]]]:
    """For each side of the pivot, return the median and key count of every partition with keys on that side."""
    schema = "side int, median array<long>, size long"
    to_batch = make_batch_builder(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        sides, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        for side_id in np.unique(sides):
            side_cols = [column[sides == side_id] for column in columns]
            yield to_batch(
                [
                    [side_id],
                    [_select_kth_row(side_cols, (len(side_cols[0]) - 1) // 2)],
                    [len(side_cols[0])],
                ]
            )

    summaries = (
        keys.select(side.alias("_side"), "*")
        .mapInArrow(summarise_partition, schema)
        .collect()
    )
    return [
        [(tuple(median), size) for side_id, median, size in summaries if side_id == i]
        for i in range(3)
    ]


def _select_kth_row(columns: list[np.ndarray], place: int) -> list[int]:
    """Return the row at 0-based index ``place`` in lexicographic order, selecting column by column in linear time."""
    if not columns:
        return []
    first, *rest = columns
    value = np.partition(first, place)[place]
    return [
        value,
        *_select_kth_row(
            [column[first == value] for column in rest],
            place - np.count_nonzero(first < value),
        ),
    ]
