"""Exact ranks and running totals that avoid moving a whole table or group into a single task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.sources.tables import create_small_table
from pricelens.workspace import materialize, get_shuffle_partitions

MAX_ROWS_MERGED_IN_ONE_TASK = 10_000_000


def running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums within each ``by`` group, sorted by ``order``.

    ``sum_exprs`` maps each output column name to an integer SQL expression. Column ``<name>`` holds
    its sum up to and including the current row, and ``total_<name>`` its sum over the whole group.

    Rows are split into range partitions of similar size, so a skewed group spans many partitions. Each
    partition is summed independently and offset by the subtotals of the preceding ones. Range boundaries
    are sampled, so the partitions are checkpointed to keep them stable across task retries.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    if partitioned_df.rdd.getNumPartitions() > 1:
        return running_totals_over_ranges(partitioned_df, order, sum_exprs, by).drop(
            "_range"
        )
    # Adaptive query execution coalesced the rows into one partition, so no offsets are needed.
    group_window = Window.partitionBy(*by, "_range")
    totals = {
        f"total_{name}": F.sum(F.expr(expr)).over(group_window)
        for name, expr in sum_exprs.items()
    }
    return partitioned_df.withColumns(
        {**_running_sums_in_range(order, sum_exprs, by), **totals}
    ).drop("_range")


def running_totals_over_ranges(
    partitioned_df: DataFrame,
    order: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` for rows already split into ordered, bounded-size ranges numbered by ``_range``."""
    range_keys = [*by, "_range"]
    subtotals = partitioned_df.groupBy(*range_keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    local_sums = partitioned_df.withColumns(
        _running_sums_in_range(order, sum_exprs, by)
    )
    return lookup(
        local_sums, _range_offsets(subtotals, by), range_keys, match_nulls=True
    ).select(
        *partitioned_df.columns,
        *(F.expr(f"_before_{name} + {name} AS {name}") for name in sum_exprs),
        *(f"total_{name}" for name in sum_exprs),
    )


def _running_sums_in_range(
    order: Sequence[Column | str], sum_exprs: Mapping[str, str], by: Sequence[str]
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {
        name: F.sum(F.expr(expr)).over(running_window)
        for name, expr in sum_exprs.items()
    }


def _range_offsets(subtotals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each range's starting offset and its group total. ``subtotals`` has only one row per group and range."""
    sum_cols = subtotals.columns[len(by) + 1 :]
    if not by:
        return _global_offsets(subtotals, sum_cols)
    range_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *by,
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )
    return broadcast_if_small(materialize(offsets))


def _global_offsets(subtotals: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute range offsets for an ungrouped table on the driver, collecting one row per shuffle partition."""
    collected = np.array(sorted(subtotals.collect()), dtype=np.int64).reshape(
        -1, len(sum_cols) + 1
    )
    range_ids = collected[:, :1]
    sums = collected[:, 1:]
    offsets = np.hstack(
        [
            range_ids,
            sums.cumsum(axis=0) - sums,
            np.broadcast_to(sums.sum(axis=0), sums.shape),
        ]
    )
    columns = [
        "_range",
        *(f"_before_{name}" for name in sum_cols),
        *(f"total_{name}" for name in sum_cols),
    ]
    return create_small_table(
        subtotals.sparkSession,
        ", ".join(f"{name} bigint" for name in columns),
        offsets.tolist(),
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, and the group size as ``total_<name>``."""
    return running_totals(rows, order, {name: "1"}, by)


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in column ``name``.

    Up to the configured window group limit threshold, Spark limits each group in every task before the
    shuffle, so skewed groups are cheap. Larger limits fall back to range-partitioned row numbering.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = add_row_numbers(rows, order, name, by).drop(f"total_{name}")
    return ranked_df.filter(F.col(name) <= limit).withColumn(
        name, F.col(name).cast("int")
    )


def top_rows(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows of an aggregated table.

    Spark merges the top rows of every partition in a single task. If that could be too many rows,
    fall back to range-partitioned row numbering.
    """
    if limit * get_shuffle_partitions(rows.sparkSession) <= MAX_ROWS_MERGED_IN_ONE_TASK:
        return rows.orderBy(*order).limit(limit)
    return (
        add_row_numbers(rows, order, "_place")
        .filter(F.col("_place") <= limit)
        .select(*rows.columns)
    )
