"""Join helpers for large inputs with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    NumericType,
    TimestampType,
)

from pricelens.operators.columns import unique_column_name
from pricelens.workspace import materialize, get_shuffle_partitions

# Keys with at least this fraction of the rows are salted. Salts are hash-partitioned, so each task needs several.
HOT_SHARE = 0.01
SALTS_PER_TASK = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution (AQE) can always split skewed partitions.

    There is no broadcast hint: Spark broadcasts ``table`` if it is under the size threshold and
    shuffles otherwise. AQE splits a shuffle join's skewed partitions only if both inputs come
    directly from a shuffle and nothing downstream reuses its partitioning, so an aggregation on
    the join key, before or after, would prevent it. Null-safe equality hashes on its own derived
    expressions, so this join never shares a partitioning with adjacent operators.
    """
    if not match_nulls:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
    aliases = {
        key: unique_column_name(f"_lookup_{i}", rows, table) for i, key in enumerate(on)
    }
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_evenly(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    census: DataFrame,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a ``lookup`` that salts hot keys, including null, across tasks regardless of the session's settings.

    ``census`` must hold the join keys of ``rows`` and be cheap to read. Each hot key gets salts in proportion to its
    frequency there. Its rows are salted by a hash of their values, and its row in ``table`` is replicated for each
    salt. Salting is skipped if Spark will broadcast ``table``.
    """
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes <= get_broadcast_threshold(table):
        return lookup(rows, table, on, how, match_nulls)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(table.schema[name].dataType) for name in on)
    )
    fractions = _find_hot_key_fractions(census.select(key_hash.alias("key")))
    if not fractions:
        return lookup(rows, table, on, how, match_nulls)
    total_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    counts = (
        F.when(key_hash == hot_key, math.ceil(fraction * total_salts))
        for hot_key, fraction in fractions.items()
    )
    num_salts = F.coalesce(*counts, F.lit(1))
    hash_cols = (
        rows[f"`{field.name}`"]
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    salt_col = unique_column_name("_salt", rows, table)
    salted = rows.withColumn(salt_col, F.pmod(F.hash(*hash_cols), num_salts))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [*on, salt_col], how, match_nulls).drop(salt_col)


def assign_join_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column to both sides of a many-to-many join, for use as an additional join key.

    Each matching pair of rows shares exactly one tile, and a tile holds at most about ``tile_rows`` rows per side.
    Only rows with hot keys are replicated. Both sides must be cheap to read.
    """
    keys_df = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    split_counts = [
        F.expr(f"greatest(ceil(count_if({predicate}) / {tile_rows}), 1) AS {name}")
        for predicate, name in (("_is_left", "_down"), ("NOT _is_left", "_across"))
    ]
    hot_keys = broadcast_if_small(
        materialize(
            keys_df.groupBy(*on).agg(*split_counts).filter("_down * _across > 1")
        )
    )

    def with_tiles(rows: DataFrame, tiles_expr: str) -> DataFrame:
        hash_cols = (
            rows[f"`{field.name}`"]
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
        joined = lookup(
            rows.withColumn("_draw", F.xxhash64(*hash_cols)), hot_keys, on
        ).fillna(1, ["_down", "_across"])
        return joined.withColumn("tile", F.explode(F.expr(tiles_expr))).drop(
            "_draw", "_down", "_across"
        )

    return (
        with_tiles(
            left,
            "sequence(pmod(_draw, _down) * _across, (pmod(_draw, _down) + 1) * _across - 1)",
        ),
        with_tiles(
            right, "sequence(pmod(_draw, _across), _down * _across - 1, _across)"
        ),
    )


def with_group_values(df: DataFrame, groups: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join group-level columns onto each row using null-safe equality. Both inputs must be cheap to read.

    ``groups`` is broadcast if its measured size is small enough. Otherwise hot keys are salted across tasks.
    """
    if is_broadcastable(groups):
        return lookup(df, F.broadcast(groups), on, match_nulls=True)
    return lookup_evenly(df, groups, on, df, match_nulls=True)


def _find_hot_key_fractions(keys_df: DataFrame) -> dict[int, float]:
    """Return each hot key's row fraction. A sketch finds at most ``1 / HOT_SHARE`` candidates to count exactly."""
    candidates = keys_df.freqItems(["key"], HOT_SHARE).first()[0]
    counts = dict(
        keys_df.groupBy(F.when(F.col("key").isin(candidates), F.col("key")))
        .count()
        .collect()
    )
    total = sum(counts.values())
    return {
        key: count / total
        for key, count in counts.items()
        if key is not None and count >= HOT_SHARE * total
    }


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. Scans ``df``, which must be cheap (e.g. materialized)."""
    threshold = get_broadcast_threshold(df)
    if threshold < 0:
        return False
    fixed_types = (NumericType, BooleanType, DateType, TimestampType)
    size_exprs = [
        (
            "8L"
            if isinstance(field.dataType, fixed_types)
            else f"8L + coalesce(octet_length(string(`{field.name}`)), 0)"
        )
        for field in df.schema
    ]
    return (
        df.selectExpr(f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)").first()[0]
        <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is small enough; otherwise leave it to be shuffled.

    Spark overestimates the size of derived tables. AQE corrects that, but only after it has started
    shuffling the other side, which a join against a very large table needs to avoid.
    """
    return F.broadcast(df) if is_broadcastable(df) else df
