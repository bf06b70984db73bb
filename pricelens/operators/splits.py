"""Train/test splits, cross-validation folds and class weights for rows labelled with a ``price_tier``.

Sizes are exact, and results depend only on row values, never on row order or partitioning.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import ceil_fraction
from pricelens.operators.joins import lookup
from pricelens.operators.ordering import add_row_numbers
from pricelens.workspace import materialize

TEST_FRACTION = 0.2
SEED = 42
FOLDS = 3
# Grouped folds are balanced over this many buckets, regardless of the number of groups.
NUM_BUCKETS = 256


def group_split(
    rows: DataFrame,
    group: str = "name",
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(fraction * groups)`` whole groups, otherwise ``train``.

    Each group is hashed with the seed, and the groups with the lowest hashes are held out. Only the
    cutoff hash is collected, so the rows themselves are neither joined nor shuffled.
    """
    group_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(group).cast("string")))
    ranked_hashes = add_row_numbers(
        rows.select(group_hash.alias("ticket")).distinct(), ["ticket"], "place"
    )
    cutoff = ranked_hashes.filter(
        F.col("place") == ceil_fraction(F.col("total_place"), fraction)
    ).first()
    return rows.withColumn(
        "split",
        F.when(group_hash <= (cutoff.ticket if cutoff else ""), "test").otherwise(
            "train"
        ),
    )


def stratified_folds(
    rows: DataFrame, order_col: str = "row_id", n_folds: int = FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting each tier into contiguous blocks, sorted by the unique column ``order_col``.

    Block sizes come from a round-robin allocation over each tier in turn, starting with the first
    row's tier, so fold sizes differ by at most one row both overall and within a tier. Only the block
    boundaries are collected; rows are assigned by comparing against them.
    """
    tier_stats = (
        rows.groupBy("price_tier")
        .agg(F.min(order_col).alias("first"), F.count("*").alias("n"))
        .collect()
    )
    n_assigned, boundaries = 0, []
    for tier in sorted(tier_stats, key=lambda tier: tier.first):
        sizes = [
            len(range((fold - n_assigned) % n_folds, tier.n, n_folds))
            for fold in range(n_folds - 1)
        ]
        boundaries += [
            (tier.price_tier, end + 1) for end in accumulate(sizes) if end < tier.n
        ]
        n_assigned += tier.n

    ranked = add_row_numbers(
        rows.select("price_tier", order_col), [order_col], "place", ["price_tier"]
    )
    boundary_rows = ranked.filter(
        F.col("place").isin([rank for _, rank in boundaries])
    ).collect()
    boundary_values = {
        (row.price_tier, row.place): row[order_col] for row in boundary_rows
    }
    boundary_flags = (
        (
            (F.col("price_tier") == tier)
            & (F.col(order_col) >= boundary_values[tier, rank])
        ).cast("int")
        for tier, rank in boundaries
    )
    return rows.withColumn("fold", sum(boundary_flags, F.lit(0)))


def grouped_folds(
    rows: DataFrame, group: str = "name", n_folds: int = FOLDS
) -> DataFrame:
    """Add ``fold``, keeping each group in one fold and balancing group counts and tier-1 share across folds.

    Groups are ranked by their surplus of tier-1 rows (actual minus expected) and split into one band per fold.
    Each bucket takes the same number of groups from every band, and its bands are assigned to folds so as to
    balance the surpluses. This compensates even for a single very large group with a skewed tier-1 share.
    """
    group_stats = materialize(
        rows.groupBy(group).agg(
            F.count("*").alias("n"), F.sum("price_tier").alias("high")
        )
    )
    totals = group_stats.selectExpr(
        "count(*) AS n_groups", "coalesce(sum(high) / sum(n), 0D) AS share"
    ).first()
    surpluses = group_stats.select(
        group, (F.col("high") - F.col("n") * totals.share).alias("surplus"), "n", "high"
    )

    band_size, remainder = divmod(totals.n_groups, n_folds)
    index_sql = f"(place - 1 - {remainder})"
    banded = add_row_numbers(
        surpluses, ["surplus", F.xxhash64(group), group], "place"
    ).selectExpr(
        "*",
        f"if({index_sql} < 0, {NUM_BUCKETS}, {index_sql} % {max(band_size, 1)} % {NUM_BUCKETS}) AS bundle",
        f"if({index_sql} < 0, place - 1, {index_sql} DIV {max(band_size, 1)}) AS band",
    )
    bucket_surpluses = defaultdict(lambda: [0.0] * n_folds)
    for row in (
        banded.groupBy("bundle", "band")
        .agg(F.sum("n").alias("n"), F.sum("high").alias("high"))
        .collect()
    ):
        bucket_surpluses[row.bundle][row.band] = row.high - row.n * totals.share

    fold_ids_sql = ", ".join(map(str, _balance_folds(bucket_surpluses, n_folds)))
    assignments = banded.select(
        group, F.expr(f"array({fold_ids_sql})[int(bundle * {n_folds} + band)] AS fold")
    )
    return lookup(rows, assignments, [group], match_nulls=True)


def _balance_folds(
    bucket_surpluses: Mapping[int, list[float]], n_folds: int
) -> list[int]:
    """Greedily assign a fold to each (bucket, band) pair.

    Buckets with the largest surplus range go first. Within a bucket, the band with the highest surplus
    is assigned to the fold with the lowest running surplus.
    """
    assignments = [0] * ((NUM_BUCKETS + 1) * n_folds)
    fold_surpluses = [0.0] * n_folds
    for bucket, surpluses in sorted(
        bucket_surpluses.items(),
        key=lambda item: (min(item[1]) - max(item[1]), item[0]),
    ):
        ranked_bands = sorted(range(n_folds), key=lambda band: -surpluses[band])
        for band, fold in zip(
            ranked_bands, sorted(range(n_folds), key=fold_surpluses.__getitem__)
        ):
            assignments[bucket * n_folds + band] = fold
            fold_surpluses[fold] += surpluses[band]
    return assignments


def fold_leakage(rows: DataFrame, group: str = "name") -> DataFrame:
    """Measure data leakage per fold by counting the rows and names whose group also occurs in another fold."""
    group_fold_counts = rows.groupBy(group, "fold").agg(
        F.count("*").alias("n"), F.sum("price_tier").alias("high")
    )
    is_leaked = F.expr(
        f"`{group}` IS NOT NULL AND count(*) OVER (PARTITION BY `{group}`) > 1"
    )
    return (
        group_fold_counts.withColumn("leaked", is_leaked)
        .groupBy("fold")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(high) AS n_positive"),
            F.expr("sum(if(leaked, n, 0)) AS n_leaked"),
            F.expr("sum(if(leaked, high, 0)) AS n_leaked_positive"),
            F.expr("count_if(leaked) AS n_leaked_names"),
        )
        .withColumn("leaked_share", F.expr("n_leaked / n_rows"))
    )


def class_weights(tier_counts: Mapping[int, int]) -> dict[int, float]:
    """Return a row weight per tier such that all tiers have the same total weight and the mean row weight is 1."""
    return {
        tier: sum(tier_counts.values()) / (len(tier_counts) * count)
        for tier, count in tier_counts.items()
    }


def count_rows_per_tier(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each tier present in the data."""
    return dict(rows.groupBy("price_tier").count().collect())


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both tiers the same total weight."""
    weights = class_weights(count_rows_per_tier(rows))
    is_top_tier = F.col("price_tier") == 1
    return rows.withColumn(
        "weight",
        F.when(is_top_tier, weights.get(1, 1.0)).otherwise(weights.get(0, 1.0)),
    )
