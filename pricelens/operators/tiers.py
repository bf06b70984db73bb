"""Exact thresholds for the top price tier, and the labels derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelens.functions.numbers import is_present, ceil_fraction
from pricelens.operators.ordering import running_totals
from pricelens.settings import TOP_FRACTION


def filter_priced(rows: DataFrame) -> DataFrame:
    """Return the rows that have a market price. Infinite values are kept; NaN is treated as missing."""
    return rows.filter(is_present(F.col("price_market")))


def filter_strict_matches(rows: DataFrame) -> DataFrame:
    """Return the rows matched on both name and set, excluding those with a fallback price."""
    return rows.filter("match_level = 'name+set'")


def compute_tier_thresholds(
    rows: DataFrame,
    fractions: Sequence[float] = (TOP_FRACTION,),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_priced``, ``k``, the k-th highest price and the tier size for each ``top_fraction`` and group.

    The ``threshold`` is always an observed price, and ties at that price can push ``n_positive`` above ``k``.
    Only the counts per distinct price are shuffled.
    """
    price_counts = (
        filter_priced(rows)
        .groupBy(*group_cols, "price_market")
        .agg(F.count("*").alias("n"))
    )
    cumulative = running_totals(
        price_counts, [F.desc("price_market")], {"reach": "n"}, group_cols
    )
    n_priced = F.expr("coalesce(max(total_reach), 0)")

    def build_tier_stats(fraction: float) -> Column:
        reaches_k = F.col("reach") >= ceil_fraction(F.col("total_reach"), fraction)
        return F.struct(
            F.lit(float(fraction)).alias("top_fraction"),
            n_priced.alias("n_priced"),
            ceil_fraction(n_priced, fraction).alias("k"),
            F.max(F.when(reaches_k, F.col("price_market"))).alias("threshold"),
            F.coalesce(F.min(F.when(reaches_k, F.col("reach"))), F.lit(0)).alias(
                "n_positive"
            ),
        )

    return (
        cumulative.groupBy(*group_cols)
        .agg(F.array(*map(build_tier_stats, fractions)).alias("cuts"))
        .select(*group_cols, F.inline("cuts"))
    )


def tier_cut(rows: DataFrame, fraction: float = TOP_FRACTION) -> Row:
    """Return the single ``compute_tier_thresholds`` row for the whole DataFrame."""
    return compute_tier_thresholds(rows, [fraction]).first()


def tier_at_threshold(threshold: float | None) -> Column:
    """Build the tier label: 1 at or above the threshold, 0 below it, and null if the price is null."""
    return (F.col("price_market") >= F.lit(threshold).cast("double")).cast("int")


def labelled(rows: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Return the priced rows with a ``price_tier`` label."""
    return filter_priced(rows).withColumn(
        "price_tier", tier_at_threshold(tier_cut(rows, fraction).threshold)
    )


def policy_thresholds(
    rows: DataFrame, policies: dict[str, str], fraction: float = TOP_FRACTION
) -> dict:
    """Compute the threshold for the rows matching each named SQL condition, in a single pass."""
    policy_ids_sql = ", ".join(
        f"if({condition}, {index}, NULL)"
        for index, condition in enumerate(policies.values())
    )
    policy_prices = rows.selectExpr(
        "price_market", f"explode(array({policy_ids_sql})) AS policy"
    ).filter("policy IS NOT NULL")
    thresholds = {
        row.policy: row.threshold
        for row in compute_tier_thresholds(
            policy_prices, [fraction], ["policy"]
        ).collect()
    }
    return {name: thresholds.get(index) for index, name in enumerate(policies)}


def compare_strict_labels(rows: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Return strict matches labelled by their own threshold (``strict_tier``) and the global one (``price_tier``)."""
    thresholds = policy_thresholds(
        rows,
        {"strict_tier": "match_level = 'name+set'", "price_tier": "true"},
        fraction,
    )
    return filter_strict_matches(filter_priced(rows)).withColumns(
        {name: tier_at_threshold(value) for name, value in thresholds.items()}
    )
