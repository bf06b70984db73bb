"""Approximate aggregations with bounded error, for when an exact result isn't worth the shuffle.

Each task builds a sketch, and a large table produces too many to merge in a single task. Sketches are
therefore merged in two stages: first within a fixed number of shards, then across shards.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numbers import finite_or_null, ceil_fraction
from pricelens.functions.text import name_key, terms
from pricelens.operators.metrics import filter_scored_rows
from pricelens.operators.tiers import filter_priced, tier_at_threshold
from pricelens.settings import TOP_FRACTION
from pricelens.sources.tables import create_small_table
from pricelens.workspace import materialize, spread

SHARDS = 256
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** DISTINCT_SKETCH_BITS, with a standard error of about 1% above that.
DISTINCT_SKETCH_BITS = 13


def _shard_id() -> Column:
    return F.pmod(F.spark_partition_id(), SHARDS).alias("shard")


def _quantile_sketch(
    df: DataFrame, value_col: str, by: Sequence[str], num_quantiles: int
) -> DataFrame:
    """Summarize each group's values as ``num_quantiles`` evenly spaced quantiles per shard.

    Each quantile represents ``weight / num_quantiles`` rows. The relative rank error is at most
    ``1 / (2 * num_quantiles) + 1 / QUANTILE_ACCURACY``, and the output size per group is bounded.
    """
    percentiles = F.split(
        F.lit(" ".join(str((i + 0.5) / num_quantiles) for i in range(num_quantiles))),
        " ",
    ).cast("array<double>")
    quantiles = F.percentile_approx(value_col, percentiles, QUANTILE_ACCURACY)
    shard_groups = df.select(*by, value_col, _shard_id()).groupBy(*by, "shard")
    summaries = shard_groups.agg(
        F.count("*").alias("weight"), quantiles.alias("quantiles")
    )
    return summaries.select(
        *by, "weight", F.explode_outer("quantiles").alias(value_col)
    )


def _approx_thresholds(
    df: DataFrame, top_fraction: float, num_quantiles: int
) -> DataFrame:
    """Return non-null and null counts and the approximate top-fraction threshold (``edge``) per column (``feature``)."""
    by = ["feature", "present"]
    unpivoted_df = df.unpivot([], df.columns, "feature", "value").withColumn(
        "present", F.isnotnull("value")
    )
    feature_window = Window.partitionBy(*by)
    weight_sum = F.sum("weight")
    reaches_fraction = (
        weight_sum.over(feature_window.orderBy(F.desc("value")))
        >= weight_sum.over(feature_window) * top_fraction
    )
    return (
        _quantile_sketch(unpivoted_df, "value", by, num_quantiles)
        .withColumn("edge", F.when(reaches_fraction, F.col("value")))
        .groupBy("feature")
        .agg(
            F.expr(f"sum(if(present, weight, 0)) DIV {num_quantiles} AS n_present"),
            F.expr("sum(if(present, 0, weight)) AS n_missing"),
            F.max("edge").alias("edge"),
        )
    )


def approx_tier_cut(
    df: DataFrame, fraction: float = TOP_FRACTION, num_quantiles: int = 2000
) -> DataFrame:
    """Estimate the top tier's price threshold with bounded rank error, and compute the exact tier size at that threshold."""
    prices = filter_priced(df).select("price_market")
    summary = _approx_thresholds(prices, fraction, num_quantiles).first()
    threshold = summary.edge if summary else None
    return prices.agg(
        F.count("*").alias("n_priced"),
        ceil_fraction(F.count("*"), fraction).alias("k"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(tier_at_threshold(threshold) == 1).alias("n_positive"),
    )


def approx_distinct_cards(listings: DataFrame) -> DataFrame:
    """Return the listing count and approximate distinct card count per slug."""
    # The sketch ignores empty strings, which are valid keys; the prefix ensures they are counted.
    sketch = F.theta_sketch_agg(
        F.concat(F.lit(":"), name_key("name")), DISTINCT_SKETCH_BITS
    )
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        listings.filter("set_slug IS NOT NULL")
        .select("set_slug", "name", _shard_id())
        .groupBy("set_slug", "shard")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("set_slug")
        .agg(F.sum("n").alias("n_listings"), estimate.alias("n_cards"))
    )


def approx_medians(
    df: DataFrame, columns: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Return the present and missing value counts and the approximate median of each numeric column."""
    finite_df = df.select(
        *(finite_or_null(F.col(name)).alias(name) for name in columns)
    )
    summaries = _approx_thresholds(finite_df, 0.5, num_quantiles).withColumnRenamed(
        "edge", "median"
    )
    features = create_small_table(df.sparkSession, "feature string", zip(columns))
    return features.join(summaries, "feature", "left").fillna(
        0, ["n_present", "n_missing"]
    )


def frequent_terms(df: DataFrame, text_col: str, resolution: int = 10_000) -> DataFrame:
    """Return the most frequent terms, each undercounted by less than ``N / resolution`` for N total occurrences.

    Each batch emits only its heavy hitters, with a frequency of at least ``1 / resolution``, so the long tail is
    never shuffled. Every term with twice that frequency overall is reported, and none below ``1 / resolution``.
    """

    def find_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = batch["terms"].flatten()
            counts = pc.value_counts(occurrences)
            heavy_hitters = counts.filter(
                counts.field("counts").to_numpy() * resolution >= len(occurrences)
            )
            yield pa.record_batch(heavy_hitters.flatten(), ["term", "n"])
            # Emit the batch's total occurrence count as a sentinel row with a null term.
            yield pa.record_batch(
                [pa.nulls(1, occurrences.type), pa.array([len(occurrences)])],
                ["term", "n"],
            )

    batch_counts = (
        spread(df)
        .select(terms(text_col).alias("terms"))
        .mapInArrow(find_heavy_hitters, "term string, n bigint")
    )
    totals = materialize(
        batch_counts.groupBy("term").agg(F.sum("n").alias("total_count"))
    )
    total_occurrences = totals.filter("term IS NULL").agg(F.sum("total_count")).scalar()
    return totals.filter(
        F.isnotnull("term") & (F.col("total_count") >= total_occurrences / resolution)
    )


def approx_roc_auc(
    df: DataFrame, by: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Estimate ROC AUC from each label's score quantiles, to within ``1 / num_quantiles + 2 / QUANTILE_ACCURACY``."""
    group_window = Window.partitionBy(*by)
    negative_weight = F.expr("sum(if(label = 0, weight, 0))")
    at_or_below, at_or_above = (
        negative_weight.over(group_window.orderBy(sort_fn("probability")))
        for sort_fn in (F.asc, F.desc)
    )
    # Both window frames include ties, so tied scores get half weight.
    negative_fraction_below = (
        1 + F.try_divide(at_or_below - at_or_above, negative_weight.over(group_window))
    ) / 2
    return (
        _quantile_sketch(
            filter_scored_rows(df), "probability", [*by, "label"], num_quantiles
        )
        .withColumn("beaten", negative_fraction_below)
        .groupBy(*by)
        .agg(
            F.expr(f"sum(label * weight) DIV {num_quantiles} AS n_positive"),
            F.expr(f"sum((1 - label) * weight) DIV {num_quantiles} AS n_negative"),
            F.expr(
                "try_divide(sum(label * weight * beaten), sum(label * weight)) AS auc"
            ),
        )
    )
