"""Queries that label the training export and assign train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import splits, tiers
from pricelens.queries import inputs

TOP_PERCENTS = (1, 5, 10, 20, 50)


def top_fraction_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top tier's price threshold and row count for several top fractions."""
    thresholds = tiers.compute_tier_thresholds(
        inputs.training_rows(spark, data_dir),
        [percent / 100 for percent in TOP_PERCENTS],
    )
    return thresholds.selectExpr(
        "int(rint(top_fraction * 100)) AS top_percent",
        "n_priced",
        "k",
        "threshold",
        "n_positive",
    )


def label_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each priced printing by whether its price is in the top 20%."""
    priced_df = tiers.filter_priced(inputs.training_rows(spark, data_dir)).select(
        "row_id", "price_market"
    )
    threshold = tiers.tier_cut(priced_df).threshold
    return priced_df.withColumns(
        {
            "threshold": F.lit(threshold).cast("double"),
            "price_tier": tiers.tier_at_threshold(threshold),
        }
    )


def label_strict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label printings matched on name and set, using both the strict-match and the overall threshold."""
    labels_df = tiers.compare_strict_labels(inputs.training_rows(spark, data_dir))
    return labels_df.select("row_id", "price_market", "strict_tier", "price_tier")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of card names, so that reprints never leak between the training and test sets."""
    return splits.group_split(
        tiers.filter_priced(inputs.training_rows(spark, data_dir)).select(
            "row_id", "name"
        )
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into three unshuffled folds, stratified by tier."""
    return splits.stratified_folds(
        inputs.labelled_rows(spark, data_dir).select("row_id", "price_tier")
    )


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into three folds, keeping each card's reprints in the same fold."""
    return splits.grouped_folds(
        inputs.labelled_rows(spark, data_dir).select("row_id", "name", "price_tier")
    )


def fold_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each unshuffled fold that have a reprint in another fold."""
    return splits.fold_leakage(
        splits.stratified_folds(inputs.labelled_rows(spark, data_dir))
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the labelled rows so that both tiers have equal total weight."""
    return splits.with_balanced_weights(
        inputs.labelled_rows(spark, data_dir).select("row_id", "price_tier")
    )
