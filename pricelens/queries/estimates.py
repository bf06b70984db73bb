"""Approximate queries that accept a bounded error in exchange for speed."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.learning.spec import NUMBER_COLUMNS
from pricelens.operators import sketches
from pricelens.operators.tiers import filter_priced
from pricelens.queries import inputs
from pricelens.sources.tables import read_table


def approx_tier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top tier's price threshold."""
    return sketches.approx_tier_cut(inputs.training_rows(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards listed per slug."""
    return sketches.approx_distinct_cards(read_table(spark, data_dir, "price_listings"))


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median used to impute each numeric feature."""
    return sketches.approx_medians(
        filter_priced(inputs.training_rows(spark, data_dir)), NUMBER_COLUMNS
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unigrams and bigrams without counting every term."""
    return sketches.frequent_terms(
        filter_priced(inputs.training_rows(spark, data_dir)), "description"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model run's ROC AUC without sorting its scores."""
    return sketches.approx_roc_auc(
        read_table(spark, data_dir, "holdout_scores"), ["model_run"]
    )
