"""Queries that fit feature preprocessing on the priced training rows and apply it to all rows."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import term_counts
from pricelens.learning import statistics
from pricelens.learning.features import FittedFeatures
from pricelens.learning.spec import FeatureSpec
from pricelens.operators.ordering import add_row_numbers
from pricelens.operators.tiers import filter_priced
from pricelens.plans import exports
from pricelens.queries import inputs
from pricelens.sources.outputs import OutputFolder
from pricelens.sources.tables import read_table
from pricelens.workspace import materialize, new_temp_path, spread

TEXT_ONLY = FeatureSpec(categories=(), numbers=())
CATEGORIES_ONLY = FeatureSpec(text=None, numbers=())
NUMBERS_ONLY = FeatureSpec(text=None, categories=())


def select_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the model input: the label, group name and cleaned features, excluding the price.

    The feature columns available in the input are recorded in ``spec.json``.
    """
    df = inputs.labelled_rows(spark, data_dir)
    spec = FeatureSpec().available_in(df)
    OutputFolder(spark, output or new_temp_path(spark, "features")).write_document(
        "spec.json", asdict(spec)
    )
    return spec.select(df, "row_id", "name", "price_tier")


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each card's rules text."""
    counts = spread(read_table(spark, data_dir, "cards")).select(
        "id", F.inline(term_counts("description"))
    )
    return counts.selectExpr(
        "id AS card_id", "term", "bigint(term_count) AS term_count"
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and return each term's counts and inverse document frequency."""
    vocabulary = statistics.fit_vocabulary(
        filter_priced(inputs.training_rows(spark, data_dir)), TEXT_ONLY
    )
    indexed = add_row_numbers(materialize(vocabulary), ["term"], "place")
    return indexed.selectExpr(
        "term", "int(place - 1) AS term_index", "doc_freq", "total_count", "idf"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each printing's rules text."""
    df = inputs.training_rows(spark, data_dir)
    weights = FittedFeatures.fit(filter_priced(df), TEXT_ONLY).text_values(df)
    return weights.selectExpr(
        "row_id", "token AS term", "feature_index AS term_index", "value AS weight"
    )


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with each column's most frequent training value."""
    df = inputs.training_rows(spark, data_dir)
    return FittedFeatures.fit(filter_priced(df), CATEGORIES_ONLY).filled_categories(df)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features, ignoring values not seen in training."""
    df = inputs.training_rows(spark, data_dir)
    indicators = FittedFeatures.fit(filter_priced(df), CATEGORIES_ONLY).category_values(
        df
    )
    return indicators.selectExpr(
        "row_id", "source AS feature", "token AS category", "feature_index AS slot"
    )


def impute_scale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the training median and divide each column by its standard deviation."""
    df = inputs.training_rows(spark, data_dir)
    numeric_features = FittedFeatures.fit(
        filter_priced(df), NUMBERS_ONLY
    ).number_values(df)
    return numeric_features.selectExpr(
        "row_id", "source AS feature", "filled", "value AS scaled"
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the full preprocessing pipeline, then reload it to build the sparse feature matrix."""
    df = inputs.training_rows(spark, data_dir)
    with OutputFolder(
        spark, output or new_temp_path(spark, "features")
    ).run() as folder:
        FittedFeatures.fit(filter_priced(df)).save(folder)
    return FittedFeatures.load(folder).matrix(df)


def export_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled rows as sparse MLlib vectors, fitting on the training set only, and read them back."""
    folder = exports.export_feature_matrix(
        inputs.training_rows(spark, data_dir), output or new_temp_path(spark, "matrix")
    )
    field_aliases = {
        "size": "n_features",
        "indices": "feature_indices",
        "values": "feature_values",
    }
    vector_cols = (
        F.unwrap_udt("features")[field].alias(name)
        for field, name in field_aliases.items()
    )
    return folder.read("matrix").select("row_id", "price_tier", "split", *vector_cols)
