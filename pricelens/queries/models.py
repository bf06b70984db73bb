"""Queries that fit, tune and apply the price-tier classifiers."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.learning.classifier import (
    COEFFICIENT_SCHEMA,
    Classifier,
    Setting,
    with_margins,
    with_partial_margins,
)
from pricelens.learning.fitting import fit_classifiers
from pricelens.learning.spec import CATEGORY_COLUMNS, FeatureSpec
from pricelens.learning.tuning import (
    LOGISTIC_GRID,
    SVM_GRID,
    grid_search,
    tune_threshold,
)
from pricelens.operators import splits, tiers
from pricelens.plans import end_to_end, exports, promotion, training
from pricelens.plans.training import SavedModels
from pricelens.queries import inputs
from pricelens.sources.tables import read_table, create_small_table
from pricelens.workspace import (
    materialize_as_parquet,
    run_concurrently,
    new_temp_path,
    spread,
)

LOGISTIC = Setting("logistic", max_iter=2000)
SVM = Setting("svm", max_iter=5000)
# Maximum optimality gap for reported coefficients: fit until the objective is provably this close to its minimum.
COEFFICIENT_GAP = 0.01
# Name cardinality grows with the catalog and each task sees only a few names, so their weights stay distributed.
WITH_NAMES = FeatureSpec(categories=(*CATEGORY_COLUMNS, "name"), common_categories=512)
PREMIUM_SCHEMA = "name string, n_printings bigint, premium double"
EXPORT_SCORE_SCHEMA = "model string, row_id bigint, price_tier int, score double, original_score double, prediction int"


def _fit_to_convergence(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    *settings: Setting,
    spec: FeatureSpec = FeatureSpec(),
) -> tuple[DataFrame, list[Classifier]]:
    """Fit and save models on the priced rows, and return all training rows (labelled if priced) with the models.

    No models are fitted if the data contains only one tier.
    """
    training_df = inputs.training_rows(spark, data_dir)
    tier_stats = tiers.tier_cut(training_df)
    training_df = training_df.withColumn(
        "price_tier",
        F.when(~F.isnan("price_market"), tiers.tier_at_threshold(tier_stats.threshold)),
    )
    if tier_stats.n_positive == tier_stats.n_priced:
        return training_df, []
    classifiers = fit_classifiers(
        tiers.filter_priced(training_df),
        [replace(setting, max_gap=COEFFICIENT_GAP) for setting in settings],
        spec,
    )
    SavedModels.publish(spark, folder, classifiers)
    return training_df, classifiers


def _fit_coefficients(
    spark: SparkSession, data_dir: str, setting: Setting, output: str | None
) -> DataFrame:
    _, classifiers = _fit_to_convergence(
        spark, data_dir, output or new_temp_path(spark, "models"), setting
    )
    return (
        classifiers[0].coefficients(spark)
        if classifiers
        else create_small_table(spark, COEFFICIENT_SCHEMA)
    )


def fit_logistic_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the logistic model on all priced rows, save it with its convergence status, and return its coefficients.

    The result is empty if the data contains only one tier.
    """
    return _fit_coefficients(spark, data_dir, LOGISTIC, output)


def fit_svm_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the squared-hinge SVM and return its coefficients, as in ``fit_logistic_weights``."""
    return _fit_coefficients(spark, data_dir, SVM, output)


def card_premiums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: FeatureSpec = WITH_NAMES,
) -> DataFrame:
    """Return each card name's contribution to the top-tier log odds, controlling for text, rarity and set.

    As with any categorical feature, missing names are imputed with the most frequent value and affect its premium.
    """
    _, classifiers = _fit_to_convergence(
        spark, data_dir, output or new_temp_path(spark, "models"), LOGISTIC, spec=spec
    )
    empty_df = create_small_table(spark, PREMIUM_SCHEMA)
    if not classifiers:
        return empty_df
    name_features = classifiers[0].weighted_features(spark).filter("source = 'name'")
    return name_features.select("token", "n_rows", "coefficient").toDF(
        *empty_df.columns
    )


def _tune(
    spark: SparkSession, data_dir: str, grid: tuple[Setting, ...], output: str | None
) -> DataFrame:
    folds_df = splits.stratified_folds(inputs.labelled_rows(spark, data_dir))
    search = grid_search(
        materialize_as_parquet(FeatureSpec().with_words(spread(folds_df))), grid
    )
    SavedModels.publish(
        spark, output or new_temp_path(spark, "models"), search.best.values()
    )
    return search.table(spark).drop("model")


def tune_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the logistic model's regularisation, then refit and save the best model."""
    return _tune(spark, data_dir, LOGISTIC_GRID, output).drop("max_iter", "tol")


def tune_svm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the SVM's regularisation, iteration limit and tolerance, then refit and save the best model."""
    return _tune(spark, data_dir, SVM_GRID, output)


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the logistic decision threshold on out-of-fold scores, save it with the model, and apply it to all rows."""
    split_df = splits.group_split(inputs.labelled_rows(spark, data_dir))
    folds_df = splits.grouped_folds(split_df.filter("split = 'train'"))
    classifier, out_of_fold_scores = tune_threshold(
        materialize_as_parquet(FeatureSpec().with_words(spread(folds_df))), LOGISTIC
    )
    SavedModels.publish(spark, output or new_temp_path(spark, "models"), [classifier])
    test_scores = classifier.transform(split_df.filter("split = 'test'")).select(
        "row_id", "price_tier", "split", "score"
    )
    scores = test_scores.unionByName(
        out_of_fold_scores.withColumn("split", F.lit("train"))
    ).withColumnRenamed("score", "probability")
    threshold = F.lit(classifier.threshold).cast("double")
    return scores.withColumns(
        {"threshold": threshold, "prediction": classifier.predict(F.col("probability"))}
    )


def train_price_tier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune, evaluate and save both classifiers, and return their scores for every priced row."""
    run = training.train_price_tier(
        inputs.training_rows(spark, data_dir), output or new_temp_path(spark, "models")
    )
    return run.scores().select(
        "model", "row_id", "price_tier", "split", "c", "score", "prediction"
    )


def scan_reconcile_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the requested sets, price the catalog, train and save the models, and score the priced links."""
    requests = read_table(spark, data_dir, "scan_requests")
    feed, rules, catalog = (
        load(spark, data_dir) for load in (inputs.feed, inputs.rules, inputs.catalog)
    )
    folder = output or new_temp_path(spark, "run")
    return end_to_end.scan_reconcile_train(
        requests, feed, rules, catalog, folder, inputs.SETTINGS
    )


def save_models(
    spark: SparkSession, data_dir: str, *settings: Setting, output: str | None = None
) -> str:
    """Fit models on all priced training rows, save them, and return the output folder."""
    folder = output or new_temp_path(spark, "models")
    SavedModels.publish(
        spark, folder, fit_classifiers(inputs.labelled_rows(spark, data_dir), settings)
    )
    return folder


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit both models on the training export, save and reload them, and score the priced catalog."""

    def save_and_reload_models() -> list[Classifier]:
        saved_models = SavedModels.latest(
            spark, save_models(spark, data_dir, LOGISTIC, SVM, output=output)
        )
        return [saved_models.classifier("logistic"), saved_models.classifier("svm")]

    (logistic, svm), catalog = run_concurrently(
        spark, save_and_reload_models, lambda: inputs.priced_catalog(spark, data_dir)
    )
    links = tiers.filter_priced(
        catalog.full(lambda cards: with_partial_margins(cards, [logistic, svm]))
    )
    probability = logistic.score(F.col("margins")[0])
    margin = svm.score(F.col("margins")[1])
    return with_margins(links, [logistic, svm]).select(
        "link_id",
        "price_tier",
        probability.alias("probability"),
        logistic.predict(probability).alias("logistic_prediction"),
        margin.alias("margin"),
        svm.predict(margin).alias("svm_prediction"),
    )


def score_unpriced_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the priced printings and predict the top-tier probability of every printing, priced or not."""
    links = materialize_as_parquet(inputs.priced_catalog(spark, data_dir).full())
    (classifier,) = fit_classifiers(
        tiers.filter_priced(links), [LOGISTIC], key="link_id"
    )
    return classifier.transform(links, "probability").select(
        "link_id", "price_tier", "probability", "prediction"
    )


def export_standard_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both models as MLlib pipelines, and score every raw training row with the exported and original models."""
    folder = output or new_temp_path(spark, "models")
    empty_df = create_small_table(spark, EXPORT_SCORE_SCHEMA)
    training_df, classifiers = _fit_to_convergence(
        spark, data_dir, f"{folder}/models", LOGISTIC, SVM
    )
    if not classifiers:
        return empty_df
    export_paths = exports.export_standard_models(
        SavedModels.latest(spark, f"{folder}/models"), f"{folder}/export"
    )

    def build_comparison_struct(index: int, classifier: Classifier) -> Column:
        model_name = classifier.setting.model
        original_score = classifier.score(F.col("margins")[index])
        exported_columns = (
            F.col(model_name)[name].alias(name) for name in ("score", "prediction")
        )
        return F.struct(
            F.lit(model_name).alias("model"),
            original_score.alias("original_score"),
            *exported_columns,
        )

    scored_df = exports.score_with_exports(
        with_margins(training_df, classifiers), export_paths
    )
    comparisons = F.array(
        *(
            build_comparison_struct(index, classifier)
            for index, classifier in enumerate(classifiers)
        )
    )
    return scored_df.select("row_id", "price_tier", F.inline(comparisons)).select(
        *empty_df.columns
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a champion on the training export and a challenger on the priced catalog, then score with the better one."""
    folder = output or new_temp_path(spark, "retraining")
    model_dir, links = run_concurrently(
        spark,
        partial(save_models, spark, data_dir, LOGISTIC, output=f"{folder}/models"),
        lambda: materialize_as_parquet(
            tiers.filter_priced(inputs.priced_catalog(spark, data_dir).full())
        ),
    )
    result = promotion.retrain_and_promote(
        links, model_dir, f"{folder}/retraining", key="link_id"
    )
    active_model_scores = (
        SavedModels.latest(spark, model_dir)
        .classifier("logistic")
        .transform(links, "probability")
    )
    promotion_columns = (
        F.lit(getattr(result, name)).alias(name)
        for name in ("old_f1", "new_f1", "promoted")
    )
    probability_columns = "old_probability", "new_probability"
    comparison_df = result.scores.select(
        "link_id",
        "name",
        "price_tier",
        "split",
        *probability_columns,
        *promotion_columns,
    )
    return comparison_df.join(
        active_model_scores.select("link_id", "probability"), "link_id"
    )
