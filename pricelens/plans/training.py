"""Tune, evaluate and save two price-tier models from a priced catalog."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricelens.learning.classifier import Classifier, Setting, with_margins
from pricelens.learning.losses import LOSSES
from pricelens.learning.spec import FeatureSpec
from pricelens.learning.tuning import LOGISTIC_GRID, SVM_GRID, Search, grid_search
from pricelens.operators import metrics, splits, tiers
from pricelens.settings import TOP_FRACTION
from pricelens.sources.outputs import OutputFolder, DoubleBufferedState
from pricelens.workspace import (
    materialize_as_parquet,
    run_concurrently,
    materialize,
    spread,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    ``strict`` excludes printings priced by a fallback match. ``grouped_folds`` keeps a card's reprints
    in one fold; the default folds don't, and the resulting leakage inflates cross-validation scores.
    """

    spec: FeatureSpec = FeatureSpec()
    grid: Sequence[Setting] = LOGISTIC_GRID + SVM_GRID
    top_fraction: float = TOP_FRACTION
    test_fraction: float = splits.TEST_FRACTION
    seed: int = splits.SEED
    folds: int = splits.FOLDS
    grouped_folds: bool = False
    strict: bool = False


@dataclass(frozen=True)
class SavedModels:
    """A published model folder, including scores and a report if written by a training run."""

    folder: OutputFolder

    @classmethod
    def latest(cls, spark: SparkSession, output: str) -> "SavedModels":
        """Return the currently published models in an output folder."""
        return cls(DoubleBufferedState(spark, output).current())

    @classmethod
    def publish(
        cls, spark: SparkSession, output: str, classifiers: Iterable[Classifier]
    ) -> "SavedModels":
        """Save classifiers and their preprocessing, atomically replacing the previously published models."""
        with DoubleBufferedState(spark, output).publish() as folder:
            _save_models(folder, classifiers)
        return cls(folder)

    def models(self) -> list[str]:
        """List the saved model types."""
        return [model for model in LOSSES if self.folder.holds(model)]

    def classifier(self, model: str) -> Classifier:
        """Load the ``logistic`` or the ``svm`` model."""
        return Classifier.load(self.folder, model)

    def scores(self) -> DataFrame:
        """Read each model's score and prediction for every labelled row in the run."""
        return self.folder.read("scores")

    def report(self) -> dict:
        """Read the run's label threshold, features, selected hyperparameters and test metrics."""
        return self.folder.read_document("report.json")


def _save_models(folder: OutputFolder, classifiers: Iterable[Classifier]) -> None:
    run_concurrently(
        folder.spark, *(partial(classifier.save, folder) for classifier in classifiers)
    )


def score_by_model(
    df: DataFrame, classifiers: Sequence[Classifier], *passthrough_cols: str
) -> DataFrame:
    """Return one row per input row and classifier, with ``model``, ``c``, ``score`` and ``prediction`` columns."""

    def build_prediction_struct(index: int, classifier: Classifier):
        score = classifier.score(F.col("margins")[index])
        return F.struct(
            F.lit(classifier.setting.model).alias("model"),
            F.lit(float(classifier.setting.c)).alias("c"),
            score.alias("score"),
            classifier.predict(score).alias("prediction"),
        )

    predictions = F.array(
        *(
            build_prediction_struct(index, classifier)
            for index, classifier in enumerate(classifiers)
        )
    )
    return with_margins(df, classifiers).select(
        *passthrough_cols, F.inline(predictions)
    )


def _collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _evaluate(scores: DataFrame, folder: OutputFolder) -> dict:
    """Write the test set's confusion matrices and precision-recall curves, and return per-model summary metrics."""
    group_cols = ["model"]
    test_df = scores.filter("split = 'test'").withColumnsRenamed(
        {"price_tier": "label", "score": "probability"}
    )
    outcome_counts = metrics.count_outcomes(test_df, group_cols)
    threshold_counts = metrics.counts_by_threshold(test_df, group_cols)
    best_f1 = metrics.best_f1_point(threshold_counts, group_cols)
    jobs = {
        "classification_report": lambda: _collect_records(
            metrics.classification_report(outcome_counts, group_cols)
        ),
        "roc_auc": lambda: _collect_records(
            metrics.roc_auc(threshold_counts, group_cols)
        ),
        "best_f1": lambda: _collect_records(best_f1),
        "report_at_best_f1": lambda: _collect_records(
            metrics.classification_report(best_f1, [*group_cols, "threshold"])
        ),
    }
    results = run_concurrently(
        scores.sparkSession,
        *jobs.values(),
        lambda: folder.write(
            "confusion_matrix",
            metrics.confusion_matrix(outcome_counts, group_cols),
            "csv",
        ),
        lambda: folder.write(
            "precision_recall_curve",
            metrics.precision_recall_curve(threshold_counts, group_cols),
            "csv",
        ),
    )
    return dict(zip(jobs, results))


class LabelledDataset(NamedTuple):
    """Priced ``rows`` with ``price_tier`` and ``split`` columns, the feature ``spec``, and the tier cut-off ``cut``."""

    rows: DataFrame
    spec: FeatureSpec
    cut: Row


def _get_group_column(df: DataFrame, key: str) -> str:
    return "name" if "name" in df.columns else key


def label_and_split(
    priced_catalog: DataFrame, settings: TrainingSettings, key: str
) -> LabelledDataset:
    """Label priced rows and split them into train and test by name. Text is tokenized once and materialized as Parquet.

    ``key`` is a unique column that defines row order; if it is missing, IDs are generated
    in read order. Without a ``name`` column, each row is its own group.
    """
    df = priced_catalog
    spec = settings.spec.available_in(priced_catalog)
    group_col = _get_group_column(priced_catalog, key)
    if key not in df.columns:
        df = df.withColumn(key, F.monotonically_increasing_id())
    df = tiers.filter_priced(tiers.filter_strict_matches(df) if settings.strict else df)
    df = materialize_as_parquet(
        spec.with_words(
            spread(
                df.select(
                    *dict.fromkeys([key, group_col, "price_market", *spec.columns])
                )
            )
        )
    )
    cutoff, df = run_concurrently(
        df.sparkSession,
        partial(tiers.tier_cut, df, settings.top_fraction),
        partial(
            splits.group_split, df, group_col, settings.test_fraction, settings.seed
        ),
    )
    return LabelledDataset(
        df.withColumn("price_tier", tiers.tier_at_threshold(cutoff.threshold)).drop(
            "price_market"
        ),
        spec,
        cutoff,
    )


def tune(train_df: DataFrame, settings: TrainingSettings, key: str) -> Search:
    """Split the training set into folds and run a cross-validated grid search."""
    if settings.grouped_folds:
        folds_df = materialize(
            splits.grouped_folds(
                train_df, _get_group_column(train_df, key), settings.folds
            )
        )
    else:
        folds_df = splits.stratified_folds(train_df, key, settings.folds)
    return grid_search(folds_df, settings.grid, settings.spec, key, settings.folds)


def train_price_tier(
    priced_catalog: DataFrame,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    key: str = "row_id",
    version: int | None = None,
) -> SavedModels:
    """Run ``label_and_split``, tune each model in the grid on the training set, and publish models and metrics."""
    spark, (labelled_df, spec, cutoff) = priced_catalog.sparkSession, label_and_split(
        priced_catalog, settings, key
    )
    search = tune(
        labelled_df.filter("split = 'train'"), replace(settings, spec=spec), key
    )
    classifiers = list(search.best.values())

    def score_and_evaluate() -> dict:
        folder.write(
            "scores",
            score_by_model(labelled_df, classifiers, key, "price_tier", "split"),
        )
        return _evaluate(folder.read("scores"), folder)

    with DoubleBufferedState(spark, output).publish(version) as folder:
        test_metrics, *_ = run_concurrently(
            spark,
            score_and_evaluate,
            partial(_save_models, folder, classifiers),
            partial(folder.write, "fold_scores", search.table(spark), "csv"),
        )
        selected_models = [
            {**asdict(model.setting), **asdict(model.report)} for model in classifiers
        ]
        report = {
            "label": cutoff.asDict(),
            "features": asdict(spec),
            "chosen": selected_models,
            "test": test_metrics,
        }
        folder.write_document("report.json", report)
    log.info(
        "Trained into %s: %s, test ROC areas %s",
        folder.path,
        selected_models,
        test_metrics["roc_auc"],
    )
    return SavedModels(folder)
