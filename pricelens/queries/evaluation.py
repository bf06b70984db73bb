"""Queries that evaluate every logged model run."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import metrics
from pricelens.sources.tables import read_table

RUN_KEY = ["model_run"]


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEY
    )


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.counts_by_threshold(
        read_table(spark, data_dir, "holdout_scores"), RUN_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted tier."""
    return metrics.confusion_matrix(_load_outcome_counts(spark, data_dir), RUN_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per tier, with accuracy and averages."""
    return metrics.classification_report(_load_outcome_counts(spark, data_dir), RUN_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return metrics.roc_auc(_load_threshold_counts(spark, data_dir), RUN_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct probability threshold."""
    return metrics.precision_recall_curve(
        _load_threshold_counts(spark, data_dir), RUN_KEY
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for the top tier."""
    return metrics.best_f1_point(
        _load_threshold_counts(spark, data_dir), RUN_KEY
    ).select(*RUN_KEY, "threshold", "precision", "recall", "f1")


def report_at_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's classification report at its best F1 threshold."""
    report = metrics.classification_report(
        metrics.best_f1_point(_load_threshold_counts(spark, data_dir), RUN_KEY),
        [*RUN_KEY, "threshold"],
    )
    return report.select(
        *RUN_KEY, "entry", "threshold", "precision", "recall", "f1", "support"
    )
