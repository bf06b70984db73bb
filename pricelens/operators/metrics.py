"""Exact evaluation metrics for binary classifiers, for any number of model runs at once.

Inputs have a ``label`` of 0 (low) or 1 (high), and a ``prediction`` or a ``probability``. Metrics are
computed separately for each ``by`` group; rows with other labels or without a score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import is_present
from pricelens.operators.ordering import running_totals

# Avoids division by zero, so that F1 is 0 when precision and recall are both 0.
F1_SMOOTHING = 1e-12


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def predict_at_threshold(score: Column, threshold: float | None) -> Column:
    """Return 1 where the score is at or above a tuned threshold, and 0 where it is below."""
    return (score >= F.lit(threshold).cast("double")).cast("int")


def count_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false negatives and positives as ``tn``, ``fp``, ``fn`` and ``tp``."""
    outcomes = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = (
        F.expr(f"count_if(label = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in outcomes.items()
    )
    return (
        predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")
        .groupBy(*by)
        .agg(*counts)
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot outcome counts into four rows, one per ``actual`` and ``predicted`` tier combination."""
    cells = "'low', 'low', tn, 'low', 'high', fp, 'high', 'low', fn, 'high', 'high', tp"
    return counts.selectExpr(*by, f"stack(4, {cells}) AS (actual, predicted, n_rows)")


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per tier, plus accuracy and macro and weighted averages. 0/0 is 0."""
    metrics = ("precision", "recall", "f1")
    tier_exprs = []
    for tier, (true_pos, false_pos, false_neg) in {
        "low": ("tn", "fn", "fp"),
        "high": ("tp", "fp", "fn"),
    }.items():
        tier_exprs += [
            f"{_safe_divide(true_pos, f'{true_pos} + {false_pos}')} AS {tier}_precision",
            f"{_safe_divide(true_pos, f'{true_pos} + {false_neg}')} AS {tier}_recall",
            f"{_safe_divide(f'2 * {true_pos}', f'2 * {true_pos} + fp + fn')} AS {tier}_f1",
            f"{true_pos} + {false_neg} AS {tier}_rows",
        ]
    entries = [
        ["'low'", *(f"low_{m}" for m in metrics), "low_rows"],
        ["'high'", *(f"high_{m}" for m in metrics), "high_rows"],
        [
            "'accuracy'",
            "double(NULL)",
            "double(NULL)",
            _safe_divide("correct", "n"),
            "n",
        ],
        ["'macro avg'", *(f"(low_{m} + high_{m}) / 2" for m in metrics), "n"],
        [
            "'weighted avg'",
            *(
                _safe_divide(f"low_{m} * low_rows + high_{m} * high_rows", "n")
                for m in metrics
            ),
            "n",
        ],
    ]
    stack_args = ", ".join(value for entry in entries for value in entry)
    return counts.selectExpr(
        *by, *tier_exprs, "tn + tp AS correct", "tn + fp + fn + tp AS n"
    ).selectExpr(
        *by,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def filter_scored_rows(predictions: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a non-missing probability."""
    return predictions.filter(
        F.col("label").isin(0, 1) & is_present(F.col("probability"))
    )


def counts_by_threshold(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the positives (``tp``) and negatives (``fp``) at or above each distinct score (``threshold``).

    The precision-recall curve, ROC AUC and best F1 point are all derived from these counts.
    """
    score_counts = (
        filter_scored_rows(predictions)
        .groupBy(*by, F.col("probability").alias("threshold"))
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    totals = running_totals(
        score_counts,
        [F.desc("threshold")],
        {"tp": "positives", "fp": "negatives", "step": "1"},
        by,
    )
    return totals.selectExpr(
        "*",
        "tp / (tp + fp) AS precision",
        f"{_safe_divide('tp', 'total_tp')} AS recall",
    )


def roc_auc(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    # Pair counts overflow 64 bits at a few billion rows, so they are summed as decimals.
    twice_concordant_sql = "sum(CAST(negatives AS decimal(18, 0)) * CAST(2 * tp - positives AS decimal(18, 0)))"
    return threshold_counts.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr(
            f"try_divide(double({twice_concordant_sql}), 2D * sum(positives) * sum(negatives)) AS auc"
        ),
    )


def precision_recall_curve(
    threshold_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return precision and recall per threshold, indexed from the lowest, plus an endpoint with a null threshold."""
    point = (
        "struct(total_step - step AS point_index, threshold, tp, fp, precision, recall)"
    )
    end = """struct(total_step AS point_index, double(NULL) AS threshold, 0L AS tp, 0L AS fp,
                    1D AS precision, 0D AS recall)"""
    return threshold_counts.selectExpr(
        *by, f"inline(if(step = 1, array({point}, {end}), array({point})))"
    )


def best_f1_point(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the lowest threshold that maximizes F1, with its precision, recall and outcome counts."""
    points = threshold_counts.selectExpr(
        "*", f"2 * (precision * recall) / (precision + recall + {F1_SMOOTHING}D) AS f1"
    )
    point = "struct(threshold, precision, recall, f1, total_fp - fp AS tn, fp, total_tp - tp AS fn, tp)"
    return (
        points.groupBy(*by)
        .agg(F.expr(f"max_by({point}, struct(f1, step)) AS best"))
        .select(*by, "best.*")
    )
