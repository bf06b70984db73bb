import math

import numpy as np
import pytest

from pricelens.operators import metrics
from tests.builders import area_under_roc, collect_multiset, collect_by_key

SCHEMA = "label int, probability double"


def test_metrics_match_hand_computed_values(table):
    df = table(
        SCHEMA,
        [
            (1, 0.9),
            (0, 0.8),
            (1, 0.8),
            (0, 0.3),
            (0, 0.1),
            (1, None),
            (0, math.nan),
            (2, 0.5),
        ],
    )
    counts_df = metrics.counts_by_threshold(df)
    assert tuple(metrics.roc_auc(counts_df).first()) == pytest.approx((2, 3, 11 / 12))
    assert tuple(metrics.best_f1_point(counts_df).first()) == pytest.approx(
        (0.8, 2 / 3, 1, 0.8, 2, 1, 0, 2)
    )
    assert collect_by_key(
        metrics.precision_recall_curve(counts_df),
        "point_index",
        "threshold",
        "precision",
        "recall",
    ) == {
        0: (0.1, 0.4, 1),
        1: (0.3, 0.5, 1),
        2: (0.8, 2 / 3, 1),
        3: (0.9, 1, 0.5),
        4: (None, 1, 0),
    }


def test_metrics_without_positive_labels(table):
    counts_df = metrics.counts_by_threshold(table(SCHEMA, [(0, 0.2), (0, 0.7)]))
    assert metrics.roc_auc(counts_df).first().auc is None
    best_f1_df = metrics.best_f1_point(counts_df)
    assert collect_multiset(best_f1_df, "threshold", "f1") == {(0.2, 0.0): 1}
    report = collect_by_key(
        metrics.classification_report(best_f1_df),
        "entry",
        "precision",
        "recall",
        "f1",
        "support",
    )
    assert (report["high"], report["accuracy"]) == ((0, 0, 0, 0), (None, None, 0, 2))


def test_roc_auc_across_range_partitions_matches_pairwise_auc(table, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    runs = rng.choice(3, 3000, p=[0.8, 0.15, 0.05])
    scores = np.floor((rng.normal(size=3000) + labels) * 50)
    df = table(
        f"{SCHEMA}, run int", zip(labels.tolist(), scores.tolist(), runs.tolist())
    )
    actual = collect_by_key(
        metrics.roc_auc(metrics.counts_by_threshold(df, ["run"]), ["run"]), "run", "auc"
    )
    assert actual == pytest.approx(
        {
            run: area_under_roc(labels[runs == run], scores[runs == run])
            for run in range(3)
        }
    )
