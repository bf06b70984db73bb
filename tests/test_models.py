from dataclasses import replace
from itertools import count, product
from pickle import dumps

import numpy as np
import pytest
from pricelens.learning.features import FittedFeatures
from pricelens.plans.training import SavedModels
from pricelens.queries import features_sql, labels_sql, models
from tests.builders import area_under_roc
from tests.compare import run_sql

SCHEMA = "row_id bigint, description string, rarity string, atk double, price_tier int, fold int"
N_ROWS = 240


@pytest.fixture(scope="module")
def rows(table):
    """Synthetic printings in which one word, one rarity and a high attack value predict the top price tier."""
    rng = np.random.default_rng(4)
    records = []
    for row_id in range(N_ROWS):
        words = rng.choice(["banish", "draw", "toll", "ford", "é²"], rng.integers(0, 5))
        rarity = rng.choice(["plain", "gold", "", None])
        atk = rng.normal(1500, 400)
        latent_score = (
            2 * ("banish" in words)
            + 2 * (rarity == "gold")
            + (atk - 1500) / 400
            + rng.normal()
        )
        observed_atk = atk if row_id % 9 else np.inf
        records.append(
            (
                row_id,
                " ".join(words) or None,
                rarity,
                observed_atk,
                int(latent_score > 2.5),
                row_id % 3,
            )
        )
    return table(SCHEMA, records)


@pytest.fixture(scope="module")
def dense(rows):
    """Return the dense feature matrix with an intercept column, the -1/+1 labels and the per-row class weights."""
    entries = FittedFeatures.fit(rows).matrix(rows).toPandas()
    x = np.zeros((N_ROWS, entries.feature_index.max() + 2))
    x[entries.row_id, entries.feature_index], x[:, -1] = entries.value, 1
    tiers = rows.toPandas().sort_values("row_id").price_tier.to_numpy()
    return x, 2 * tiers - 1, N_ROWS / (2 * np.bincount(tiers))[tiers]


def newton_solution(x, y, weights, params):
    w = np.zeros(x.shape[1])
    for _ in range(200):
        margins = y * (x @ w)
        error_prob = 1 / (1 + np.exp(margins))
        hinge_curvature = 2.0 * (margins < 1)
        neg_loss_grad, curvature = (
            (error_prob, error_prob * (1 - error_prob))
            if params.model == "logistic"
            else (hinge_curvature * (1 - margins), hinge_curvature)
        )
        hessian = np.eye(len(w)) + params.c * (x.T * weights * curvature) @ x
        w -= (
            np.linalg.solve(hessian, w - params.c * x.T @ (weights * y * neg_loss_grad))
            / 2
        )
    return w


@pytest.mark.parametrize("query", [models.fit_logistic_weights, models.fit_svm_weights])
def test_fitted_objective_is_within_one_percent_of_minimum(
    spark, tiny_data_dir, tmp_path, query
):
    entries = run_sql(features_sql.ASSEMBLE_FEATURES, tiny_data_dir).to_pandas()
    labels = (
        run_sql(labels_sql.BALANCED_WEIGHTS, tiny_data_dir)
        .to_pandas()
        .set_index("row_id")
    )
    coefficients_df = query(spark, tiny_data_dir, str(tmp_path))
    coefficients = (
        coefficients_df.toPandas()
        .set_index(["feature_index", "feature_name"])
        .coefficient
    )
    x = entries.pivot(
        index="row_id", columns=["feature_index", "feature_name"], values="value"
    ).fillna(0)
    x[-1, "intercept"] = 1.0
    assert set(x.columns) == set(coefficients.index)

    x = x.loc[labels.index, coefficients.index].to_numpy()
    w = coefficients.to_numpy()
    y = 2 * labels.price_tier.to_numpy() - 1
    weights = labels.weight.to_numpy()
    margins = y * (x @ w)
    if query is models.fit_logistic_weights:
        loss = np.log1p(np.exp(-margins))
        neg_loss_grad = 1 / (1 + np.exp(margins))
    else:
        loss = np.maximum(0, 1 - margins) ** 2
        neg_loss_grad = 2 * np.maximum(0, 1 - margins)
    objective = w @ w / 2 + weights @ loss
    gradient = w - x.T @ (weights * y * neg_loss_grad)
    assert objective <= 1.01 * (objective - gradient @ gradient / 2)
    model = "logistic" if query is models.fit_logistic_weights else "svm"
    report = SavedModels.latest(spark, str(tmp_path)).classifier(model).report
    assert (report.stop, report.objective) == (
        "converged",
        pytest.approx(objective, rel=1e-10),
    )


@pytest.mark.parametrize(
    "query, model, axes",
    [
        (models.tune_logistic, "logistic", {"c": [0.1, 0.3, 1, 3, 10]}),
        (
            models.tune_svm,
            "svm",
            {
                "c": [0.1, 0.3, 1, 3, 10],
                "max_iter": [5000, 10000, 20000],
                "tol": [1e-3, 1e-4],
            },
        ),
    ],
)
def test_grid_search_scores_all_candidates_and_saves_first_best(
    spark, data_dir, tmp_path, query, model, axes
):
    scores = query(spark, data_dir, str(tmp_path)).toPandas()
    grid = list(product(*axes.values()))
    scores["setting"] = list(scores[list(axes)].itertuples(index=False, name=None))
    assert sorted(zip(scores.setting, scores.fold)) == sorted(product(grid, range(3)))
    folds = (
        run_sql(labels_sql.STRATIFIED_FOLDS, data_dir)
        .to_pandas()
        .groupby("fold")
        .price_tier
    )
    assert (scores.n_rows == scores.fold.map(folds.size())).all()
    assert (scores.n_positive == scores.fold.map(folds.sum())).all()
    assert scores.f1.tolist() == pytest.approx(
        (2 * scores.tp / (scores.tp + scores.fp + scores.n_positive)).tolist()
    )
    assert scores.mean_f1.tolist() == pytest.approx(
        scores.groupby("setting").f1.transform("mean").tolist()
    )

    mean_f1 = dict(zip(scores.setting, scores.mean_f1))
    best_params = max(grid, key=mean_f1.get)
    assert (
        scores.setting[scores.chosen].tolist() == [best_params] * 3
        and mean_f1[best_params] >= 0.55
    )
    saved_params = SavedModels.latest(spark, str(tmp_path)).classifier(model).setting
    assert tuple(getattr(saved_params, name) for name in axes) == best_params


def test_premiums_agree_for_broadcast_and_range_partitioned_names(spark, tiny_data_dir):
    specs = (
        replace(models.WITH_NAMES, common_categories=limit) for limit in (20, 10_000)
    )
    results = (
        models.card_premiums(spark, tiny_data_dir, spec=spec).toPandas()
        for spec in specs
    )
    partitioned, broadcast = (
        result.set_index("name").sort_index() for result in results
    )
    names = run_sql(labels_sql.GROUP_SPLIT, tiny_data_dir).to_pandas().name
    assert dict(partitioned.n_printings) == dict(names.value_counts())
    assert np.linalg.norm(
        partitioned.premium - broadcast.premium
    ) < 0.1 * np.linalg.norm(broadcast.premium)


def test_end_to_end_pipeline_meets_min_auc_on_held_out_names(spark, data_dir):
    test = (
        models.scan_reconcile_train(spark, data_dir).where("split = 'test'").toPandas()
    )
    assert (
        area_under_roc(test.price_tier.to_numpy(), test.probability.to_numpy()) >= 0.75
    )


def test_decision_threshold_maximises_training_f1(spark, data_dir):
    scores = models.tune_decision_threshold(spark, data_dir).toPandas()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    thresholds = np.unique(train.probability)
    labels = train.price_tier.to_numpy()
    predicted_positive = train.probability.to_numpy() >= thresholds[:, None]
    f1 = dict(
        zip(
            thresholds,
            2
            * (predicted_positive @ labels)
            / (predicted_positive.sum(axis=1) + labels.sum()),
        )
    )
    (threshold,) = scores.threshold.unique()
    assert f1[threshold] == max(f1.values()) and scores.row_id.is_unique
    assert (scores.prediction == (scores.probability >= threshold)).all()
    assert (
        area_under_roc(test.price_tier.to_numpy(), test.probability.to_numpy()) >= 0.8
    )


def test_saved_models_generalise_to_another_catalog(spark, data_dir):
    scores = models.score_with_saved_models(spark, data_dir).toPandas()
    for score_col, prediction_col, threshold in (
        ("probability", "logistic_prediction", 0.5),
        ("margin", "svm_prediction", 0),
    ):
        assert (scores[prediction_col] == (scores[score_col] > threshold)).all()
        assert (
            area_under_roc(scores.price_tier.to_numpy(), scores[score_col].to_numpy())
            >= 0.75
        )


def test_scores_all_printings_including_unpriced(spark, data_dir):
    scores = models.score_unpriced_catalog(spark, data_dir).toPandas()
    assert scores.price_tier.isna().any() and scores.probability.between(0, 1).all()
    assert (
        area_under_roc(scores.price_tier.to_numpy(), scores.probability.to_numpy())
        >= 0.85
    )
