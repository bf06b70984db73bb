"""Train a linear classifier from only positive and unlabelled examples (PU learning).

See Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017). For class prior estimation,
see Garg et al., "Mixture proportion estimation and PU learning" (2021).
"""

import numpy as np

from pricelens.llm.arrays import sigmoid

_STEPS, _RATE, _PENALTY = 300, 0.05, 1e-4


def fit_non_negative_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    upper_bounds: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Fit weights that minimize the non-negative logistic risk, subject to ``upper_bounds``.

    ``prior`` is the fraction of unlabelled rows that are positive. The negative-class risk is estimated as the
    unlabelled risk minus the positives' contribution. True risk is never negative, so a negative estimate indicates
    overfitting, and the step performs gradient ascent on that term instead.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positive @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_risk_grad = _weighted_row_mean(
            unlabelled, sigmoid(unlabelled_logits)
        ) - prior * _weighted_row_mean(positive, sigmoid(positive_logits))
        if negative_risk < 0:
            return -negative_risk_grad
        return negative_risk_grad - prior * _weighted_row_mean(
            positive, sigmoid(-positive_logits)
        )

    return _minimize_with_adam(gradient, positive.shape[1], upper_bounds)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best-bin estimation.

    A positive-versus-unlabelled classifier scores held-out rows. At a threshold that few negatives pass, the ratio of
    the unlabelled pass rate to the positive pass rate estimates the prior. The threshold that minimizes the upper
    confidence bound on this ratio is selected, and the estimate is averaged over two folds.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 1.0
    estimates = []
    for fold in (0, 1):
        weights = _fit_ranking(positive[fold::2], unlabelled[fold::2])
        positive_scores, unlabelled_scores = (
            np.sort(rows[1 - fold :: 2] @ weights) for rows in (positive, unlabelled)
        )
        positive_rates, unlabelled_rates = (
            1 - np.searchsorted(scores, positive_scores) / len(scores)
            for scores in (positive_scores, unlabelled_scores)
        )
        confidence_margin = np.sqrt(np.log(40) / 2) * (
            len(positive_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
        )
        best_idx = np.argmin((unlabelled_rates + confidence_margin) / positive_rates)
        estimates.append(unlabelled_rates[best_idx] / positive_rates[best_idx])
    return float(min(np.mean(estimates), 1.0))


def _fit_ranking(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        return _weighted_row_mean(
            unlabelled, sigmoid(unlabelled @ weights)
        ) - _weighted_row_mean(positive, sigmoid(-positive @ weights))

    return _minimize_with_adam(gradient, positive.shape[1])


def _weighted_row_mean(rows: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    return row_weights @ rows / len(rows)


def _minimize_with_adam(
    gradient_fn, width: int, upper_bounds: np.ndarray | float = np.inf
) -> np.ndarray:
    """Run Adam from zero-initialized weights, with L2 regularization and a learning rate that decays linearly to 0."""
    weights, first_moment, second_moment = np.zeros((3, width))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.minimum(
            weights - _RATE * (1 - step / _STEPS) * direction, upper_bounds
        )
    return weights
