"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample of dense features."""

from typing import NamedTuple

import numpy as np

from pricelens.llm.arrays import sigmoid

_NUM_BINS = 64


class BoostedTrees(NamedTuple):
    """Complete binary trees, stored one per row, with the children of node ``n`` at ``2n + 1`` and ``2n + 2``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.bias + self.leaves[tree_ids, node_ids - num_splits].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 3,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based splits and L2-regularized leaves."""
    num_splits = (1 << depth) - 1
    num_features = samples.shape[1]
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = BoostedTrees(
        bias,
        np.zeros((trees, num_splits), int),
        np.zeros((trees, num_splits)),
        np.zeros((trees, num_splits + 1)),
    )
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), bias)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(labels), np.int64)
        for level in range(depth):
            num_nodes = 1 << level
            histogram_indices = node_ids * _NUM_BINS + bins
            left_residual, left_hessian = (
                np.reshape(
                    [
                        np.bincount(indices, values, num_nodes * _NUM_BINS)
                        for indices in histogram_indices
                    ],
                    (num_features, num_nodes, _NUM_BINS),
                ).cumsum(2)
                for values in (residuals, hessians)
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gains = left_residual**2 / (
                left_hessian + l2_penalty
            ) + right_residual**2 / (right_hessian + l2_penalty)
            split_features, split_bins = np.divmod(
                gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1),
                _NUM_BINS,
            )
            (
                features[num_nodes - 1 : 2 * num_nodes - 1],
                thresholds[num_nodes - 1 : 2 * num_nodes - 1],
            ) = (split_features, bin_edges[split_features, split_bins])
            node_ids = 2 * node_ids + (
                bins[split_features[node_ids], np.arange(len(node_ids))]
                > split_bins[node_ids]
            )
        leaf_residual, leaf_hessian = (
            np.bincount(node_ids, values, num_splits + 1)
            for values in (residuals, hessians)
        )
        leaves[:] = learning_rate * leaf_residual / (leaf_hessian + l2_penalty)
        margins += leaves[node_ids]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return up to ``_NUM_BINS - 1`` midpoints between distinct values, evenly spaced by rank and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(
        midpoints.astype(float), (0, _NUM_BINS - len(midpoints)), constant_values=np.inf
    )


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return (
            np.interp(margins, self.margins, self.chances)
            if len(self.margins)
            else np.zeros(len(margins))
        )


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic calibration using the pool adjacent violators algorithm (PAVA)."""
    unique_margins, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for high, positives, count in zip(
        unique_margins, np.bincount(group_ids, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    pools = np.reshape(pools, (-1, 4))
    return Calibration(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))
