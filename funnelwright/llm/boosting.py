"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_BINS = 64
LEARNING_RATE = 0.3

# Fraction of features sampled per tree, so the ensemble does not over-rely on the first feature that fits the sample.
FEATURE_FRACTION = 0.6

# L2 penalty on leaf values, and the minimum gain required to split a node.
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 1.0


class GradientBoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for the node's feature exceeds the threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int,
    depth: int,
) -> GradientBoostedTrees:
    """Fit the ensemble by minimizing logistic loss with Newton steps over binned features.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    num_internal = (1 << depth) - 1
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = GradientBoostedTrees(
        prior,
        np.zeros((trees, num_internal), int),
        np.full((trees, num_internal), np.inf),
        np.zeros((trees, num_internal + 1)),
    )
    if not len(samples):
        return model
    bin_edges = np.array([_compute_bin_thresholds(column) for column in samples.T])
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), prior)
    rng = np.random.default_rng(0)

    for features, thresholds, leaves in zip(*model[1:]):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        masked_bins = binned * (
            rng.permutation(len(constraints)) < FEATURE_FRACTION * len(constraints)
        )
        nodes = [(np.arange(len(samples)), -np.inf, np.inf)]
        for node in range(num_internal):
            indices, low, high = nodes[node]
            split = _find_best_split(
                masked_bins[indices],
                gradients[indices],
                hessians[indices],
                constraints,
                low,
                high,
            )
            if split is None:
                nodes += [(indices, low, high), (indices[:0], low, high)]
                continue
            feature, split_bin, midpoint = split
            features[node], thresholds[node] = feature, bin_edges[feature, split_bin]
            right_mask = binned[indices, feature] > split_bin
            increasing_bounds = [(low, midpoint), (midpoint, high)]
            child_bounds = {
                1: increasing_bounds,
                -1: increasing_bounds[::-1],
                0: [(low, high)] * 2,
            }[constraints[feature]]
            nodes += [
                (indices[~right_mask], *child_bounds[0]),
                (indices[right_mask], *child_bounds[1]),
            ]
        for leaf, (indices, low, high) in enumerate(nodes[num_internal:]):
            leaves[leaf] = (
                LEARNING_RATE
                * _newton_step(
                    gradients[indices].sum(), hessians[indices].sum(), low, high
                )[0]
            )
            margins[indices] += leaves[leaf]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent quantiles, so that a gap between two clusters is split in the middle."""
    quantiles = np.quantile(values, np.linspace(0, 1, NUM_BINS))
    return (quantiles[:-1] + quantiles[1:]) / 2


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value clipped to ``[low, high]``, and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + L2_REGULARIZATION), low, high)
    return value, -(gradient * value + (hessian + L2_REGULARIZATION) * value**2 / 2)


def _find_best_split(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: Sequence[int],
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Find the best split that satisfies the monotonic constraints, or None if its gain is too small.

    Returns the feature, the last bin of the left child, and the midpoint of the two child values. For a constrained
    feature, the midpoint bounds all leaf values in each subtree, which makes the whole tree monotonic.
    """
    cum_gradient, cum_hessian = (
        np.array(
            [np.bincount(column, weights, NUM_BINS) for column in binned.T]
        ).cumsum(axis=1)
        for weights in (gradients, hessians)
    )
    left_value, left_gain = _newton_step(cum_gradient, cum_hessian, low, high)
    right_value, right_gain = _newton_step(
        cum_gradient[:, -1:] - cum_gradient,
        cum_hessian[:, -1:] - cum_hessian,
        low,
        high,
    )
    is_monotonic = np.array(constraints)[:, None] * (right_value - left_value) >= 0
    gains = np.where(is_monotonic, left_gain + right_gain - left_gain[:, -1:], 0)[
        :, :-1
    ]
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] >= MIN_SPLIT_GAIN
        else None
    )
