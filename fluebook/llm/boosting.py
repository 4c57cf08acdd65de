"""Gradient-boosted trees for binary classification, stored as arrays for executor-side scoring."""

from dataclasses import dataclass

import numpy as np

from fluebook.llm.chains import sigmoid

_NUM_BINS = 32
_LEAF_PENALTY = 2.0
_SUBSAMPLE_RATE = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*vars(self).values(), strict=True):
            total += leaves[_find_leaf_indices(rows, features, thresholds)]
        return total


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Minimize logistic loss with Newton boosting, fitting each tree on a seeded row subsample."""
    shape = (num_trees if len(rows) else 0, 1 << depth)
    model = BoostedTrees(
        np.zeros(shape, int), np.zeros(shape, np.float32), np.zeros(shape)
    )
    if not len(rows):
        return model
    edges = np.quantile(rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)], np.uint8
    )
    log_odds = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for features, thresholds, leaves in zip(*vars(model).values(), strict=True):
        sample = np.flatnonzero(rng.random(len(rows)) < _SUBSAMPLE_RATE)
        probs = sigmoid(log_odds[sample])
        sample_bins = bins[:, sample]
        residual, hessian = labels[sample] - probs, probs * (1 - probs)
        node = np.zeros(len(sample), int)
        for width in 1 << np.arange(depth):
            feature, split_bin = _find_best_splits(
                sample_bins, node, width, residual, hessian
            )
            features[width : 2 * width] = feature
            thresholds[width : 2 * width] = edges[feature, split_bin]
            node = 2 * node + (
                sample_bins[feature[node], np.arange(len(sample))] > split_bin[node]
            )
        resid_sums, hess_sums = (
            np.bincount(node, x, len(leaves)) for x in (residual, hessian)
        )
        leaves[:] = learning_rate * resid_sums / (hess_sums + _LEAF_PENALTY)
        log_odds += leaves[_find_leaf_indices(rows, features, thresholds)]
    return model


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    offsets = node * _NUM_BINS

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(offsets + column, values, width * _NUM_BINS) for column in bins
        ]
        return (
            np.reshape(histograms, (len(bins), width, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    cum_resid = cumulative_histogram(residual)
    cum_hess = cumulative_histogram(hessian)
    gain = cum_resid**2 / (cum_hess + _LEAF_PENALTY)
    gain += (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), _NUM_BINS)


def _find_leaf_indices(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    values = rows.ravel()
    row_start = np.arange(len(rows)) * rows.shape[1]
    node = np.ones(len(rows), int)
    for _ in range(len(features).bit_length() - 1):
        node = 2 * node + (
            values.take(row_start + features.take(node)) > thresholds.take(node)
        )
    return node - len(features)
