"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, one per array row, with split nodes in heap order."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.15,
        min_gain: float = 8.0,
        min_samples_leaf: int = 5,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, choosing splits from quantile histograms."""
        n_samples, n_features = samples.shape
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        feature_bins = bins + BINS * np.arange(n_features)[:, None]
        model = cls(
            np.zeros((n_trees, 2**depth - 1), np.intp),
            np.zeros((n_trees, 2**depth - 1)),
            np.zeros((n_trees, 2**depth)),
            np.log((labels.sum() + 0.5) / (n_samples - labels.sum() + 0.5)),
        )
        margins = np.full(n_samples, model.prior)
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(n_samples, np.intp)
            for n_nodes in 2 ** np.arange(depth):
                hist_indices = (feature_bins + nodes * n_features * BINS).ravel()
                residual_sum, hessian_sum, left_counts = (
                    np.bincount(
                        hist_indices,
                        np.tile(weights, n_features),
                        n_nodes * n_features * BINS,
                    )
                    .reshape(n_nodes, n_features, BINS)
                    .cumsum(axis=2)
                    for weights in (residuals, hessians, np.ones(n_samples))
                )
                parent_sums = residual_sum[..., -1:], hessian_sum[..., -1:]
                right_gain = _leaf_gain(
                    parent_sums[0] - residual_sum, parent_sums[1] - hessian_sum
                )
                gains = (
                    _leaf_gain(residual_sum, hessian_sum)
                    + right_gain
                    - _leaf_gain(*parent_sums)
                )
                gains[
                    np.minimum(left_counts, left_counts[..., -1:] - left_counts)
                    < min_samples_leaf
                ] = 0
                # Splitting after the last bin sends every sample left, which amounts to no split.
                gains[..., -1] = min_gain
                feature, split_bin = np.divmod(
                    gains.reshape(n_nodes, -1).argmax(axis=1), BINS
                )
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(n_samples)] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + 1)
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each sample."""
        tree_ids = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.prior + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)


def _leaf_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + 1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles of distinct values, so rare non-zero values get bins."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).astype(int)]


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise-linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit least squares by pool adjacent violators (PAVA). With no data, all scores map to 0."""
        distinct, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for score, positives, count in zip(
            distinct, np.bincount(inverse, labels), counts
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((min_score, score, positives, count))
        points = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        } or {0.0: 0.0}
        return cls(np.array(list(points)), np.array(list(points.values())))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)
