"""Gradient-boosted trees with logistic loss, trained on a bounded sample.

The trees are oblivious: all nodes at a level share one split, so prediction is a few comparisons
and a table lookup. A task can score all candidates in a batch locally, without another Spark pass.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.calibration import sigmoid

BINS = 32
LEARNING_RATE = 0.3
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        goes_right = samples[:, self.features] > self.thresholds
        return self.leaves[goes_right @ (1 << np.arange(len(self.features)))]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        bin_edges = np.quantile(
            samples, np.arange(BINS - 1) / (BINS - 1), axis=0, method="lower"
        ).T
        bins = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
        ensemble, margins = [], np.zeros(len(samples))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _fit_tree(bins, bin_edges, labels - probs, probs * (1 - probs), depth)
            )
            margins += ensemble[-1].predict(samples)
        return cls(tuple(ensemble))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(tree.predict(samples) for tree in self.trees)


def _fit_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    leaf_ids, splits = np.zeros(len(residuals), np.int64), []
    for level in range(depth):
        gains = [
            _compute_split_gains(
                leaf_ids * BINS + column, 1 << level, residuals, hessians
            )
            for column in bins
        ]
        feature, split_bin = np.unravel_index(np.argmax(gains), bin_edges.shape)
        splits.append((feature, split_bin))
        leaf_ids |= (bins[feature] > split_bin) << level
    residual_sum, hessian_sum = (
        np.bincount(leaf_ids, values, 1 << depth) for values in (residuals, hessians)
    )
    features, split_bins = np.array(splits).T
    return Tree(
        features,
        bin_edges[features, split_bins],
        LEARNING_RATE * residual_sum / (hessian_sum + L2_PENALTY),
    )


def _compute_split_gains(
    histogram_indices: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the second-order gain of splitting all leaves after each bin of one feature."""
    residual_sum, hessian_sum = (
        np.bincount(histogram_indices, values, num_leaves * BINS)
        .reshape(num_leaves, BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = residual_sum**2 / (hessian_sum + L2_PENALTY)
    right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
        hessian_sum[:, -1:] - hessian_sum + L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
