"""Histogram-based gradient-boosted trees with logistic loss, and Platt scaling to calibrate their margins."""

from dataclasses import dataclass

import numpy as np

from spellclock.llm.arrays import sigmoid

MAX_BINS = 32
# L2 regularization strength for leaf values.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with nodes in level order. Samples above a split threshold go right."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the loss of the current ensemble."""
        bin_edges = np.quantile(
            samples, np.linspace(0, 1, MAX_BINS), axis=0, method="lower"
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes, splits = np.zeros(len(samples), np.int64), []
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    binned, nodes, 1 << level, gradients, hessians
                )
                nodes = 2 * nodes + (
                    binned[np.arange(len(samples)), split_features[nodes]]
                    > split_bins[nodes]
                )
                splits.append((split_features, bin_edges[split_features, split_bins]))
            gradient_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            leaf_values = -learning_rate * gradient_sums / (hessian_sums + L2_PENALTY)
            margins += leaf_values[nodes]
            fitted_trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each sample."""
        margins = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        n_internal_nodes = self.columns.shape[1]
        for split_features, thresholds, leaf_values in zip(
            self.columns, self.cuts, self.leaves
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, split_features[nodes]] > thresholds[nodes])
                )
            margins += leaf_values[nodes - n_internal_nodes]
        return margins


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)

    def log_loss(trial_coefs: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ trial_coefs)
            - targets * (design_matrix @ trial_coefs)
        )

    while True:
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        improvement = log_loss(coefs) - log_loss(coefs + step)
        coefs = coefs + step
        if improvement < 1e-9:
            return float(coefs[0]), float(coefs[1])


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-hand bin of the highest-gain split for each node in a level."""
    n_features = binned.shape[1]
    histogram_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * MAX_BINS + binned
    ).ravel()
    left_gradient, left_hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(values, n_features),
            n_nodes * n_features * MAX_BINS,
        )
        .reshape(n_nodes, n_features, -1)
        .cumsum(2)
        for values in (gradients, hessians)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_gradient**2 / (left_hessian + L2_PENALTY) + right_gradient**2 / (
        right_hessian + L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), MAX_BINS)
