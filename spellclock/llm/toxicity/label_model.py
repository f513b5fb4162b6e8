"""Generative label model that learns the accuracies and dependencies of voters (labelling functions).

The true label is latent. Conditioned on it, each voter depends on its parent in the tree that maximizes conditional
mutual information (Chow and Liu, 1968). This avoids double-counting correlated voters.
"""

from dataclasses import dataclass

import numpy as np

from spellclock.llm.arrays import sigmoid

# Additive smoothing for each cell of the per-label, pairwise contingency tables.
PSEUDO_COUNT = 0.05
# Fitting stops once an iteration improves the mean log-likelihood by less than this.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Fitted joint distribution of the label and the votes.

    Attributes:
        prior: prior probability of the positive class.
        parents: each voter's parent in the dependency tree. The root is its own parent.
        pairs: pairwise vote probabilities given the label, indexed by (label, voter, voter, vote, vote).
    """

    prior: float
    parents: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the tree and probability tables by expectation-maximization on distinct vote rows weighted by `counts`.

        `labels` holds 0, 1 or NaN (unlabelled). Labelled rows get at least as much total weight as unlabelled rows,
        which anchors the meaning of the latent label. Without labels, the initialization anchors it instead: the more
        voters fire, the higher the probability of label 1.
        """
        is_labelled = ~np.isnan(labels)
        n_labelled = counts[is_labelled].sum()
        n_unlabelled = counts[~is_labelled].sum()
        weights = np.where(
            is_labelled,
            counts,
            counts
            * (min(1, n_labelled / n_unlabelled) if n_labelled and n_unlabelled else 1),
        )
        posteriors = 1 - 0.5 ** votes.sum(axis=1)
        prev_mean_ll = -np.inf
        while True:
            model = cls._estimate(
                votes, weights, np.where(is_labelled, labels, posteriors)
            )
            log_joint = model._log_joint(votes)
            log_likelihoods = np.where(
                is_labelled,
                np.where(labels == 1, log_joint[1], log_joint[0]),
                np.logaddexp(*log_joint),
            )
            posteriors = sigmoid(log_joint[1] - log_joint[0])
            mean_ll = weights @ log_likelihoods / max(weights.sum(), 1)
            if mean_ll - prev_mean_ll < TOLERANCE:
                return model
            prev_mean_ll = mean_ll

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_joint = self._log_joint(votes)
        return sigmoid(log_joint[1] - log_joint[0])

    def accuracies(self) -> np.ndarray:
        """Return each voter's precision: the probability of label 1 given that it fires."""
        joint_probs = self._singles()[..., 1] * [[1 - self.prior], [self.prior]]
        return joint_probs[1] / joint_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return pairwise voter correlations after controlling for the label."""
        vote_probs = self._singles()[..., 1]
        cov_by_label = (
            self.pairs[..., 1, 1] - vote_probs[:, :, None] * vote_probs[:, None, :]
        )
        covariances = np.tensordot([1 - self.prior, self.prior], cov_by_label, 1)
        return covariances / np.sqrt(
            np.outer(np.diag(covariances), np.diag(covariances))
        )

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
    ) -> "LabelModel":
        n_voters = votes.shape[1]
        weights_by_label = weights * np.array([1 - posteriors, posteriors])
        one_hot = np.eye(2)[votes].reshape(len(votes), 2 * n_voters)
        tables = np.array([one_hot.T * w @ one_hot for w in weights_by_label]).reshape(
            2, n_voters, 2, n_voters, 2
        )
        tables = tables.transpose(0, 1, 3, 2, 4) + PSEUDO_COUNT
        pairs = tables / tables.sum(axis=(3, 4), keepdims=True)
        prior = (weights_by_label[1].sum() + PSEUDO_COUNT) / (weights.sum() + 1)
        mutual_info = pairs * np.log(
            pairs
            / (pairs.sum(axis=3, keepdims=True) * pairs.sum(axis=4, keepdims=True))
        )
        return cls(
            prior,
            _maximum_spanning_tree(
                np.tensordot([1 - prior, prior], mutual_info.sum(axis=(3, 4)), 1)
            ),
            pairs,
        )

    def _singles(self) -> np.ndarray:
        return self.pairs[:, :, 0].sum(axis=3)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        voter_indices = np.arange(len(self.parents))
        tables = self.pairs[:, voter_indices, self.parents]
        conditional_probs = tables / tables.sum(axis=2, keepdims=True)
        conditional_probs[:, 0] = self._singles()[:, 0, :, None]
        vote_probs = conditional_probs[:, voter_indices, votes, votes[:, self.parents]]
        return np.log(vote_probs).sum(axis=2) + np.log([[1 - self.prior], [self.prior]])


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
