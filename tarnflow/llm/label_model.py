"""Generative label model that estimates the accuracies and correlations of noisy labeling functions (LFs).

Given a document's latent label, each vote depends on one other vote. These dependencies form the tree with maximum
mutual information (Chow and Liu, 1968), so correlated LFs are not counted as independent evidence.
The tree and its probabilities are fitted by expectation maximization on the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

from tarnflow.llm.logistic import sigmoid

UNLABELLED = -1
NUM_ITERATIONS = 50
# Added to every count so that no vote pattern has zero probability.
SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``joint[label, i, a, j, b]`` is the probability that LF i votes a and LF j votes b, given the label."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to vote patterns, their document counts, and any known labels.

        Labelled rows get at least as much total weight as unlabelled rows, which anchors the latent label to them.
        """
        is_labelled = labels != UNLABELLED
        weights = counts * np.where(
            is_labelled,
            1,
            min(1, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)) or 1,
        )
        posteriors = np.where(
            is_labelled, labels, 1 - 0.5 ** np.maximum(votes.sum(axis=1) - 1, 0)
        )
        for _ in range(NUM_ITERATIONS):
            model = cls._most_likely(
                votes, np.stack([weights * (1 - posteriors), weights * posteriors])
            )
            posteriors = np.where(is_labelled, labels, model.posterior(votes))
        return model

    @property
    def vote_rates(self) -> np.ndarray:
        """Each LF's positive vote rate given label 0 (false positive rate) and given label 1 (recall)."""
        return np.einsum("lii->li", self.joint[:, :, 1, :, :].sum(axis=3))

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF agrees with the latent label."""
        false_positive_rate, recall = self.vote_rates
        return self.prior * recall + (1 - self.prior) * (1 - false_positive_rate)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs, controlling for the latent label."""
        rates = self.vote_rates
        covariance_by_label = (
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.prior, self.prior], covariance_by_label, 1)
        std = np.sqrt([1 - self.prior, self.prior] @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        votes, log_odds = votes.astype(np.int64), np.full(
            len(votes), np.log(self.prior / (1 - self.prior))
        )
        for lf, parent in enumerate(self.parents):
            pair_joint = self.joint[:, lf, :, parent, :]
            conditional = (
                pair_joint / pair_joint.sum(axis=1, keepdims=True)
                if parent != lf
                else pair_joint
            )
            log_odds += np.log(conditional[1] / conditional[0])[
                votes[:, lf], votes[:, parent]
            ]
        return sigmoid(log_odds)

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        num_lfs = votes.shape[1]
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(float)
        )
        joint = (
            np.stack([one_hot.T * w @ one_hot for w in weights]).reshape(
                2, num_lfs, 2, num_lfs, 2
            )
            + SMOOTHING
        )
        joint /= joint.sum(axis=(2, 4), keepdims=True)
        priors = (weights.sum(axis=1) + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=2, keepdims=True
        )
        mutual_information = np.tensordot(
            priors, (joint * np.log(joint / marginal_product)).sum(axis=(2, 4)), 1
        )
        return cls(float(priors[1]), joint, _maximum_spanning_tree(mutual_information))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm). The root is its own parent."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.unravel_index(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            weights.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
