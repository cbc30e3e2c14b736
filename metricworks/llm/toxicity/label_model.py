"""A generative label model that combines votes into a probability of toxicity.

Given a text's latent class, each vote depends on at most one other voter, so correlated voters are
not double-counted. Expectation maximisation alternates between inferring the classes and estimating
each voter's conditional probabilities and its parent in a Chow-Liu tree. Fitting needs only the
count of each combination of votes in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from metricworks.llm.toxicity.voters import CLEAR, VOTES

UNLABELLED = -1

# Pseudocounts per class and vote. They determine which of the two latent classes is the toxic one.
_PRIOR_COUNTS = np.array([[3.9, 0.08, 0.02], [3.2, 0.4, 0.4]])
# Below this threshold, voters are treated as conditionally independent given the latent class.
_MIN_DEPENDENCE = 0.2
_FIT_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of the votes given the latent class.

    ``likelihoods[v, c, p, x]`` is the probability that voter v votes x, given class c and parent
    vote p. A voter that depends on no other is its own parent. ``accuracies`` is the precision of
    each voter's ``CLEAR`` votes. ``dependence``, from 0 to 1, is the normalised mutual information
    of each pair of voters, conditional on the class.
    """

    shares: np.ndarray
    parents: np.ndarray
    likelihoods: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to rows of votes, each with a text count and a label of 0, 1 or ``UNLABELLED``.

        Labelled texts keep their class. If there are any, the total weight of the unlabelled texts
        is capped at theirs, so that a growing corpus does not outweigh the labels.
        """
        is_unlabelled = labels == UNLABELLED
        num_labelled = counts[~is_unlabelled].sum()
        num_unlabelled = counts[is_unlabelled].sum()
        weights = counts * np.where(
            is_unlabelled,
            num_labelled / num_unlabelled if 0 < num_labelled < num_unlabelled else 1,
            1,
        )
        p_toxic = 1 - 0.98 * 0.2 ** (votes == CLEAR).sum(axis=1)
        for _ in range(_FIT_ITERATIONS):
            p_toxic = np.where(is_unlabelled, p_toxic, labels)
            model = cls._estimate(votes, weights * np.stack([1 - p_toxic, p_toxic]))
            p_toxic = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        voters = np.arange(len(self.parents))
        likelihoods = self.likelihoods[voters, :, votes[:, self.parents], votes]
        log_clean, log_toxic = (np.log(likelihoods).sum(axis=1) + np.log(self.shares)).T
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @classmethod
    def _estimate(cls, votes: np.ndarray, soft_counts: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from the per-class ``soft_counts`` of each row."""
        voters = np.arange(votes.shape[1])
        num_levels = len(VOTES)
        one_hot = (votes[..., None] == np.array(VOTES)).reshape(
            len(votes), len(voters) * num_levels
        )
        joint = np.stack(
            [(one_hot.T * class_counts) @ one_hot for class_counts in soft_counts]
        )
        # Axes: (class, other voter, voter, other voter's vote, vote).
        joint = joint.reshape(
            2, len(voters), num_levels, len(voters), num_levels
        ).swapaxes(2, 3)
        marginals = joint[:, voters, voters].sum(axis=2) + _PRIOR_COUNTS[:, None]
        rates = marginals / marginals.sum(axis=2, keepdims=True)

        eps = 1e-12
        expected = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
        pmi = np.log(
            joint * joint.sum(axis=(3, 4), keepdims=True) / (expected + eps) + eps
        )
        mutual_info = (joint * pmi).sum(axis=(0, 3, 4))
        entropies = np.maximum(mutual_info.diagonal(), 1)
        dependence = mutual_info / np.minimum.outer(entropies, entropies)
        parents = _maximum_spanning_tree(dependence)
        parents = np.where(
            dependence[parents, voters] >= _MIN_DEPENDENCE, parents, voters
        )

        # Smooth the counts so that rare parent votes back off to the voter's marginal rates.
        smoothed = (
            joint[:, parents, voters] * (parents != voters)[:, None, None]
            + rates[:, :, None]
        )
        likelihoods = (smoothed / smoothed.sum(axis=3, keepdims=True)).swapaxes(0, 1)
        class_priors = (soft_counts.sum(axis=1) + [9, 1]) / (soft_counts.sum() + 10)
        accuracies = marginals[1, :, CLEAR] / marginals[:, :, CLEAR].sum(axis=0)
        return cls(class_priors, parents, likelihoods, accuracies, dependence)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
