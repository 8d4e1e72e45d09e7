"""Generative model of how labeling functions (LFs) vote on toxic and clean texts.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016). The true label is latent. Given
the label, each vote may depend on one other vote, following the tree of strongest dependencies (Chow and Liu, 1968),
so correlated LFs are not double-counted. The tree and the conditional probabilities are fitted by expectation
maximization, which only needs the count of each distinct vote vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_EPSILON = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[label, lf, parent_vote]`` is the conditional probability that an LF votes. The root of the tree is its own
    parent. ``accuracies`` holds the probability that each LF's vote is correct. ``correlations`` holds the correlation
    between each LF and its parent, conditional on the label.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic for each row of ``votes``."""
        vote_probs = self.rates[
            :,
            np.arange(votes.shape[1]),
            _parent_votes(votes, self.parents).astype(np.int8),
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def fit_label_model(
    votes: np.ndarray,
    is_toxic_lf: np.ndarray,
    unlabelled_counts: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
) -> LabelModel:
    """Fit the model to the distinct rows of ``votes``, given each row's count of unlabelled, toxic and clean texts.

    ``is_toxic_lf`` marks the LFs that vote toxic. Labels are optional. If both classes have labels, each unlabelled
    text is weighted by the fraction of texts that are labelled. The labelled texts then outweigh the unlabelled ones
    regardless of their number, which keeps the latent variable from drifting to a concept other than toxicity.
    """
    if toxic_counts.any() and clean_counts.any():
        unlabelled_counts = (
            unlabelled_counts
            * (toxic_counts + clean_counts).sum()
            / (toxic_counts + clean_counts + unlabelled_counts).sum()
        )
    vote_margin = votes[:, is_toxic_lf].sum(axis=1) - votes[:, ~is_toxic_lf].sum(axis=1)
    posterior = (toxic_counts + sigmoid(4.0 * vote_margin - 4)) / (
        toxic_counts + clean_counts + 1
    )
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack(
            [
                clean_counts + unlabelled_counts * (1 - posterior),
                toxic_counts + unlabelled_counts * posterior,
            ]
        )
        model = _maximize_likelihood(votes, is_toxic_lf, weights)
        posterior = model.posterior(votes)
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != np.arange(len(parents)))


def _maximize_likelihood(
    votes: np.ndarray, is_toxic_lf: np.ndarray, weights: np.ndarray
) -> LabelModel:
    """Run the M-step, given a clean and a toxic weight per vote vector. Rates are smoothed toward coarser estimates."""
    lf_indices = np.arange(votes.shape[1])
    class_totals = weights.sum(axis=1)
    vote_counts = weights @ votes
    class_rates = (vote_counts + vote_counts.sum(axis=0) / (class_totals.sum() + 1)) / (
        class_totals[:, None] + 1
    )
    joint_counts = np.stack([(votes.T * weight) @ votes for weight in weights])
    parents = _maximum_spanning_tree(
        _mutual_information(joint_counts, vote_counts, class_totals)
    )

    parent_voted = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes & mask) + class_rates) / (weights @ mask + 1)
        for mask in (~parent_voted, parent_voted)
    ]
    covariances = (
        joint_counts
        - vote_counts[:, :, None]
        * vote_counts[:, None, :]
        / (class_totals[:, None, None] + _EPSILON)
    ).sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), _EPSILON))
    return LabelModel(
        toxic_share=(class_totals[1] + 0.1) / (class_totals.sum() + 1),
        parents=parents,
        rates=np.clip(np.stack(rates, axis=2), _EPSILON, 1 - _EPSILON),
        accuracies=(vote_counts[is_toxic_lf.astype(np.int8), lf_indices] + 0.5)
        / (vote_counts.sum(axis=0) + 1),
        correlations=np.where(
            parents == lf_indices,
            0,
            covariances[lf_indices, parents] / (std_devs * std_devs[parents]),
        ),
    )


def _mutual_information(
    joint_counts: np.ndarray, vote_counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditional on the label and scaled by the number of texts."""
    count_i = vote_counts[:, :, None]
    count_j = vote_counts[:, None, :]
    total = class_totals[:, None, None]
    cells = (
        (joint_counts, count_i * count_j),
        (count_i - joint_counts, count_i * (total - count_j)),
        (count_j - joint_counts, (total - count_i) * count_j),
        (
            total - count_i - count_j + joint_counts,
            (total - count_i) * (total - count_j),
        ),
    )
    terms = (
        observed
        * np.log(
            np.maximum(observed * total, _EPSILON)
            / np.maximum(marginal_product, _EPSILON)
        )
        for observed, marginal_product in cells
    )
    return sum(terms).sum(axis=0)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent of each node in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.int64)
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        cut_weights = np.where(~unvisited[:, None] & unvisited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], unvisited[child] = parent, False
    return parents
