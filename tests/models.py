"""Single-machine reference implementations used to validate the Spark models."""

from __future__ import annotations

import math

import numpy as np


def _average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def isolation_scores(
    train_points: np.ndarray, points: np.ndarray, seed: int = 7, n_trees: int = 100
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth >= math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + _average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(n_trees):
        accumulate_path_lengths(
            train_points[rng.choice(len(train_points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / _average_path_length(sample_size))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Return the within-cluster sum of squares after k-means++ initialization and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def fit_poisson_regression(design_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit coefficients by maximizing the Poisson log-likelihood with Newton's method."""
    coefficients = np.linalg.lstsq(design_matrix, np.log(counts + 0.5))[0]
    for _ in range(50):
        means = np.exp(design_matrix @ coefficients)
        coefficients += np.linalg.solve(
            design_matrix.T @ (design_matrix * means[:, None]),
            design_matrix.T @ (counts - means),
        )
    return coefficients
