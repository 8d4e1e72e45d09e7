"""NumPy implementation of Isolation Forest (Liu, Ting and Zhou, ICDM 2008) that runs inside Spark tasks.

All trees are processed together, level by level. With T trees the roots are nodes T to 2T - 1 and the children of node
i are 2i and 2i + 1, so three flat arrays hold the whole forest. A node that cannot be split routes all points left.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_STEP = 512


def expected_depth(num_points: np.ndarray | int) -> np.ndarray:
    """Return the average path length for a random tree to isolate one of ``num_points`` points."""
    num_others = np.maximum(num_points - 1, 1)
    return np.where(
        num_points > 2,
        2 * (np.log(num_others) + np.euler_gamma - num_others / (num_others + 1)),
        num_points == 2,
    )


def build_trees(
    training_data: np.ndarray, num_trees: int, sample_size: int, seed: int
) -> dict[str, np.ndarray]:
    """Fit each tree on its own subsample of ``training_data``, which must have at least two rows.

    Returns each internal node's split ``feature`` and threshold (``cut``), and each leaf's contribution (``share``) to
    a point's normalized mean path length.
    """
    rng = np.random.default_rng(seed)
    num_samples = min(sample_size, len(training_data))
    points = training_data[
        np.concatenate(
            [
                rng.choice(len(training_data), num_samples, replace=False)
                for _ in range(num_trees)
            ]
        )
    ]
    node_index = np.repeat(np.arange(num_trees), num_samples)
    depth = np.zeros(num_trees)
    features, thresholds = [], []
    for _ in range((num_samples - 1).bit_length()):
        low = np.full((len(depth), training_data.shape[1]), np.inf)
        high = -low
        np.minimum.at(low, node_index, points)
        np.maximum.at(high, node_index, points)
        is_varying = low < high
        feature = np.where(is_varying, rng.random(is_varying.shape), -1).argmax(axis=1)
        can_split = is_varying.any(axis=1)
        threshold = np.full(len(depth), np.inf)
        threshold[can_split] = rng.uniform(
            low[can_split, feature[can_split]], high[can_split, feature[can_split]]
        )
        node_index = 2 * node_index + (
            points[np.arange(len(points)), feature[node_index]] > threshold[node_index]
        )
        depth = np.repeat(depth + can_split, 2)
        features.append(feature.astype(np.int8))
        thresholds.append(threshold)
    depth += expected_depth(np.bincount(node_index, minlength=len(depth)))
    share = depth / num_trees / expected_depth(num_samples)
    return {
        "feature": np.concatenate(features),
        "cut": np.concatenate(thresholds),
        "share": share,
    }


def score(
    points: np.ndarray, feature: np.ndarray, threshold: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Each row's anomaly score between 0 and 1, to nine decimals. The sooner a row is isolated, the higher."""
    num_trees = len(share) - len(threshold)
    num_levels = (len(share) // num_trees).bit_length() - 1
    depths = np.empty(len(points))
    for start in range(0, len(points), _ROWS_PER_STEP):
        batch = points[start : start + _ROWS_PER_STEP]
        node = np.broadcast_to(
            np.arange(num_trees, 2 * num_trees), (len(batch), num_trees)
        )
        for _ in range(num_levels):
            split_index = node - num_trees
            node = 2 * node + (
                np.take_along_axis(batch, feature[split_index], axis=1)
                > threshold[split_index]
            )
        depths[start : start + len(batch)] = share[node - len(share)].sum(axis=1)
    return np.round(np.exp2(-depths), 9)
