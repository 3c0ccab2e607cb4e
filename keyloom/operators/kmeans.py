"""Weighted k-means for a small histogram, such as all combinations of a few boolean attributes.

Clustering the histogram is equivalent to clustering every row, and is cheap enough to restart many times.
"""

import numpy as np

_NUM_RESTARTS = 40
_MAX_ITERATIONS = 100


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int = 0
) -> np.ndarray:
    """Return each distinct point's cluster label from the best run, numbered from 0 by descending cluster weight."""
    rng = np.random.default_rng(seed)
    runs = [
        _run_lloyd(points, weights, _init_centroids(points, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    ]
    _, labels = min(runs, key=lambda run: run[0])
    by_weight = np.argsort(-np.bincount(labels, weights), kind="stable")
    return np.argsort(by_weight)[labels]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    indices, sampling_weights = [], weights
    for _ in range(min(k, len(points))):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        ).clip(0)
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        new_centroids = member_weights @ points / member_weights.sum(axis=1)[:, None]
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return float(weights @ distances.min(axis=1)), labels
