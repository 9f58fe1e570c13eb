"""Brute-force NumPy reference implementations of the vector operators."""

import numpy as np

from tarnflow.operators.vectors import Vectors, to_matrix


def keys_and_points(vectors: Vectors) -> tuple[list, np.ndarray]:
    table = vectors.rows.toArrow().sort_by(vectors.key)
    return table[vectors.key].to_pylist(), to_matrix(table["vector"])


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.sqrt(((points - other) ** 2).sum(axis=1)) for other in others]
    )


def neighbor_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's neighbor indices and distances, sorted by distance with the point itself first."""
    distances = pairwise_distances(points, points)
    order = (distances.round(9) - np.eye(len(points))).argsort(axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, axis=1)


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def lloyd(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence and return each point's cluster label."""
    centers, labels = centers.copy(), None
    while not np.array_equal(
        labels, nearest := pairwise_distances(points, centers).argmin(axis=1)
    ):
        labels = nearest
        centers[np.unique(labels)] = means(points, labels)
    return labels


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in set(labels)
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia over ten k-means++ initializations, each run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centers = rng.choice(points, 1)
        while len(centers) < k:
            costs = pairwise_distances(points, centers).min(axis=1) ** 2
            centers = np.vstack([centers, rng.choice(points, p=costs / costs.sum())])
        inertias.append(inertia(points, lloyd(points, centers)))
    return min(inertias)


def assert_near_optimal_inertia(
    points: np.ndarray, labels: np.ndarray, k: int, max_ratio: float
) -> None:
    assert sorted(set(labels)) == list(range(k))
    assert (
        pairwise_distances(points, means(points, labels)).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    assert inertia(points, labels) <= max_ratio * best_inertia(points, k)
