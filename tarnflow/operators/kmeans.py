"""K-means with multiple initializations, in few passes over the data.

MLlib's ``KMeans`` runs one initialization per fit and does not accept initial centers, so ten runs
cost hundreds of passes. Here all runs share each full pass over the data, first for seeding and then
for Lloyd iterations. The best run is selected once all have converged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, desc, lit

from tarnflow.functions.hashing import hash_fraction
from tarnflow.operators.seeding import argmin_cost, seed_centers
from tarnflow.operators.vectors import (
    Vectors,
    squared_norms,
    aggregate_vector_batches,
    to_list_array,
    to_matrix,
)

NUM_INITS = 10
SEED = 42
MAX_ITERATIONS = 300
# Convergence tolerances, as the fraction of rows reassigned per step: the first for all runs, the second for the best.
SETTLED_SHARE, POLISHED_SHARE = 0.005, 0.0002
# Lloyd's algorithm converges slowly and a pass costs far more than its arithmetic, so each pass also tries larger steps.
STEP_MULTIPLIERS = (1, 2, 4)
# Vectors closer than this are treated as duplicates and don't need separate clusters.
_SAME_VECTOR_TOLERANCE = 1e-4


class Clustering(NamedTuple):
    """A k-means result. Rows are assigned to the nearest of ``anchors``; ``centers`` are the resulting cluster means."""

    anchors: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    squared_errors: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.squared_errors.sum())

    def cluster_of(self, vector: Column | str = "vector") -> Column:
        return nearest_center(self.anchors, vector)

    def without_empty(self) -> "Clustering":
        return Clustering(*(field[self.sizes > 0] for field in self))


def fit_kmeans(
    vectors: Vectors, k: int, starts: int = NUM_INITS, seed: int = SEED
) -> Clustering:
    """Fit ``k`` non-empty clusters, largest first, or one per distinct vector if there are fewer than ``k``."""
    return fit_kmeans_range(vectors, [k], starts, seed)[0]


def fit_kmeans_range(
    vectors: Vectors, k_values: Sequence[int], starts: int = NUM_INITS, seed: int = SEED
) -> list[Clustering]:
    """Fit one clustering for each of ``k_values``, sharing passes over the data."""
    if not vectors.count:
        empty_centers = np.empty((0, len(vectors.features)))
        return [
            Clustering(empty_centers, empty_centers, np.empty(0, int), np.empty(0))
            for _ in k_values
        ]
    with _cached(vectors, hash_fraction(vectors.key, lit(seed)).alias("lot")) as df:
        initial_centers = seed_centers(df, max(k_values), starts)
        initial_fits = [
            fit
            for fit, _ in _lloyd_step(
                df, [centers[:k] for k in k_values for centers in initial_centers]
            )
        ]
        candidate_fits = _run_lloyd(df, initial_fits, SETTLED_SHARE, STEP_MULTIPLIERS)
        inertias = np.reshape(
            [fit.inertia for fit in candidate_fits], (len(k_values), starts)
        )
        best_fits = [
            candidate_fits[i * starts + argmin_cost(costs)]
            for i, costs in enumerate(inertias)
        ]
        sorted_results = _lloyd_step(
            df,
            [fit.centers[np.argsort(-fit.sizes, kind="stable")] for fit in best_fits],
        )
        refined_fits = _run_lloyd(
            df, [fit for fit, _ in sorted_results], POLISHED_SHARE, STEP_MULTIPLIERS
        )
        return [
            _reseed_empty_clusters(df, fit, k)
            for fit, k in zip(refined_fits, k_values, strict=True)
        ]


def refit_kmeans(vectors: Vectors, centers: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm from ``centers`` until no row is reassigned. Cluster IDs are preserved, even if empty."""
    with _cached(vectors) as df:
        return _run_lloyd_from_centers(df, centers, 0.0)


def nearest_center(centers: np.ndarray, vector: Column | str = "vector") -> Column:
    """Return the index of the nearest center, breaking ties by lowest index."""

    @arrow_udf("int")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_clusters(to_matrix(vectors), centers), pa.int32())

    return find_nearest(vector)


def center_distances(centers: np.ndarray, vector: Column | str = "vector") -> Column:
    """Return an array column of Euclidean distances to all centers."""

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        return to_list_array(
            np.sqrt(
                np.column_stack([squared_norms(points - center) for center in centers])
            )
        )

    return compute_distances(vector)


def _run_lloyd_from_centers(
    df: DataFrame, centers: np.ndarray, tolerance: float
) -> Clustering:
    [(initial_fit, _)] = _lloyd_step(df, [centers])
    return _run_lloyd(df, [initial_fit], tolerance)[0]


def _run_lloyd(
    df: DataFrame,
    fits: list[Clustering],
    tolerance: float,
    step_sizes: Sequence[float] = (1,),
) -> list[Clustering]:
    """Iterate each fit until a standard Lloyd step would reassign at most a ``tolerance`` fraction of the rows.

    Each pass tries all ``step_sizes``, as multiples of the standard step, and keeps the one with the lowest inertia.
    """
    fits, active = list(fits), range(len(fits))
    for _ in range(MAX_ITERATIONS - 1):
        active = [
            i
            for i in active
            if not np.allclose(fits[i].anchors, fits[i].centers, rtol=0, atol=1e-12)
        ]
        if not active:
            break
        trials = [(fits[i], step_size) for i in active for step_size in step_sizes]
        anchors = [
            fit.centers + (step_size - 1) * (fit.centers - fit.anchors)
            for fit, step_size in trials
        ]
        results = iter(
            _lloyd_step(
                df,
                anchors,
                [fit.anchors if step_size == 1 else None for fit, step_size in trials],
            )
        )
        for i in list(active):
            candidates, reassigned_counts = zip(*islice(results, len(step_sizes)))
            if max(reassigned_counts) > tolerance * fits[i].sizes.sum():
                fits[i] = candidates[
                    argmin_cost(np.array([fit.inertia for fit in candidates]))
                ]
            else:
                active.remove(i)
    return fits


def _lloyd_step(
    df: DataFrame,
    anchor_sets: Sequence[np.ndarray],
    prev_anchor_sets: Sequence[np.ndarray] = (),
) -> list[tuple[Clustering, int]]:
    """In one pass, compute each anchor set's clustering and the number of rows reassigned since its previous anchors."""

    def sum_by_cluster(points: np.ndarray) -> np.ndarray:
        # Each point contributes a reassignment flag, a count of 1, its squared norm and its coordinates.
        terms = np.column_stack(
            [np.zeros(len(points)), np.ones(len(points)), squared_norms(points), points]
        )
        sums = []
        for anchors, prev_anchors in zip_longest(anchor_sets, prev_anchor_sets):
            labels = _assign_clusters(points, anchors)
            terms[:, 0] = (
                0
                if prev_anchors is None
                else labels != _assign_clusters(points, prev_anchors)
            )
            sums.append(np.eye(len(anchors))[labels].T @ terms)
        return np.concatenate(sums).ravel()

    end_offsets = np.cumsum([len(anchors) for anchors in anchor_sets])
    totals = np.split(
        aggregate_vector_batches(df, sum_by_cluster).reshape(end_offsets[-1], -1),
        end_offsets[:-1],
    )
    results = []
    for anchors, total in zip(anchor_sets, totals, strict=True):
        (reassigned_counts, sizes, sum_squares), sums = total[:, :3].T, total[:, 3:]
        centers = np.divide(
            sums, sizes[:, None], out=anchors.copy(), where=sizes[:, None] > 0
        )
        squared_errors = np.where(
            sizes > 1, np.maximum(sum_squares - sizes * squared_norms(centers), 0), 0.0
        )
        results.append(
            (
                Clustering(anchors, centers, sizes.astype(int), squared_errors),
                int(reassigned_counts.sum()),
            )
        )
    return results


def _reseed_empty_clusters(df: DataFrame, fit: Clustering, k: int) -> Clustering:
    """Drop empty clusters and reseed each at the row farthest from its center, unless all rows match their centers."""
    fit = fit.without_empty()
    for _ in range(2 * k):
        if len(fit.centers) == k:
            break
        distances_df = df.select(
            array_min(center_distances(fit.centers)).alias("gap"), "vector"
        )
        max_distance, vector = distances_df.orderBy(desc("gap"), "vector").first()
        if max_distance < _SAME_VECTOR_TOLERANCE:
            break
        fit = _run_lloyd_from_centers(
            df, np.vstack([fit.centers, vector]), SETTLED_SHARE
        ).without_empty()
    return fit


def _assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's nearest center index. Rounding keeps ties independent of floating-point summation order."""
    return (squared_norms(centers) - 2 * (points @ centers.T)).round(9).argmin(axis=1)


@contextmanager
def _cached(vectors: Vectors, *more: Column) -> Iterator[DataFrame]:
    df = vectors.rows.select("vector", *more).persist()
    try:
        yield df
    finally:
        df.unpersist()
