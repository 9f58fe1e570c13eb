"""Greedy k-means++ seeding (Arthur and Vassilvitskii, 2007) over all rows, for multiple restarts at once.

Each new center is the best of a few candidates, sampled with probability proportional to their squared distance from
the nearest existing center. Weighted sampling gives every row a key, an exponential variate divided by that squared
distance, and selects the smallest key. Each task samples its own partition, and only the local minima are merged. One
pass both computes each candidate's cost and samples the candidates that would follow it, so k centers take k + 1 passes.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from tarnflow.operators.vectors import squared_norms, aggregate_vector_batches

NUM_CANDIDATES = 4
# Costs equal to this many digits are treated as ties, so results do not depend on floating-point summation order.
COST_DIGITS = 9


def seed_centers(rows: DataFrame, k: int, num_restarts: int) -> list[np.ndarray]:
    """Select ``k`` initial centers per restart. Any prefix of them is a valid seeding for a smaller k.

    ``rows`` must have a ``vector`` column and a ``lot`` column holding a fixed random number between 0 and 1.
    Centers may repeat if there are few distinct vectors.
    """
    rows = rows.select(array_append("vector", col("lot")).alias("vector"))
    _, candidates = _sample_candidates(rows, [[None]] * num_restarts, 0)
    options = [[samples[0, :1]] for samples in candidates]
    for turn in range(1, k + 1):
        costs, candidates = _sample_candidates(rows, options, turn)
        best_indices = [argmin_cost(restart_costs) for restart_costs in costs]
        best_centers = [center_sets[i] for center_sets, i in zip(options, best_indices)]
        options = [
            [np.vstack([centers, candidate]) for candidate in samples[i]]
            for centers, samples, i in zip(best_centers, candidates, best_indices)
        ]
    return best_centers


def argmin_cost(costs: np.ndarray) -> int:
    """Return the index of the first cost within tolerance of the minimum."""
    return int(np.argmax(costs <= costs.min() + 10.0**-COST_DIGITS * (1 + costs.min())))


def _sample_candidates(
    rows: DataFrame, options: list[list[np.ndarray | None]], turn: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total cost and next candidates for each center set in ``options``, indexed by restart and set."""
    entries = len(options) * len(options[0]) * NUM_CANDIDATES
    results = aggregate_vector_batches(
        rows,
        partial(_sample_batch_candidates, options, turn),
        partial(_merge_candidates, entries),
    )
    results = results.reshape(len(options), len(options[0]), NUM_CANDIDATES, -1)
    return results[:, :, 0, 0], results[:, :, :, 2:]


def _sample_batch_candidates(
    options: list[list[np.ndarray | None]], turn: int, batch: np.ndarray
) -> np.ndarray:
    """Return the batch cost, minimum sampling key and selected vector for each draw, as a flat array."""
    points = batch[:, :-1]
    sq_norms = squared_norms(batch[:, :-1])
    results = []
    for restart, center_sets in enumerate(options):
        variates = _exponential_draws(batch[:, -1], turn, restart)
        for centers in center_sets:
            costs = np.ones(len(points))
            if centers is not None:
                costs = sq_norms + (
                    squared_norms(centers)[:, None] - 2 * centers @ points.T
                ).min(axis=0)
            sampling_keys = variates / np.maximum(costs.round(COST_DIGITS), 1e-30)
            candidates = points[sampling_keys.argmin(axis=1)]
            results.append(
                np.column_stack(
                    [
                        [costs.sum()] * NUM_CANDIDATES,
                        sampling_keys.min(axis=1),
                        candidates,
                    ]
                )
            )
    return np.concatenate(results).ravel()


def _merge_candidates(entries: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    one = one.reshape(entries, -1)
    other = other.reshape(entries, -1)
    merged = np.where(one[:, 1:2] <= other[:, 1:2], one, other)
    merged[:, 0] = one[:, 0] + other[:, 0]
    return merged.ravel()


def _exponential_draws(row_seeds: np.ndarray, turn: int, restart: int) -> np.ndarray:
    """Generate an exponential variate for each draw and row by multiplicative hashing of the row's seed."""
    multiplier_a, multiplier_b = (
        np.random.default_rng([turn, restart]).integers(
            0, 2**64, (2, NUM_CANDIDATES, 1), np.uint64
        )
        | 1
    )
    hashes = (row_seeds * 2.0**53).astype(np.uint64) * multiplier_a
    hashes = (hashes ^ hashes >> 32) * multiplier_b
    return -np.log(((hashes >> 11) + 1) * 2.0**-53)
