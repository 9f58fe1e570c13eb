"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Each shingle's weight axis is split into integer levels, and each level generates points in time as a unit-rate
Poisson process. Each point is assigned to a random signature register. A bag accepts the points from levels up to
the shingle's weight, and each register stores the minimum arrival time. Two bags therefore match in a register with
probability equal to their weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

Levels are never iterated individually. They form a hierarchy of nodes (0, 1], (1, 2], (2, 4], (4, 8] and so on,
each simulated as a single process whose points are assigned to a level within the node. Nodes above the weight are
skipped, and the others stop once no later point can update a register.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarnflow.llm.arrays import GOLDEN, mix64, expand_ranges, find_runs, segment_sums
from tarnflow.llm.words import Words, window_hashes

# The remaining 16 bits of a sort key hold the row index, which limits a batch to 65,536 texts.
SHINGLE_BITS = 48
# The first pass runs until the expected number of empty registers per bag is exp(-FILL_MARGIN).
FILL_MARGIN = 2.5


@dataclass
class Bags:
    """Sorted distinct shingles and their counts for each text, delimited by consecutive ``offsets``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
        words = Words.of(texts)
        starts, hashes = window_hashes(words.hashes, words.rows, width)
        chunks = [(words.rows[starts], hashes)]
        for length in range(1, width):
            short_rows = np.flatnonzero(words.counts == length)
            word_indices = expand_ranges(
                words.offsets[short_rows], words.counts[short_rows]
            )
            chunks.append(
                (
                    short_rows,
                    window_hashes(
                        words.hashes[word_indices], words.rows[word_indices], length
                    )[1],
                )
            )
        rows, hashes = map(np.concatenate, zip(*chunks))
        keys = np.sort(
            rows.astype(np.uint64) << SHINGLE_BITS | hashes >> (64 - SHINGLE_BITS)
        )
        run_starts, weights = find_runs(keys)
        keys = keys[run_starts]
        offsets = np.searchsorted(
            (keys >> SHINGLE_BITS).view(np.int64), np.arange(len(texts) + 1)
        )
        return cls(keys & np.uint64(2**SHINGLE_BITS - 1), weights, offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return segment_sums(self.weights, self.offsets)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle indices of the given bags and the number of distinct shingles in each."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        return expand_ranges(self.offsets[rows], counts), counts


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Return the minimum arrival time for each bag and register, or infinity for an empty bag."""
    sizes = bags.sizes
    signatures = np.full((len(sizes), num_registers), np.inf)
    horizons = (
        num_registers * (np.log(num_registers) + FILL_MARGIN) / np.maximum(sizes, 1)
    )
    pending = np.flatnonzero(sizes)
    while len(pending):
        indices, counts = bags.entries(pending)
        _run_poisson_processes(
            signatures,
            horizons,
            np.repeat(pending, counts),
            bags.shingles[indices],
            bags.weights[indices],
        )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        horizons *= 2
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for register in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN + register)
    return keys.view(np.int64)


def _run_poisson_processes(
    signatures: np.ndarray,
    horizons: np.ndarray,
    rows: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Update ``signatures`` with all points up to each bag's time horizon. Points depend only on shingle and node."""
    rows, states, rates, coverage = _expand_weight_nodes(rows, shingles, weights)
    num_registers = signatures.shape[1]
    elapsed = np.zeros(len(rows))
    num_draws = 1.0
    while len(rows):
        # Few processes stay active for long, so draw progressively more points per iteration.
        states = (
            states
            + (np.arange(1, int(num_draws) + 1, dtype=np.uint64) * GOLDEN)[:, None]
        )
        random_bits = mix64(states)
        gaps = -np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53) / rates
        times = elapsed + (gaps.cumsum(axis=0) if len(gaps) > 1 else gaps)
        within_horizon = times < horizons[rows]
        points = np.flatnonzero(within_horizon)
        process = points % len(rows) if len(gaps) > 1 else points
        level, register = (
            (mix64(random_bits.ravel()[points]).view(np.uint32) * 2.0**-32)
            .reshape(-1, 2)
            .T
        )
        cells = rows[process] * num_registers + (register * num_registers).astype(
            np.int64
        )
        np.minimum.at(
            signatures.ravel(),
            cells,
            np.where(level < coverage[process], times.ravel()[points], np.inf),
        )
        active = np.flatnonzero(within_horizon[-1])
        rows = rows[active]
        states = states[-1][active]
        rates = rates[active]
        coverage = coverage[active]
        elapsed = times[-1][active]
        num_draws *= 1.2


def _expand_weight_nodes(
    rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed, rate and covered fraction of each node that starts below a shingle's weight."""
    nodes, low, high = [], 0, 1
    while len(rows):
        seeds = mix64(shingles | np.uint64(len(nodes) << SHINGLE_BITS))
        nodes.append(
            (
                rows,
                seeds,
                np.full(len(rows), float(high - low)),
                (weights - low) / (high - low),
            )
        )
        active = np.flatnonzero(weights > high)
        rows = rows[active]
        shingles = shingles[active]
        weights = weights[active]
        low = high
        high = 2 * high
    return tuple(map(np.concatenate, zip(*nodes)))
