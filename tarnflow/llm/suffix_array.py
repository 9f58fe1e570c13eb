"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

The sample suffixes, which start at positions in the cover, are ranked first. The rest are then sorted one bucket
at a time by their first ``PERIOD`` bytes only. For any two suffixes, some shift of less than ``PERIOD`` bytes puts
both in the sample, so remaining ties are broken by comparing two ranks.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tarnflow.llm.arrays import changes, sliding_view, find_runs

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BUCKET_SUFFIXES = 8192
SAMPLES_PER_SPLITTER = 32

_COVERED_AT_SHIFT = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that puts both in the cover.
_COMMON_COVER_SHIFT = (_COVERED_AT_SHIFT[:, None] & _COVERED_AT_SHIFT).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of ``data``, materializing their prefixes one bucket at a time."""

    def __init__(self, data: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        self._bucket_suffixes = bucket_suffixes
        self._heads = sliding_view(data, f"S{PERIOD}")
        self._first_eight = sliding_view(data, ">u8")
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(np.searchsorted(sample, len(data)), np.int64)
        self._rank(sample[: len(self._ranks)])

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for ``starts`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        for bucket, is_first in self._by_heads(starts):
            tied_indices = np.flatnonzero(_is_tied(is_first))
            while len(tied_indices):
                tied_indices = _refine_ties(
                    bucket, is_first, tied_indices, self._side_of_pivot
                )
            yield bucket

    def _by_heads(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket sorted by ``PERIOD``-byte prefix, with a mask of the first suffix in each tie group."""
        keys = self._first_eight[starts].astype(np.uint64)
        sample = np.sort(keys[:: max(1, self._bucket_suffixes // SAMPLES_PER_SPLITTER)])
        splitters = sample[SAMPLES_PER_SPLITTER::SAMPLES_PER_SPLITTER]
        bucket_ids = np.searchsorted(splitters, keys).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in np.split(
            starts[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids))[:-1],
        ):
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], changes(prefixes[order])

    def _rank(self, sample: np.ndarray) -> None:
        """Rank the sample suffixes by prefix doubling. Shifts by a multiple of ``PERIOD`` stay within the cover."""
        order, is_first = map(np.concatenate, zip(*self._by_heads(sample)))
        indices, depth = np.arange(len(order)), PERIOD
        tied = indices[_is_tied(is_first)]
        while len(indices):
            self._ranks[_sample_index(order[indices])] = np.maximum.accumulate(
                indices * is_first[indices]
            )
            indices = tied
            tied = _refine_ties(
                order, is_first, tied, lambda starts, _: self._rank_at(starts + depth)
            )
            depth *= 2

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ranks past the end are negative, so a suffix sorts before longer ones it prefixes."""
        remaining = len(self._heads) - positions
        return np.where(
            remaining > 0,
            self._ranks.take(_sample_index(positions), mode="clip"),
            remaining - 1,
        )

    def _side_of_pivot(self, starts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Compare each suffix with the quicksort pivot in the middle of its tie group, returning -1, 0 or 1."""
        group_starts, sizes = find_runs(group_ids)
        pivots = starts[group_starts + sizes // 2][group_ids]
        shifts = _COMMON_COVER_SHIFT[starts % PERIOD, pivots % PERIOD]
        return np.sign(self._rank_at(starts + shifts) - self._rank_at(pivots + shifts))


def _refine_ties(
    order: np.ndarray,
    is_first: np.ndarray,
    indices: np.ndarray,
    key: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sort and split the tie groups at ``indices`` by ``key(starts, group_ids)``; return the indices still tied."""
    starts = order[indices]
    group_ids = np.cumsum(is_first[indices]) - 1
    keys = (group_ids << 34) + key(starts, group_ids)
    permutation = np.argsort(keys)
    order[indices], is_first[indices] = starts[permutation], changes(keys[permutation])
    return indices[_is_tied(is_first[indices])]


def _is_tied(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
