"""Numerical routines for a Katz backoff model (Katz, 1987). ``language_model`` applies them to a corpus.

Each n-gram count is reduced by Good-Turing discounting. The mass discounted from a history's n-grams is distributed
to the words never seen after it, in proportion to their probability under the next lower-order history:

    P(w | h) = discounted(c(h w)) / c(h)  if c(h w) > 0
             = weight(h) * P(w | h')      otherwise, where h' is h without its oldest word

The mass discounted from unigrams goes to the unknown word. Discounted counts are integer multiples of 1 / ``UNIT``,
so their sums are exact in any order. N-grams are stored as columns of ids, most recent word first; ``END`` also
pads the start of a text.
"""

from dataclasses import dataclass

import numpy as np

from tarnflow.llm.arrays import (
    GOLDEN,
    changes,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
)
from tarnflow.llm.parcels import Columns
from tarnflow.llm.vocabulary import END, UNKNOWN, Block

UNIT = 2**16
# Counts above this threshold are considered reliable and are exempt from Good-Turing discounting.
MAX_DISCOUNTED_COUNT = 5
# Without a minimum discount, a history with only reliable counts would assign zero probability to unseen words.
MIN_DISCOUNT = 0.01
# Discount used when the counts of counts are too irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5


def good_turing(counts_of_counts: Columns) -> list[int]:
    """Return the Good-Turing discount, scaled by ``UNIT``, for each count from 0 to ``MAX_DISCOUNTED_COUNT`` + 1."""
    freqs = np.array(counts_of_counts[1 : MAX_DISCOUNTED_COUNT + 2], float)
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(all="ignore"):
        cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * freqs[-1] / freqs[0]
        adjusted = ((count + 1) * freqs[1:] / freqs[:-1] - count * cutoff_ratio) / (
            1 - cutoff_ratio
        )
    discounts = np.where(
        (adjusted >= MIN_DISCOUNT) & (adjusted <= count),
        np.maximum(count - adjusted, MIN_DISCOUNT),
        FALLBACK_DISCOUNT,
    )
    return [round(discount * UNIT) for discount in (0, *discounts, MIN_DISCOUNT)]


@dataclass(frozen=True)
class ModelStats:
    """Compact model statistics that are sent to every task.

    Word counts are run-length encoded: the run starting at ``first_ids[i]`` has count ``counts[i]``. N tokens produce
    at most sqrt(2N) runs. The last entry is the first unused id. ``given[n - 1]`` holds the :func:`good_turing`
    discounts for n-grams.
    """

    order: int
    shards: int
    first_ids: list[int]
    counts: list[int]
    given: list[list[int]]

    @property
    def words_by_step(self) -> np.ndarray:
        return np.diff(self.first_ids, append=self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(self.words_by_step @ self.counts)

    @property
    def distinct_tokens(self) -> int:
        return int(self.words_by_step @ np.sign(self.counts))

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        return np.array(self.counts)[np.searchsorted(self.first_ids, ids, "right") - 1]

    def kept(self, width: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts of n-grams of ``width`` words, scaled by ``UNIT``."""
        return counts * UNIT - np.array(self.given[width - 1]).take(counts, mode="clip")

    def shard_of(self, grams: Columns) -> np.ndarray:
        """Assign each n-gram or history to a shard by hashing its last two words."""
        hashes = grams[0].view(np.uint64) * GOLDEN + (
            grams[1].view(np.uint64) if len(grams) > 1 else 0
        )
        return ((mix64(hashes) >> 32) * np.uint64(self.shards) >> 32).view(np.int64)


def ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token."""
    position = expand_ranges(np.zeros_like(block.lengths), block.lengths)
    return [
        np.where(position < lag, END, np.roll(block.ids, lag)) for lag in range(order)
    ]


def aggregate_suffixes(
    grams: Columns, counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group sorted n-grams by their last ``width`` words, returning the distinct suffixes and their total counts."""
    starts, _ = find_runs(*grams[:width])
    return [column[starts] for column in grams[:width]], np.add.reduceat(counts, starts)


def suffix_counts(grams: Columns, counts: np.ndarray, width: int) -> np.ndarray:
    """Return the total count of each sorted n-gram's ``width``-word suffix."""
    starts, sizes = find_runs(*grams[:width])
    return np.repeat(np.add.reduceat(counts, starts), sizes)


def history_terms(
    stats: ModelStats, grams: Columns, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the terms to sum by history for a shard's n-grams: count, discount and discounted lower-order count."""
    width = len(grams)
    lower_discounted = stats.kept(width - 1, _lower_order_counts(stats, grams, counts))
    return [counts, counts * UNIT - stats.kept(width, counts), lower_discounted]


def backoff_weights(
    stats: ModelStats, histories: Columns, terms: Columns
) -> np.ndarray:
    """Compute backoff weights from the summed :func:`history_terms`, so each history's probabilities sum to one."""
    counts, discounts, lower_discounted = terms
    lower_total = _lower_order_counts(stats, histories, counts) * UNIT
    return (discounts / (counts * UNIT)) / (
        (lower_total - lower_discounted) / lower_total
    )


def log_probabilities(
    stats: ModelStats,
    block: Block,
    counts: dict[int, np.ndarray],
    weights: dict[int, np.ndarray],
) -> np.ndarray:
    """Return the log10 probability of each token.

    ``counts[n]`` and ``weights[n]`` have an entry for the n-gram ending at each token, plus a final entry for the
    start of a text. Weights are read only for unseen n-grams.
    """
    prev_indices = np.arange(len(block.ids)) - 1
    prev_indices[lengths_to_offsets(block.lengths)[:-1]] = -1

    def compute_probs(width: int, indices: np.ndarray) -> np.ndarray:
        if width == 1:
            return _unigram_probabilities(stats, block.ids[indices], counts[1][indices])
        history = prev_indices[indices]
        count = counts[width][indices]
        history_count = np.where(history < 0, counts[1][-1], counts[width - 1][history])
        probs = stats.kept(width, count) / UNIT / np.maximum(history_count, 1)
        unseen = count == 0
        if unseen.any():
            probs[unseen] = weights[width - 1][history[unseen]] * compute_probs(
                width - 1, indices[unseen]
            )
        return probs

    return np.log10(compute_probs(stats.order, np.arange(len(block.ids))))


class NgramTrie:
    """A trie over sorted n-grams for looking up n-grams and their lower-order suffixes."""

    def __init__(self, stats: ModelStats, grams: Columns):
        self._ids = stats.first_ids[-1]
        self._levels = []
        nodes = 0
        for column in grams:
            keys = nodes * self._ids + column
            is_new = changes(keys)
            self._levels.append(keys[is_new])
            nodes = np.cumsum(is_new) - 1

    def find(self, grams: Columns) -> list[np.ndarray]:
        """For each width, return each suffix's index among the distinct n-grams of that width, or -1 if not found."""
        indices = [0]
        for keys, column in zip(self._levels, grams):
            lookup_keys = indices[-1] * self._ids + column
            index = np.searchsorted(keys, lookup_keys)
            indices.append(
                np.where(keys.take(index, mode="clip") == lookup_keys, index, -1)
            )
        return indices[1:]


def _lower_order_counts(
    stats: ModelStats, grams: Columns, counts: np.ndarray
) -> np.ndarray | int:
    """Count each sorted n-gram without its oldest word. For n > 2, all contributing n-grams are in the same shard."""
    if len(grams) <= 2:
        return stats.word_counts(grams[0]) if len(grams) == 2 else stats.tokens
    return suffix_counts(grams, counts, len(grams) - 1)


def _unigram_probabilities(
    stats: ModelStats, ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not stats.tokens:
        return np.ones(len(ids))
    total_mass = stats.tokens * UNIT
    unknown_mass = total_mass - int(
        stats.words_by_step @ stats.kept(1, np.array(stats.counts))
    )
    return np.where(ids == UNKNOWN, unknown_mass, stats.kept(1, counts)) / total_mass
