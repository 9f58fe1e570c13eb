"""A Bloom filter built from a Spark column of hashes, with vectorized membership tests for use in tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# The filter allocates one 64-bit word per hash, capped at 32 MiB. Beyond the cap, the false positive rate rises.
MOST_WORDS = 2**22
# Bit offsets into a hash. The low bits select a word, and the six bits at each offset select a bit in that word.
MAX_WORDS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_items: int) -> "BloomFilter":
        """Build a filter from the well-mixed 64-bit hashes in ``column``, sized for about ``expected_items``."""
        words = np.zeros(min(MOST_WORDS, 2 ** expected_items.bit_length()), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in MAX_WORDS
        )
        word_masks = (
            df.groupBy(col(column).bitwiseAND(len(words) - 1))
            .agg(bit_or(expr(mask_sql)))
            .toArrow()
        )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        words = self.words[hashes.view(np.int64) & (len(self.words) - 1)]
        matches = np.zeros(len(hashes), bool)
        candidates = slice(None)
        for shift in MAX_WORDS:
            matches[candidates] = (
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1
            )
            candidates = np.flatnonzero(matches)
        return matches
