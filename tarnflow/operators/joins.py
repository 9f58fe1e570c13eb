"""Joins that handle skewed keys."""

import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from tarnflow.functions.numbers import coalesce_zero
from tarnflow.session import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01
# Keys per Bloom filter row, and the cap on filter rows. Past the cap, the false positive rate rises.
KEYS_PER_FILTER_ROW = 32
MOST_FILTER_ROWS = 2**19
# Each filter row has one word per offset. The six bits of a key's hash at that offset select a bit in the word.
_BIT_OFFSETS = (28, 34, 40, 46, 52, 58)


class LookupTable:
    """A checkpointed lookup table with one row per key, for joining to skewed tables.

    The table is broadcast if its measured size allows. Otherwise, rows with the ``HOT_KEYS`` most
    frequent keys are broadcast-joined to their lookup rows. Rows ruled out by a Bloom filter of the
    lookup keys take the same path, since they have no match. Only the remaining rows are shuffled.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = keys
        total_bytes = coalesce_zero(F.sum(_estimate_row_bytes(rows.schema)))
        self.rows, metrics = checkpoint_with_metrics(
            rows, bytes=total_bytes, keys=count("*")
        )
        self.is_small = metrics["bytes"] <= BROADCAST_BYTES
        self._filter_rows = min(
            metrics["keys"] // KEYS_PER_FILTER_ROW + 1, MOST_FILTER_ROWS
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup using null-safe equality. ``how`` is inner, left, semi or anti.

        ``rows`` may be scanned more than once, so it should come from a table or a checkpoint.
        """
        if self.is_small:
            return null_safe_join(rows, broadcast(self.rows), self.keys, how)
        # The sample only selects each key's join strategy; both strategies are exact.
        sample_df = rows.select(*self.keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        key_counts_df = (
            sample_df.groupBy(*self.keys)
            .agg(count("*").alias("_rows"))
            .orderBy(desc("_rows"))
        )
        hot_keys_df = broadcast(checkpoint(key_counts_df.limit(HOT_KEYS)))
        hot_lookup_df = null_safe_join(self.rows, hot_keys_df, self.keys, "semi")
        flagged_df = null_safe_join(
            self._screened(rows), hot_keys_df, self.keys, "left"
        )
        needs_shuffle = col("_may_match") & isnull("_rows")
        map_side_df, shuffle_df = (
            flagged_df.where(condition).drop("_may_match", "_rows")
            for condition in (~needs_shuffle, needs_shuffle)
        )
        broadcast_joined_df = null_safe_join(
            map_side_df, broadcast(hot_lookup_df), self.keys, how
        )
        return broadcast_joined_df.unionByName(
            null_safe_join(shuffle_df, self.rows.hint("merge"), self.keys, how)
        )

    def _screened(self, rows: DataFrame) -> DataFrame:
        """Add a ``_may_match`` Bloom filter flag, which has few false positives and no false negatives."""
        lookup_schema, input_schema = (
            df.select(*self.keys).schema.simpleString() for df in (self.rows, rows)
        )
        if lookup_schema != input_schema or " collate " in lookup_schema:
            # Keys with mismatched types or a collation can compare equal but hash differently.
            return rows.withColumn("_may_match", lit(True))
        slot, masks = self._filter_bits()
        all_bits_set = reduce(
            operator.and_,
            [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()],
        )
        joined_df = rows.join(broadcast(self._filter), slot == col("_slot"), "left")
        return joined_df.withColumn(
            "_may_match", coalesce(all_bits_set, lit(False))
        ).drop("_slot", *masks)

    @cached_property
    def _filter(self) -> DataFrame:
        slot, masks = self._filter_bits()
        words = [bit_or(mask).alias(word) for word, mask in masks.items()]
        return checkpoint(self.rows.groupBy(slot.alias("_slot")).agg(*words))

    def _filter_bits(self) -> tuple[Column, dict[str, Column]]:
        """Return a key's Bloom filter row index and its bit mask for each word in that row."""
        key_hash = xxhash64(*self.keys)
        one = lit(1).cast("bigint")
        bit_positions = {
            f"_word_{offset}": shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in _BIT_OFFSETS
        }
        masks = {
            word: call_function("shiftleft", one, position)
            for word, position in bit_positions.items()
        }
        return pmod(key_hash, lit(self._filter_rows)), masks


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size from its values rather than from optimizer statistics."""
    row_bytes = lit(ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce_zero(octet_length(col(field.name).cast("string")))
    return row_bytes
