"""Deduplication, upserts, and selection of the latest row or most frequent value per key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from tarnflow.functions.hashing import row_digest
from tarnflow.operators.joins import LookupTable


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, breaking ties on the remaining columns. Nulls sort lowest.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys cause no skew.
    """
    other_cols = [name for name in rows.columns if name != key and name not in order]
    latest = rows.groupBy(key).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(key, "_latest.*").select(*rows.columns)


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Delete every ``target`` row whose key is in ``updates``, then insert the updates."""
    return (
        LookupTable(updates.select(key).distinct(), key)
        .join(target, "anti")
        .unionByName(updates)
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows from a streaming or batch DataFrame.

    Streaming state stores a digest instead of the full row. Streaming deduplication has no partial aggregation,
    so each task deduplicates locally first; otherwise all duplicates of a row would be shuffled to one task.
    """
    with_digest = rows.withColumn("_digest", row_digest(rows.columns))
    return (
        with_digest.mapInArrow(_deduplicate_batches, with_digest.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value; ties go to the smallest value.

    Unlike ``mode``, this holds one value per group in memory, not all of the group's values.
    """
    return F.min(frequency_sort_key(value, occurrences))["value"]


def frequency_sort_key(value: Column, occurrences: Column) -> Column:
    """Build the struct sort key used by :func:`most_frequent`: count descending, then value ascending."""
    return when(
        value.isNotNull(), struct((-occurrences).alias("rarity"), value.alias("value"))
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["_digest"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)
