"""Exact weighted Jaccard similarity checks on texts represented as multisets of shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tarnflow.llm.arrays import lengths_to_offsets, slice_batches, segment_sums
from tarnflow.llm.bag_minhash import Bags

# Prevents rounding error from rejecting a similarity exactly at the threshold.
FLOAT_TOLERANCE = 1e-12


def link_tile(tile: pa.Table, shingle_size: int, threshold: float) -> pa.Table:
    """Return edges (``label``, ``other``) connecting all texts in a tile that share a bucket and meet the threshold.

    Texts with the same ``label`` are known to be connected. Pairs that are already connected are skipped,
    so a tile yields fewer edges than it has texts.
    """
    bags = Bags.of(tile["text"].combine_chunks(), shingle_size)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    labels, initial_classes = np.unique(tile["label"].to_numpy(), return_inverse=True)
    _, shingle_ids, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    sizes = bags.sizes
    max_overlap = segment_sums(
        bags.weights * (doc_freqs[shingle_ids] > 1), bags.offsets
    )

    def meets_threshold(
        overlap: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return overlap >= (threshold - FLOAT_TOLERANCE) * (
            sizes[row] + sizes[others] - overlap
        )

    classes = initial_classes.copy()
    row_weights = np.zeros(len(doc_freqs), np.int64)
    candidates = np.flatnonzero(max_overlap >= (threshold - FLOAT_TOLERANCE) * sizes)
    # Start with the texts that have the fewest unshared shingles, since they connect the most others.
    candidates = candidates[np.argsort((sizes - max_overlap)[candidates])]
    for i, row in enumerate(candidates):
        others = candidates[i + 1 :]
        others = others[classes[others] != classes[row]]
        others = others[
            meets_threshold(
                np.minimum(max_overlap[row], max_overlap[others]), row, others
            )
        ]
        others = others[(buckets[others] == buckets[row]).any(axis=1)]
        if not len(others):
            continue
        row_slice, (entries, counts) = slice(
            *bags.offsets[row : row + 2]
        ), bags.entries(others)
        row_weights[shingle_ids[row_slice]] = bags.weights[row_slice]
        overlap = segment_sums(
            np.minimum(row_weights[shingle_ids[entries]], bags.weights[entries]),
            lengths_to_offsets(counts),
        )
        row_weights[shingle_ids[row_slice]] = 0
        classes[
            np.isin(classes, classes[others[meets_threshold(overlap, row, others)]])
        ] = classes[row]
    sources, targets = np.unique(
        np.stack([initial_classes, classes])[:, initial_classes != classes], axis=1
    )
    return pa.table({"label": labels[sources], "other": labels[targets]})


def find_unmatchable_nodes(
    texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return the ``node`` of each text with too many unshared shingles to meet the threshold with any other text."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"], shingle_size)
            row_indices = np.repeat(np.arange(len(batch)), np.diff(bags.offsets))
            columns = [
                batch["node"].take(row_indices),
                bags.shingles.view(np.int64),
                bags.weights / bags.sizes[row_indices],
            ]
            yield pa.record_batch(columns, ["node", "shingle", "share"])

    shingles = texts.select("node", "text").mapInArrow(
        explode_shingles, "node long, shingle long, share double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*"), F.min("node"), F.min("share")
    )
    unshared = shingle_stats.toDF("shingle", "holders", "node", "share").where(
        "holders = 1"
    )
    # The tolerance allows for rounding error in the summed fractions.
    is_unmatchable = col("share") > 1 - threshold + 1e-6
    return (
        unshared.groupBy("node")
        .agg(F.sum("share").alias("share"))
        .where(is_unmatchable)
        .select("node")
    )
