"""Feature extraction for two separate views of a document: text content and page metadata."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from tarnflow.llm.arrays import (
    changes,
    to_list_array,
    slice_batches,
    segment_sums,
    to_byte_buffer,
)
from tarnflow.llm.documents import doc_id, sanitize_text
from tarnflow.llm.words import Words, window_hashes

VIEWS = ("content", "metadata")
WORD_BUCKET_BITS = 6
VALUE_BUCKETS = 64
# Byte classes whose frequencies are used as features: uppercase letters, digits, punctuation and other ASCII symbols.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        sum((byte in members) * (n + 1) for n, members in enumerate(BYTE_CLASSES))
        for byte in range(256)
    ]
)
FEATURE_DIMS = {
    "content": len(BYTE_CLASSES) + 5 + 2**WORD_BUCKET_BITS,
    "metadata": 6 + VALUE_BUCKETS,
}


def extract_view_features(
    docs: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``doc_id`` and one feature array per view. ``metadata_columns`` are treated as categorical."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            value_buckets = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            views = (
                _content_features(batch["text"]),
                _metadata_features(batch["text"], value_buckets),
            )
            row_offsets = np.arange(len(batch) + 1)
            arrays = [
                to_list_array(
                    view.astype(np.float32).ravel(), row_offsets * view.shape[1]
                )
                for view in views
            ]
            yield pa.record_batch([batch["doc_id"], *arrays], ["doc_id", *VIEWS])

    value_buckets = array(
        *(
            pmod(xxhash64(lit(name), name), lit(VALUE_BUCKETS))
            for name in metadata_columns
        )
    )
    input_df = docs.select(
        doc_id(), value_buckets.cast("array<long>").alias("values"), sanitize_text(docs)
    )
    return input_df.mapInArrow(
        featurize, "doc_id long, content array<float>, metadata array<float>"
    )


def to_feature_matrix(features: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Convert one view from the output of :func:`extract_view_features` to a dense matrix."""
    return (
        pa.chunked_array(features[view])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_DIMS[view])
        .astype(float)
    )


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute byte class frequencies, word length and repetition statistics, and hashed word frequencies."""
    words, num_texts = Words.of(texts), len(texts)
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    word_counts = np.maximum(words.counts, 1)
    class_counts = _histograms(
        np.repeat(np.arange(num_texts), sizes),
        _BYTE_TO_CLASS[data],
        num_texts,
        len(BYTE_CLASSES) + 1,
    )[:, 1:]

    def count_duplicate_ngrams(ngram_size: int) -> np.ndarray:
        starts, hashes = window_hashes(words.hashes, words.rows, ngram_size)
        keys = np.sort(words.rows[starts] << 47 | (hashes >> 17).view(np.int64))
        return np.bincount(keys[~changes(keys)] >> 47, minlength=num_texts)

    word_stat_totals = [
        segment_sums(words.lengths.clip(max=20), words.offsets) / 10,
        segment_sums(words.lengths <= 3, words.offsets),
        segment_sums(~changes(words.hashes, words.rows), words.offsets),
        count_duplicate_ngrams(1),
        count_duplicate_ngrams(3),
    ]
    buckets = (words.hashes >> (64 - WORD_BUCKET_BITS)).view(np.int64)
    frequencies = (
        _histograms(words.rows, buckets, num_texts, 2**WORD_BUCKET_BITS)
        / word_counts[:, None]
    )
    statistics = np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            *(total / word_counts for total in word_stat_totals),
        ]
    )
    # Scale up the few summary statistics so that regularization penalizes them less than the many word features.
    return np.hstack([8 * statistics, np.sqrt(frequencies)])


def _metadata_features(texts: pa.Array, value_buckets: np.ndarray) -> np.ndarray:
    """Compute page size, line count, compression ratio and hashed categorical features, without using any words."""
    data, offsets = to_byte_buffer(texts)
    sizes, codec = np.diff(offsets), pa.Codec("zstd")
    line_counts = 1 + np.diff(np.searchsorted(np.flatnonzero(data == 0x0A), offsets))
    compression_ratios = np.array(
        [len(codec.compress(text)) for text in np.split(data, offsets[1:-1])]
    ) / (sizes + 16)
    layout = [
        np.log1p(sizes),
        20 / np.sqrt(sizes + 25),
        np.log(line_counts),
        2 / line_counts,
        8 * compression_ratios,
        4 * np.log(compression_ratios),
    ]
    row_indices = np.repeat(np.arange(len(texts)), value_buckets.shape[1])
    return np.column_stack(
        [
            *layout,
            _histograms(row_indices, value_buckets.ravel(), len(texts), VALUE_BUCKETS),
        ]
    )


def _histograms(
    row_indices: np.ndarray, buckets: np.ndarray, num_rows: int, num_buckets: int
) -> np.ndarray:
    return np.bincount(
        row_indices * num_buckets + buckets, minlength=num_rows * num_buckets
    ).reshape(num_rows, num_buckets)
