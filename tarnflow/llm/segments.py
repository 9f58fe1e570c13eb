"""Split texts into segments that can be sharded while keeping identical windows co-located.

A window is a substring with a fixed number of bytes. Its anchor is the minimum hash of its substrings of a given
shorter length, so identical windows always share an anchor and adjacent windows usually do. A segment is a run of
windows with the same anchor (winnowing: Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct

from tarnflow.llm.arrays import (
    MIX_A,
    MIX_B,
    changes,
    sliding_view,
    find_runs,
    slice_batches,
    to_byte_buffer,
)
from tarnflow.llm.documents import DOC_KEY, DOC_KEY_SCHEMA

# Segments that match on these columns have identical bytes.
CONTENT_KEY = ["anchor", "digest"]
# Windows hashed per chunk, sized to fit the CPU cache. Also the maximum number of windows in a segment.
CHUNK_BYTES = 2**15


def find_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Segment the keyed texts in the binary ``data`` column. Each window of ``length`` bytes is in one segment.

    ``recurs`` is true if the anchor occurs at several positions within the segment, as in periodic text.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            data, offsets = to_byte_buffer(batch["data"])
            chunk_starts = range(0, len(data) - length + 1, CHUNK_BYTES)
            if not chunk_starts:
                continue
            chunks = [
                _segment_chunk(chunk_start, data, offsets, length, anchor_length)
                for chunk_start in chunk_starts
            ]
            rows, starts, window_counts, anchors, recurs = map(
                np.concatenate, zip(*chunks)
            )
            contents = _iter_span_bytes(data, starts, window_counts + length - 1)
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(rows)
            )
            columns = [
                starts - offsets[rows],
                window_counts,
                anchors.view(np.int64),
                digests.view(np.int64),
                recurs,
            ]
            names = [*DOC_KEY, "start", "windows", *CONTENT_KEY, "recurs"]
            yield pa.record_batch([*batch.select(DOC_KEY).take(rows), *columns], names)

    return texts.mapInArrow(
        segment_batches,
        f"{DOC_KEY_SCHEMA}, start long, windows long, anchor long, digest long, recurs boolean",
    )


def with_segment_bytes(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Replace each segment's document key and ``start`` with a ``data`` column containing its bytes."""
    passthrough = segments.drop(*DOC_KEY, "start")
    segments_by_doc = segments.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", *passthrough.columns)).alias("wanted")
    )
    names = passthrough.columns

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            data, offsets = to_byte_buffer(batch["data"])
            exploded = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], pc.list_value_length(batch["wanted"]))
                + exploded["start"].to_numpy()
            )
            contents = _iter_span_bytes(
                data, starts, exploded["windows"].to_numpy() + length - 1
            )
            yield exploded.select(names).append_column(
                "data", pa.array(contents, pa.binary())
            )

    schema = passthrough.withColumn("data", lit(b"")).schema.toNullable()
    return (
        texts.dropDuplicates(DOC_KEY)
        .join(segments_by_doc, DOC_KEY)
        .mapInArrow(extract_bytes, schema)
    )


def _iter_span_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    buffer = data.tobytes()
    return (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _segment_chunk(
    chunk_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count, anchor and ``recurs`` flag of each segment in a chunk."""
    hashes = _substring_hashes(
        data[chunk_start : chunk_start + CHUNK_BYTES + length - 1], anchor_length
    )
    position_mask = np.uint64(2 ** (CHUNK_BYTES + length).bit_length() - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minimum(packed, length - anchor_length + 1)

    text_bounds = np.concatenate([offsets, offsets - length + 1]) - chunk_start
    is_start = changes(minima)
    is_start[text_bounds[(text_bounds > 0) & (text_bounds < len(minima))]] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(minima))
    rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
    in_bounds = chunk_start + starts + length <= offsets[rows + 1]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    rows = rows[in_bounds]

    anchors = hashes[minima[starts] & position_mask]
    first, occurrences = find_runs(rows, anchors)
    return (
        rows[first],
        chunk_start + starts[first],
        np.add.reduceat(window_counts, first),
        anchors[first],
        occurrences > 1,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, doubling the hashed length at each step."""
    hashes, hashed_length = (
        (sliding_view(data, "<u8")[:-7].copy(), 8)
        if length >= 8
        else (data.astype(np.uint64), 1)
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        mixed = hashes[:-step] * MIX_A
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
        hashed_length = hashed_length + step
    return hashes * MIX_B


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
