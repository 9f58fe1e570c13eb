"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A corpus-wide suffix array would shuffle many bytes for each byte of text. Instead, texts are split into segments
and partitioned into small shards so that identical windows are co-located (see ``segments``). Each shard's
suffix array is built blockwise (see ``suffix_array``), and identical windows are adjacent in it.

Three optimizations keep shards small without missing a repeat. Segments whose anchor is unique in the corpus
cannot match and are filtered out. Identical segments are shuffled once, with a count. Skewed anchors are salted
across several shards, whose distinct windows are compared in a second pass that uses whole windows as anchors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarnflow.llm.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    sliding_view,
    expand_ranges,
    find_runs,
    to_byte_buffer,
)
from tarnflow.llm.documents import DOC_KEY, doc_id, key_columns, sanitize_text
from tarnflow.llm.segments import CONTENT_KEY, find_segments, with_segment_bytes
from tarnflow.llm.suffix_array import SuffixSorter
from tarnflow.llm.workspace import Workspace, shard_count
from tarnflow.session import checkpoint

DEFAULT_REPEAT_BYTES = 200
MIN_REPEAT_BYTES = 8
SHARD_BYTES = 2**21
# Salt an anchor if its segments would fill more than this fraction of a shard.
ANCHOR_FRACTION = 0.25
_RUN_SCHEMA = "anchor long, digest long, copies long, at long, run long, witness binary"


def find_repeats(
    docs: DataFrame, length: int = DEFAULT_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` (start, end) and remaining bytes (``kept``).

    A byte of the UTF-8 text is repeated if it lies in a substring of ``length`` bytes that also occurs elsewhere,
    in the same document or another. All occurrences are removed, and substrings never cross document boundaries.
    Spans are maximal. ``shard_bytes`` sets how much text a task sorts at a time and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Each row is a separate document
    regardless of its id, so duplicate rows all lose their text. Long texts are not truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    annotated = _with_repeats(docs, doc_id(), length, shard_bytes)
    deduped = annotated.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        _remove_spans(whole_characters=False),
    )
    return deduped.select("doc_id", "n_bytes", "cut.*")


def remove_repeats(
    docs: DataFrame, length: int = DEFAULT_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all other columns.

    Characters that only partly overlap a span are kept. Documents that lose all their text are dropped; documents
    without repeats, including those with null or empty text, are unchanged.
    """
    annotated = _with_repeats(docs, struct("*").alias("row"), length, shard_bytes)
    deduped = annotated.select(
        "row",
        isnull("repeats").alias("untouched"),
        _remove_spans(whole_characters=True),
    )
    text = when(col("untouched"), col("row.text")).otherwise(
        col("cut.kept").cast("string")
    )
    remaining = deduped.where(col("untouched") | (F.length("cut.kept") > 0))
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_repeats(
    docs: DataFrame, passthrough: Column, length: int, shard_bytes: int
) -> DataFrame:
    """Return each row's bytes (``data``) and sorted, possibly overlapping spans (``repeats``, null if none)."""
    if length < MIN_REPEAT_BYTES:
        raise ValueError(f"a repeat must be at least {MIN_REPEAT_BYTES} bytes long")
    texts = docs.select(
        *key_columns(), sanitize_text(docs).cast("binary").alias("data"), passthrough
    )
    with Workspace(docs.sparkSession) as workspace:
        repeated = _find_repeated_windows(
            workspace, texts.select(*DOC_KEY, "data"), length, length // 4, shard_bytes
        )
        span = struct(
            "start", (col("start") + col("windows") + length - 1).alias("end")
        )
        repeats = checkpoint(
            repeated.groupBy(*DOC_KEY).agg(
                sort_array(collect_set(span)).alias("repeats")
            )
        )
    return texts.join(repeats.hint("merge"), DOC_KEY, "left")


def _find_repeated_windows(
    workspace: Workspace,
    texts: DataFrame,
    length: int,
    anchor_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each run of repeated windows as a document key, ``start`` offset and number of ``windows``."""
    segments = workspace.save(find_segments(texts, length, anchor_bytes))
    anchor_stats = segments.groupBy("anchor").agg(
        (F.count("*") + count_if("recurs")).alias("places"),
        F.sum(col("windows") + length).alias("bytes"),
    )
    num_salts = (
        ceil(col("bytes") / (ANCHOR_FRACTION * shard_bytes))
        if anchor_bytes < length
        else lit(1)
    )
    repeated_anchors = workspace.save(
        anchor_stats.where("places > 1").select("anchor", num_salts.alias("parts"))
    )
    candidates = workspace.save(
        segments.drop("recurs").join(repeated_anchors, "anchor")
    )
    workspace.drop(segments, repeated_anchors)

    distinct = candidates.groupBy(*CONTENT_KEY, "windows", "parts").agg(
        F.count("*").alias("copies"), F.min(struct(*DOC_KEY, "start")).alias("first")
    )
    distinct = workspace.save(
        with_segment_bytes(distinct.select("*", "first.*").drop("first"), texts, length)
    )
    total_bytes, any_salted = distinct.agg(
        F.sum(col("windows") + length), F.max("parts") > 1
    ).first()

    salted_key = xxhash64("anchor", pmod("digest", "parts"))
    shards = distinct.withColumn(
        "shard",
        pmod(salted_key, lit(shard_count(workspace.spark, total_bytes, shard_bytes))),
    )
    results = workspace.save(
        shards.groupBy("shard").applyInArrow(
            lambda rows: _search_shard(rows, length), _RUN_SCHEMA
        )
    )
    matches = results.where("witness IS NULL").select(*CONTENT_KEY, "at", "run")
    if any_salted:
        representatives = results.where("witness IS NOT NULL")
        second_pass_texts = representatives.select(*CONTENT_KEY, "witness").toDF(
            *DOC_KEY, "data"
        )
        cross_shard = _find_repeated_windows(
            workspace, second_pass_texts, length, length, shard_bytes
        ).toDF(*CONTENT_KEY, "start", "windows")
        # Segments with duplicates were already marked as fully repeated in the first pass.
        cross_shard = cross_shard.join(representatives.where("copies = 1"), CONTENT_KEY)
        matches = matches.union(
            cross_shard.select(*CONTENT_KEY, col("at") + col("start"), "windows")
        )
    occurrences = candidates.join(matches, CONTENT_KEY)
    return occurrences.select(
        *DOC_KEY, (col("start") + col("at")).alias("start"), col("run").alias("windows")
    )


def _search_shard(segments: pa.Table, length: int) -> pa.Table:
    """Scan the shard's suffix array and return the runs of windows that occur at least twice.

    For salted anchors, extra rows hold in ``witness`` the text covering one representative of each distinct window.
    """
    data, offsets = to_byte_buffer(segments["data"].combine_chunks())
    copies = np.repeat(
        np.minimum(segments["copies"].to_numpy(), 2).astype(np.uint8), np.diff(offsets)
    )
    windows, (is_repeated, is_representative) = sliding_view(
        data, f"S{length}"
    ), np.zeros((2, len(data)), bool)
    for suffixes in SuffixSorter(data).buckets(
        expand_ranges(offsets[:-1], segments["windows"].to_numpy())
    ):
        interval_starts, sizes = find_runs(windows[suffixes])
        is_repeated[suffixes] = np.repeat(sizes, sizes) * copies[suffixes] > 1
        is_representative[np.minimum.reduceat(suffixes, interval_starts)] = True

    def build_run_table(
        starts: np.ndarray, sizes: np.ndarray, representatives: pa.Array
    ) -> pa.Table:
        rows = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            *segments.select([*CONTENT_KEY, "copies"]).take(rows),
            starts - offsets[rows],
            sizes,
            representatives,
        ]
        return pa.table(columns, [*CONTENT_KEY, "copies", "at", "run", "witness"])

    starts, sizes = find_runs(is_repeated)
    starts, sizes = starts[is_repeated[starts]], sizes[is_repeated[starts]]
    second_pass_starts = np.flatnonzero(
        is_representative
        & np.repeat(segments["parts"].to_numpy() > 1, np.diff(offsets))
    )
    first, count = find_runs(np.searchsorted(offsets, second_pass_starts, "right"))
    low = second_pass_starts[first]
    high = second_pass_starts[first + count - 1]
    texts = pa.array(
        [data[start:end].tobytes() for start, end in zip(low, high + length)],
        pa.binary(),
    )
    repeats = build_run_table(starts, sizes, pa.nulls(len(starts), pa.binary()))
    return pa.concat_tables([repeats, build_run_table(low, high - low + 1, texts)])


def _remove_spans(whole_characters: bool) -> Column:
    @arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _remove_spans_batch(texts, repeats, whole_characters)

    return remove_spans_udf("data", "repeats").alias("cut")


def _remove_spans_batch(
    texts: pa.Array, repeats: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    data, offsets = to_byte_buffer(texts)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(repeats).fill_null(0))
    starts, ends = (
        bound.to_numpy() + offsets[rows] for bound in repeats.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_new_span = changes(rows) | (starts > np.roll(ends, 1))
    rows, starts, ends = (
        rows[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]

    bounds = np.column_stack([starts, ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(data)),
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    remaining_bytes = to_binary_array(data[keep_mask], offsets - removed_before)
    return pa.StructArray.from_arrays(
        [to_list_array(spans, span_offsets), remaining_bytes], ["spans", "kept"]
    )
