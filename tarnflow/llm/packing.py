"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length pieces and a remainder. Pieces are randomly partitioned into groups, and each
group is packed independently: longest piece first, each into the first sequence it fits. A random group has roughly
the same length distribution as the corpus, so it packs nearly as efficiently as the whole corpus would.
"""

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tarnflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from tarnflow.llm.documents import doc_id, sanitize_text
from tarnflow.llm.tokenization import worker_encoder
from tarnflow.session import checkpoint_with_metrics

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_SIZE = 4_500_000
_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing options. ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""

    tokenizer_file: str | None = None
    capacity: int = 2048
    end_id: int = 1
    group_pieces: int = 10_000
    seed: int = 0


def pack_pieces(
    docs: DataFrame, config: PackingConfig = PackingConfig(), with_ids: bool = False
) -> DataFrame:
    """Return one row per piece, with its position in a sequence of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum of the
    ids as little-endian 32-bit integers), ``doc_tokens``, ``ids`` (if ``with_ids``), ``sequence_id`` and ``offset``.
    Pieces are contiguous from offset 0; sequence ids are unique but not consecutive.

    Every document ends with ``end_id``, so a null or empty text yields a single one-token piece. Long texts are not
    truncated. Every row is a document, including duplicates and rows with a null id. Ties in length are broken by
    ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    pieces = _split_documents(docs, config)
    pieces, metrics = checkpoint_with_metrics(
        pieces if with_ids else pieces.drop("ids"), count=count("*")
    )
    num_groups = max(1, math.ceil(metrics["count"] / config.group_pieces))
    schema = pieces.drop("lot").schema.add("sequence_id", "long").add("offset", "long")
    grouped = pieces.withColumn("lot", pmod("lot", lit(num_groups))).groupBy("lot")
    return grouped.applyInArrow(
        lambda group: _pack_group(group, config.capacity), schema
    )


def pack_sequences(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence from :func:`pack_pieces`, with unpadded ``input_ids`` and ordered ``pieces``."""
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pack_pieces(docs, config, with_ids=True).groupBy("sequence_id")
    return sequences.agg(sort_array(collect_list(piece_struct)).alias("pieces")).select(
        "sequence_id",
        flatten("pieces.ids").alias("input_ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


class CapacityTree:
    """Tournament tree over bins for O(log n) first fit. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits; return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def _split_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize documents and split them into pieces, each with a random grouping key in ``lot``."""
    path = Path(
        config.tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=ENCODE_BATCH_SIZE):
            yield _build_piece_batch(
                batch["doc_id"],
                *worker_encoder(tokenizer_json.value).encode(batch["text"]),
                config,
            )

    pieces = docs.select(doc_id(), sanitize_text(docs)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    # Hash each piece's row position so that duplicate rows are distributed across all groups.
    return pieces.withColumn(
        "lot", xxhash64(lit(config.seed), monotonically_increasing_id())
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, config: PackingConfig
) -> pa.RecordBatch:
    token_ids, doc_tokens = (
        np.insert(token_ids.astype("<i4"), offsets[1:], config.end_id),
        np.diff(offsets).astype(np.int64) + 1,
    )
    piece_counts = -(-doc_tokens // config.capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * config.capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, config.capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, piece_offsets[1:-1])
            ],
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_list_array(token_ids, piece_offsets),
        }
    )


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    tree = CapacityTree(len(pieces), capacity)
    bins, offsets = np.array(
        [tree.place(length) for length in pieces["length"].to_pylist()]
    ).T
    sequence_ids = (pieces["lot"][0].as_py() << 32) + bins
    return (
        pieces.drop("lot")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
