"""Encode texts as blocks of token IDs without collecting the vocabulary on a single node.

Each block stores a dictionary of its distinct words. Spark aggregates their counts and assigns IDs by descending
frequency. Each block then sends one batched lookup request to each vocabulary shard, so a frequent word costs only
one entry per block. Words are identified by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
)

from tarnflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    slice_batches,
)
from tarnflow.llm.documents import doc_id, sanitize_text
from tarnflow.llm.parcels import pack, sort_order, unpack
from tarnflow.llm.words import Words
from tarnflow.llm.workspace import shard_count
from tarnflow.operators.ordering import add_row_number

UNKNOWN, END = 0, 1
BLOCK_BYTES = 10 * 2**20
# Target number of word lookups per vocabulary shard, summed over all blocks.
SHARD_WORDS = 2**19
_POSITIONS_SCHEMA = "places array<int>"
_DOCUMENTS_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary"
)


@dataclass
class Block:
    """Concatenated token IDs for a group of documents. Each document ends with ``END``, which its length includes."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, row_index: int = 0) -> "Block":
        """Build a block from one output row of :func:`with_token_ids`."""
        doc_ids, held_out, lengths = (
            rows[name][row_index].values for name in ("doc_ids", "held_out", "lengths")
        )
        return cls(
            doc_ids,
            np.asarray(held_out),
            np.asarray(lengths),
            unpack(rows["tokens"][row_index].as_py())[0],
        )

    def only(self, held_out: bool) -> "Block":
        """Return a block with only the documents whose held-out flag equals ``held_out``."""
        mask = self.held_out == held_out
        ids = self.ids[np.repeat(mask, self.lengths)]
        return Block(
            self.doc_ids.filter(mask), self.held_out[mask], self.lengths[mask], ids
        )


def split_into_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Build blocks whose tokens index into their own ``words`` dictionary. ``counts`` excludes held-out documents."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=BLOCK_BYTES):
            tokenized_chunks = (
                Words.between_spaces(chunk["text"]) for chunk in slice_batches([batch])
            )
            hashes, lengths = map(
                np.concatenate,
                zip(*((words.hashes, words.counts) for words in tokenized_chunks)),
            )
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            indices = encoded.indices.to_numpy()
            train_indices = indices[~np.repeat(np.asarray(batch["held_out"]), lengths)]
            arrays = {
                "words": encoded.dictionary,
                "counts": np.bincount(train_indices, minlength=len(encoded.dictionary)),
            }
            arrays |= {
                "doc_ids": batch["doc_id"],
                "held_out": batch["held_out"],
                "lengths": lengths + 1,
            }
            row = {
                name: to_list_array(values, [0, len(values)])
                for name, values in arrays.items()
            }
            yield pa.record_batch({**row, "tokens": [pack([indices])]})

    texts = docs.select(
        doc_id(), coalesce(held_out, lit(False)).alias("held_out"), sanitize_text(docs)
    )
    blocks = texts.mapInArrow(
        build_blocks, f"words array<long>, counts array<long>, {_DOCUMENTS_SCHEMA}"
    )
    return blocks.withColumns(
        {"block": monotonically_increasing_id(), "n_words": size("words")}
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``. IDs start after ``END``, by descending count."""
    entries = blocks.select(inline(arrays_zip("words", "counts"))).where("counts > 0")
    word_counts = entries.groupBy(col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    return add_row_number(word_counts, [desc("count"), "word"], "id").withColumn(
        "id", col("id") + END
    )


def with_token_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's local dictionary indices with global vocabulary IDs."""

    def remap_tokens(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        indices = unpack(block["tokens"][0].as_py())[0]
        ids = np.full(indices.max(initial=0) + 1, UNKNOWN)
        ids[pc.list_flatten(id_mapping["places"]).to_numpy()] = pc.list_flatten(
            id_mapping["ids"]
        ).to_numpy()
        doc_ends = np.cumsum(np.asarray(block["lengths"][0].values) - 1)
        return block.drop("tokens").append_column(
            "tokens", [[pack([np.insert(ids[indices], doc_ends, END)])]]
        )

    grouped_mappings = _lookup_word_ids(blocks, vocabulary).groupBy("asker")
    grouped_blocks = blocks.drop("words", "counts", "n_words").groupBy("block")
    return grouped_blocks.cogroup(grouped_mappings).applyInArrow(
        remap_tokens, f"block long, {_DOCUMENTS_SCHEMA}"
    )


def _lookup_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return dictionary indices (``places``) and their vocabulary ``ids``, one row per block (``asker``) and shard."""
    [total_words] = blocks.agg(F.sum("n_words")).first()
    num_shards = shard_count(blocks.sparkSession, total_words, SHARD_WORDS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, word_list in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["words"])
        ):
            words = word_list.values.to_numpy()
            indices = sort_order([words % num_shards])
            shard_ids = words[indices] % num_shards
            starts, sizes = find_runs(shard_ids)
            arrays = {"places": indices.astype(np.int32), "words": words[indices]}
            columns = {
                name: to_list_array(values, lengths_to_offsets(sizes))
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {
                    "asker": np.full(len(starts), block_id),
                    "shard": shard_ids[starts],
                    **columns,
                }
            )

    def resolve_requests(requests: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        match_indices = pc.index_in(
            pc.list_flatten(requests["words"]), vocab_shard["word"]
        )
        ids = vocab_shard["id"].take(match_indices).fill_null(UNKNOWN).combine_chunks()
        offsets = lengths_to_offsets(pc.list_value_length(requests["words"]).to_numpy())
        return requests.select(["asker", "places"]).append_column(
            "ids", to_list_array(ids, offsets)
        )

    requests = blocks.select("block", "words").mapInArrow(
        build_requests,
        f"asker long, shard long, {_POSITIONS_SCHEMA}, words array<long>",
    )
    sharded_vocab = vocabulary.select(
        pmod("word", lit(num_shards)).alias("home"), "word", "id"
    )
    cogrouped = requests.groupBy("shard").cogroup(sharded_vocab.groupBy("home"))
    return cogrouped.applyInArrow(
        resolve_requests, f"asker long, {_POSITIONS_SCHEMA}, ids array<long>"
    )
