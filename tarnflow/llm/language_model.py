"""Estimate a Katz backoff model from a full corpus and store it in sharded tables.

Nothing is pruned. N-grams are counted per text block and shuffled to shards; each history's partial sums are then
shuffled to that history's shard, which computes its backoff weight. Map-side aggregation before both shuffles limits
a frequent n-gram or history to one entry per source block or shard. ``perplexity`` scores texts with the result.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, posexplode, when

from tarnflow.llm import katz
from tarnflow.llm.katz import MAX_DISCOUNTED_COUNT, ModelStats
from tarnflow.llm.parcels import (
    merge,
    merge_with_places,
    pack,
    pack_by_shard,
    sum_by_key,
    unpack,
)
from tarnflow.llm.vocabulary import (
    END,
    UNKNOWN,
    Block,
    build_vocabulary,
    split_into_blocks,
    with_token_ids,
)
from tarnflow.llm.workspace import Workspace, shard_count, write_table
from tarnflow.session import create_small_dataframe

ORDER = 3
SHARD_TOKENS = 2**20
# Shards are stored in this many table partitions, which scoring joins one at a time to bound its shuffle files.
TABLE_PARTS = 3
# Partition for the reply payloads sent back to blocks. It is not part of the model.
_REPLY_PART = -1
PAYLOAD_SCHEMA = "block long, shard long, width long, parcel binary"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "width": pa.int64(),
        "parcel": pa.binary(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. Each row of ``ngrams`` and ``histories`` holds the sorted entries for one shard and width."""

    figures: ModelStats
    vocabulary: DataFrame
    ngrams: DataFrame
    histories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        table_names = ("figures", "vocabulary", "ngrams", "histories")
        stats, *tables = (
            spark.read.parquet(f"{folder}/{name}") for name in table_names
        )
        return cls(ModelStats(**json.loads(stats.first()[0])), *tables)


def fit_language_model(
    docs: DataFrame, folder: str, order: int = ORDER
) -> LanguageModel:
    """Fit a model of n-grams up to ``order`` on all documents and write it to a new ``folder``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and each row gets one end token. Null text is treated
    as empty, and duplicate rows are all counted. A model fitted on empty input gives every token probability one.
    """
    with Workspace(docs.sparkSession) as workspace:
        return estimate(workspace, docs, lit(False), folder, order)[0]


def estimate(
    workspace: Workspace,
    docs: DataFrame,
    held_out: Column,
    folder: str,
    order: int,
    reply: bool = False,
) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """Fit on documents not ``held_out``; return the model, all documents as token id blocks, and the replies.

    With ``reply``, each shard sends every block the corpus counts of that block's n-grams (bigrams and up), in the
    order the block sent them. A shard that receives too many n-grams to merge in one pass emits no replies.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    word_blocks = workspace.save(split_into_blocks(docs, held_out))
    vocabulary = write_table(build_vocabulary(word_blocks), f"{folder}/vocabulary")
    blocks = workspace.save(with_token_ids(word_blocks, vocabulary))
    workspace.drop(word_blocks)

    stats = _compute_unigram_stats(blocks, vocabulary, order)
    ngram_counts = _write_shards(
        _count_ngrams(blocks, stats, reply), f"{folder}/ngrams"
    )
    is_reply = col("part") == _REPLY_PART
    ngrams = ngram_counts.where(~is_reply)
    replies = ngram_counts.where(is_reply).drop("having", "part")
    counts_of_counts = np.zeros((order - 1, MAX_DISCOUNTED_COUNT + 2), np.int64)
    for index, total in (
        ngrams.select(posexplode("having")).groupBy("pos").sum("col").collect()
    ):
        counts_of_counts.flat[index] = total
    stats = replace(
        stats, given=[*stats.given, *map(katz.good_turing, counts_of_counts)]
    )
    histories = _write_shards(
        _compute_backoff_weights(ngrams, stats), f"{folder}/histories"
    )
    write_table(
        create_small_dataframe(
            workspace.spark, [[json.dumps(asdict(stats))]], "json string"
        ),
        f"{folder}/figures",
    )
    return LanguageModel(stats, vocabulary, ngrams, histories), blocks, replies


def build_payload_batch(
    payloads: Iterable[tuple[int, bytes]], width: int, block: int | None = None
) -> pa.RecordBatch:
    """Build a record batch with :data:`PAYLOAD_SCHEMA` from ``(shard, payload)`` pairs."""
    rows = [
        {"block": block, "shard": shard, "width": width, "parcel": payload}
        for shard, payload in payloads
    ]
    return pa.RecordBatch.from_pylist(rows, _PAYLOAD_ARROW_SCHEMA)


def _write_shards(shards: DataFrame, path: str) -> DataFrame:
    """Write shards as a partitioned table. A placeholder row ensures that an empty table has a file and a schema."""
    placeholder = create_small_dataframe(
        shards.sparkSession, [[TABLE_PARTS]], "part int"
    )
    partition = when(isnull("block"), col("shard") % TABLE_PARTS).otherwise(_REPLY_PART)
    partitioned = shards.withColumn("part", partition.cast("int"))
    return write_table(
        partitioned.unionByName(placeholder, allowMissingColumns=True), path, "part"
    )


def _compute_unigram_stats(
    blocks: DataFrame, vocabulary: DataFrame, order: int
) -> ModelStats:
    num_docs = blocks.select(explode("held_out")).where("NOT col").count()
    id_ranges = sorted(
        vocabulary.groupBy("count").agg(F.min("id"), F.max("id")).collect(),
        reverse=True,
    )
    first_ids = [
        UNKNOWN,
        END,
        *(min_id for _, min_id, _ in id_ranges),
        1 + (id_ranges[-1][2] if id_ranges else END),
    ]
    stats = ModelStats(
        order, 0, first_ids, [0, num_docs, *(count for count, _, _ in id_ranges), 0], []
    )
    counts_of_counts = np.bincount(
        np.minimum(stats.counts, MAX_DISCOUNTED_COUNT + 2),
        stats.words_by_step,
        MAX_DISCOUNTED_COUNT + 3,
    )
    num_shards = shard_count(blocks.sparkSession, stats.tokens, SHARD_TOKENS)
    return replace(stats, shards=num_shards, given=[katz.good_turing(counts_of_counts)])


def _count_ngrams(blocks: DataFrame, stats: ModelStats, reply: bool) -> DataFrame:
    """Count each shard's highest-order n-grams, and compute Good-Turing counts of counts for every width.

    Rows with a non-null ``block`` are replies to that block.
    """
    order = stats.order

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch["block"].to_pylist()):
                grams = katz.ngrams(Block.of(batch, row).only(held_out=False), order)
                payloads = pack_by_shard(
                    *sum_by_key(
                        [stats.shard_of(grams), *grams], [np.ones_like(grams[0])]
                    )
                )
                yield build_payload_batch(payloads, order, block)

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, source_blocks = key[0].as_py(), []

        def track_source_blocks() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                source_blocks.extend(batch["block"].to_pylist())
                yield batch

        (*grams, counts), inverse_indices = merge_with_places(
            _iter_payloads(track_source_blocks()), order
        )
        counts_by_width = (
            katz.aggregate_suffixes(grams, counts, width)[1]
            for width in range(2, order + 1)
        )
        counts_of_counts = np.concatenate(
            [
                np.bincount(
                    c[c <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
                )
                for c in counts_by_width
            ]
        )
        yield build_payload_batch(
            [(shard, pack([*grams, counts]))], order
        ).append_column("having", pa.array([counts_of_counts]))
        if reply and inverse_indices:
            reply_counts = [
                *(
                    katz.suffix_counts(grams, counts, width)
                    for width in range(2, order)
                ),
                counts,
            ]
            replies = pa.concat_batches(
                build_payload_batch(
                    [(shard, pack([column[indices] for column in reply_counts]))],
                    order,
                    block,
                )
                for block, indices in zip(source_blocks, inverse_indices, strict=True)
            )
            yield replies.append_column(
                "having", pa.nulls(len(replies), pa.list_(pa.int64()))
            )

    return (
        blocks.mapInArrow(count_per_block, PAYLOAD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, f"{PAYLOAD_SCHEMA}, having array<long>")
    )


def _compute_backoff_weights(ngrams: DataFrame, stats: ModelStats) -> DataFrame:
    """Return the histories for each shard and width, with their backoff weights encoded as float32 bit patterns."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *grams, counts in map(unpack, _iter_payloads(batches)):
            for width in range(stats.order, 1, -1):
                grams, counts = katz.aggregate_suffixes(grams, counts, width)
                aggregated = sum_by_key(
                    [stats.shard_of(grams[1:]), *grams[1:]],
                    katz.history_terms(stats, grams, counts),
                )
                yield build_payload_batch(pack_by_shard(*aggregated), width - 1)

    def compute_shard_weights(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, width = (scalar.as_py() for scalar in key)
        aggregated = merge(_iter_payloads(batches), width)
        weights = katz.backoff_weights(stats, aggregated[:width], aggregated[width:])
        yield build_payload_batch(
            [
                (
                    shard,
                    pack(
                        [*aggregated[:width], weights.astype(np.float32).view(np.int32)]
                    ),
                )
            ],
            width,
        )

    partial_sums = (
        ngrams.select("parcel").dropna().mapInArrow(emit_partial_sums, PAYLOAD_SCHEMA)
    )
    return partial_sums.groupBy("shard", "width").applyInArrow(
        compute_shard_weights, PAYLOAD_SCHEMA
    )


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch["parcel"])
