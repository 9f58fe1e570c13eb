"""Find near-duplicate classes using BagMinHash LSH banding and exact similarity verification.

Each distinct text is a node. Its signature is split into bands, and texts that match in a band share a bucket. Two
texts in a bucket are linked by an edge if the weighted Jaccard similarity of their shingles meets the threshold,
and a duplicate class is a connected component of the resulting graph.

Candidate pairs are never materialized. Related texts are partitioned into blocks of bounded size, and tasks compare
the texts in a tile, which consists of one or two blocks:

1. Texts are compared within each block and with the pivot (lowest node id) of each of the block's buckets. This
   resolves a group of near duplicates of any size at linear cost.
2. If a bucket still spans multiple blocks and classes, each pair of blocks with different classes in that bucket
   forms a tile. No candidate is skipped, so the classes do not depend on the block assignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from tarnflow.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from tarnflow.llm.bag_minhash import Bags, hash_bands, compute_signatures
from tarnflow.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id,
    key_columns,
    to_keyed_rows,
    sanitize_text,
)
from tarnflow.llm.overlap import link_tile, find_unmatchable_nodes
from tarnflow.llm.workspace import Workspace, shard_count
from tarnflow.operators.components import connected_components
from tarnflow.session import checkpoint

# Small enough for the Poisson process arrays to fit in the CPU cache.
SIGNATURE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_registers) ** bands: by default three
    in a million at the threshold. ``block_bytes`` bounds the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 2**20


def find_duplicate_classes(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class) and ``class_size`` (rows in its class).

    Words are case-insensitive runs of letters and digits. A text shorter than the shingle size forms a single
    shingle. A text without words only matches exact duplicates; null is treated as empty. Long texts are not
    truncated. Every row is a document, so repeated rows count as duplicates. ``class_id`` is null only if all ids
    in the class are null. Other columns are ignored, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows, texts, classes = _cluster_duplicates(workspace, docs, config)
        class_info = classes.select(
            "label", col("first.doc_id").alias("class_id"), "class_size"
        )
        class_by_digest = workspace.save(
            texts.join(workspace.save(class_info), "label").select(
                "digest", "class_id", "class_size"
            )
        )
        return checkpoint(
            rows.join(class_by_digest, "digest").select(
                "doc_id", "class_id", "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one full row per class from :func:`find_duplicate_classes`, choosing one with the smallest id."""
    with Workspace(docs.sparkSession) as workspace:
        canonical_keys = checkpoint(
            _cluster_duplicates(workspace, docs, config)[2]
            .select("first.*")
            .select(*DOC_KEY)
        )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys.hint("merge"), DOC_KEY)
        .select("row.*")
    )


def _cluster_duplicates(
    workspace: Workspace, docs: DataFrame, config: MinHashConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows with their ``digest``, digests with their ``label``, and labels with their ``first`` row."""
    rows = workspace.save(_compute_lsh_buckets(docs, config))
    distinct_texts = rows.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY)).alias(
            "first"
        ),
        first("bytes").alias("bytes"),
        first("buckets").alias("buckets"),
    )
    nodes = workspace.save(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    labels = _CandidateLinker(workspace, config, docs, nodes).labels()
    texts = workspace.save(
        _with_component_labels(nodes, labels).select(
            "digest", "copies", "first", "label"
        )
    )
    return (
        rows,
        texts,
        texts.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size")
        ),
    )


def _compute_lsh_buckets(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=SIGNATURE_BATCH_SIZE):
            bags = Bags.of(batch["text"], config.shingle_words)
            band_hashes = hash_bands(
                compute_signatures(bags, config.bands * config.band_registers),
                config.bands,
            )
            has_words = bags.sizes > 0
            buckets = to_list_array(
                band_hashes[has_words].ravel(),
                lengths_to_offsets(has_words * config.bands),
            )
            yield batch.drop_columns("text").append_column("buckets", buckets)

    texts = docs.select(doc_id(), *key_columns(), sanitize_text(docs))
    row_bytes = octet_length("text").cast("long") + 8 * config.bands + 64
    return texts.withColumns(
        {"digest": unhex(md5("text")), "bytes": row_bytes}
    ).mapInArrow(
        assign_buckets,
        f"doc_id long, {DOC_KEY_SCHEMA}, digest binary, bytes long, buckets array<long>",
    )


class _CandidateLinker:
    """Links near duplicates among texts that share an LSH bucket, in two passes."""

    def __init__(
        self,
        workspace: Workspace,
        config: MinHashConfig,
        docs: DataFrame,
        nodes: DataFrame,
    ):
        self.work, self.likeness = workspace, config
        memberships = nodes.select("node", explode("buckets").alias("bucket"))
        buckets = memberships.groupBy("bucket").agg(
            count("*").alias("size"), F.min("node").alias("pivot")
        )
        self.members = workspace.save(
            memberships.join(workspace.save(buckets.where("size > 1")), "bucket")
        )
        # Use the pivot of a text's largest bucket as its blocking key: texts that share it are likely to be compared.
        blocking_keys = self.members.groupBy("node").agg(
            max_by("pivot", struct("size", "pivot")).alias("home")
        )
        candidates = nodes.join(blocking_keys, "node").select(
            "node", "home", "bytes", "buckets", "first.*"
        )
        texts = docs.select(*key_columns(), sanitize_text(docs)).dropDuplicates(DOC_KEY)
        self.texts = workspace.save(
            texts.join(candidates, DOC_KEY).select(
                "node", "home", "bytes", "buckets", "text"
            )
        )

    def labels(self) -> DataFrame:
        """Return the connected component ``label`` of every ``node`` that has an edge."""
        blocks = self._blocks(self.texts, col("home"))
        non_pivots = self.members.where("node != pivot").join(blocks, "node")
        assignments = blocks.union(
            non_pivots.select("pivot", "block")
        ).withColumnRenamed("block", "tile")
        edges = self._link(assignments.withColumn("label", col("node")))
        labels = connected_components(edges).toDF("node", "label")

        multi_block_buckets = (
            non_pivots.groupBy("bucket")
            .agg(_has_multiple_values("block"))
            .where("varies")
            .select("bucket")
        )
        memberships = self.work.save(
            _with_component_labels(
                self.members.join(self.work.save(multi_block_buckets), "bucket"), labels
            )
        )
        unresolved_buckets = self.work.save(
            memberships.groupBy("bucket")
            .agg(_has_multiple_values("label"))
            .where("varies")
            .select("bucket")
        )
        if unresolved_buckets.isEmpty():
            return labels
        cross_block_edges = self._link_across_blocks(
            self.work.save(memberships.join(unresolved_buckets, "bucket"))
        )
        return connected_components(edges.union(cross_block_edges)).toDF(
            "node", "label"
        )

    def _link_across_blocks(self, memberships: DataFrame) -> DataFrame:
        texts = self.texts.join(memberships.select("node", "label").distinct(), "node")
        # Boilerplate shared by many dissimilar texts creates large buckets. Prune those texts at linear cost.
        unmatchable = find_unmatchable_nodes(
            texts, self.likeness.shingle_words, self.likeness.threshold
        )
        texts = self.work.save(
            texts.join(unmatchable, "node", "anti").select("node", "label", "bytes")
        )

        # A large class gets dedicated blocks, which need no mutual comparison. Adjacent small classes share blocks.
        class_sizes = self.work.save(
            texts.groupBy("label").agg(F.sum("bytes").alias("class_bytes"))
        )
        with_class_sizes = self.work.save(
            memberships.select("node", "bucket").join(
                texts.join(class_sizes, "label"), "node"
            )
        )
        largest_classes = self.work.save(
            with_class_sizes.groupBy("bucket").agg(
                F.max(struct("class_bytes", "label")).alias("leader")
            )
        )
        by_text = with_class_sizes.join(largest_classes, "bucket").groupBy(
            *texts.columns, "class_bytes"
        )
        with_largest_class = by_text.agg(F.max("leader").alias("leader"))
        is_large = col("class_bytes") > self.likeness.block_bytes / 4
        blocking_key = when(is_large, bitwise_not("label")).otherwise(
            col("leader.label")
        )
        block_members = memberships.join(
            self._blocks(with_largest_class, blocking_key), "node"
        )
        label_ranges = block_members.groupBy("bucket", "block").agg(
            F.min("label"), F.max("label")
        )
        block_pairs = block_members.join(
            self.work.save(label_ranges.toDF("bucket", "rival", "lowest", "highest")),
            "bucket",
        )
        tile = xxhash64(least("block", "rival"), greatest("block", "rival")).alias(
            "tile"
        )
        return self._link(
            block_pairs.where("label != lowest OR label != highest").select(
                "node", tile, "label"
            )
        )

    def _blocks(self, texts: DataFrame, blocking_key: Column) -> DataFrame:
        """Assign each ``node`` a ``block``, salting each blocking key in proportion to its total size in bytes."""
        texts = texts.select("node", "bytes", blocking_key.alias("group"))
        block_counts = texts.groupBy("group").agg(
            ceil(F.sum("bytes") / self.likeness.block_bytes).alias("parts")
        )
        block = xxhash64("group", pmod(xxhash64("node"), "parts")).alias("block")
        return self.work.save(
            texts.join(self.work.save(block_counts), "group").select("node", block)
        )

    def _link(self, assignments: DataFrame) -> DataFrame:
        """Shuffle texts to their assigned tiles and find the edges within each tile. Small tiles are coalesced."""
        assignments = self.work.save(
            assignments.distinct().join(self.texts.select("node", "bytes"), "node")
        )
        num_shards = shard_count(
            self.work.spark,
            assignments.agg(F.sum("bytes")).first()[0],
            self.likeness.block_bytes,
        )
        coalesced = assignments.select(
            "node", "label", pmod("tile", lit(num_shards)).alias("tile")
        ).distinct()
        tiles = coalesced.join(
            self.texts.select("node", "buckets", "text"), "node"
        ).groupBy("tile")
        shingle_size = self.likeness.shingle_words
        threshold = self.likeness.threshold
        edges = tiles.applyInArrow(
            lambda tile: link_tile(tile, shingle_size, threshold),
            "label long, other long",
        )
        return self.work.save(edges)


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component ``label``, defaulting to the node id for isolated nodes."""
    return df.join(labels.hint("merge"), "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _has_multiple_values(column: str) -> Column:
    return (F.min(column) != F.max(column)).alias("varies")
