"""Detect documents that contain benchmark items, including variants with different numbers, names or units.

Documents and items are split into token windows twice: as literal tokens and as templates (see ``templates``).
The windows are joined on their hashes. Matches with the same offset between document and item form an alignment,
which is valid only if it fills the item's slots consistently: a value repeated in the item must be replaced by
the same value each time, and distinct names must remain distinct.

A size-bounded Bloom filter of the benchmark's windows prunes nearly all of the corpus before the join. It has no
false negatives; a benchmark that exceeds its capacity only sends more windows to the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from tarnflow.llm.arrays import to_list_array, slice_batches
from tarnflow.llm.bloom import BloomFilter
from tarnflow.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    to_keyed_rows,
    sanitize_text,
)
from tarnflow.llm.templates import NAME, WORD, Tokens
from tarnflow.llm.words import window_hashes
from tarnflow.llm.workspace import Workspace
from tarnflow.session import checkpoint

_WINDOW_SCHEMA = "hash long, as_template boolean, position long, tokens long, values array<long>, kinds array<byte>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds: a document must match ``enough_tokens`` or ``enough_share`` of an item's tokens.

    Items shorter than ``window`` must match in full. Items with fewer than ``shortest_item`` tokens are ignored as
    too generic. ``consistency`` is the minimum fraction of an alignment's substitutions that must not conflict.
    It is below 1 because two numbers in an item may be equal by chance.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.7
    consistency: float = 0.8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of distinct matching items (``n_items``).

    The result also describes the item with the highest coverage, breaking ties by smallest id: its ``item_id``,
    the fraction of its tokens matched (``coverage``), and whether the match required slot substitutions
    (``reparameterised``). ``benchmark`` must have ``item_id`` and ``text``; items are deduplicated by text.

    Matching ignores case and punctuation. Null and empty texts never match, as documents or as items. Long texts
    are searched in full. Duplicate rows and null ids are evaluated like any other row. Other columns are ignored.
    Empty input produces no rows, and an empty benchmark marks all documents as clean.
    """
    joined = docs.select(doc_id(), *key_columns()).join(
        _find_contaminated_docs(docs, benchmark, config), DOC_KEY, "left"
    )
    flagged = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "best.*"
    )
    return flagged.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(_find_contaminated_docs(docs, benchmark, config), DOC_KEY, "anti")
        .select("row.*")
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the key, ``n_items`` and ``best`` matching item for each contaminated document."""
    with Workspace(docs.sparkSession) as workspace:
        grouped = _match_windows(workspace, docs, benchmark, config).groupBy(
            *DOC_KEY, "item", "shift", "as_template"
        )
        alignments = grouped.agg(
            _collect_distinct_elements("positions"), _collect_distinct_elements("slots")
        )
        consistent = alignments.where(
            ~col("as_template")
            | (_slot_consistency(col("slots")) >= config.consistency)
        )

        is_literal = ~col("as_template") | forall(
            "slots", lambda slot: slot.old == slot.new
        )
        consistent = consistent.withColumn(
            "literal", when(is_literal, col("positions"))
        )
        overlaps = consistent.groupBy(*DOC_KEY, "item").agg(
            _collect_distinct_elements("positions"),
            _collect_distinct_elements("literal"),
        )
        num_matched = size("positions")
        coverage = size("positions") / col("item.tokens")
        contaminated = overlaps.where(
            (num_matched >= config.enough_tokens) | (coverage >= config.enough_share)
        )

        reparameterised = (size("literal") < num_matched).alias("reparameterised")
        item_match = struct("item.item_id", coverage.alias("coverage"), reparameterised)
        best_match = min_by(item_match, struct(-coverage, "item")).alias("best")
        return checkpoint(
            contaminated.groupBy(*DOC_KEY).agg(count("*").alias("n_items"), best_match)
        ).hint("merge")


def _match_windows(
    workspace: Workspace,
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Join document and item windows on hash, returning the matched item ``positions`` and ``slots`` values."""
    items = benchmark.groupBy(sanitize_text(benchmark)).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = _explode_windows(
        items.withColumn("text_hash", xxhash64("text")),
        range(config.shortest_item, config.window + 1),
    )
    items = workspace.save(
        items.where(size("values") == least("tokens", lit(config.window)))
    )
    counts_by_width = dict(items.groupBy(size("values")).count().collect())
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(items, "hash", sum(counts_by_width.values()))
    )

    texts = docs.select(*key_columns(), sanitize_text(docs))
    windows = _explode_windows(
        texts, list(counts_by_width), lambda hashes: bloom_bc.value.holds(hashes)
    )
    windows = windows.select(
        *DOC_KEY,
        "hash",
        "as_template",
        col("position").alias("at"),
        col("values").alias("new"),
    )
    joined = windows.join(
        items.withColumnsRenamed({"values": "old", "kinds": "kind"}),
        ["hash", "as_template"],
    )
    return joined.select(
        *DOC_KEY,
        "as_template",
        struct("item_id", "text_hash", "tokens").alias("item"),
        (col("at") - col("position")).alias("shift"),
        F.sequence("position", col("position") + size("old") - 1).alias("positions"),
        F.filter(
            arrays_zip("kind", "old", "new"), lambda slot: slot.kind != WORD
        ).alias("slots"),
    )


def _explode_windows(
    texts: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Explode ``text`` into token windows. Templates that are more than half slots are dropped as too generic."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            for as_template, sequence in (
                (False, tokens.values),
                (True, tokens.template),
            ):
                for width in widths:
                    starts, hashes = window_hashes(sequence, tokens.rows, width)
                    selected = (
                        np.flatnonzero(hash_filter(hashes))
                        if hash_filter
                        else np.arange(len(starts))
                    )
                    if as_template:
                        slot_counts = np.count_nonzero(
                            tokens.kinds[starts[selected, None] + np.arange(width)],
                            axis=1,
                        )
                        selected = selected[2 * slot_counts <= width]
                    yield _build_window_batch(
                        batch,
                        tokens,
                        starts[selected],
                        hashes[selected],
                        width,
                        as_template,
                    )

    return texts.mapInArrow(
        generate_windows,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {_WINDOW_SCHEMA}",
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
    as_template: bool,
) -> pa.RecordBatch:
    rows = tokens.rows[starts]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    passthrough = batch.drop_columns("text").take(rows)
    offsets = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "hash": hashes.view(np.int64),
            "as_template": np.full(len(starts), as_template),
            "position": starts - tokens.offsets[rows],
            "tokens": np.diff(tokens.offsets)[rows],
            "values": to_list_array(
                tokens.values[token_indices].view(np.int64), offsets
            ),
            "kinds": to_list_array(tokens.kinds[token_indices], offsets),
        }
    )


def _collect_distinct_elements(column: str) -> Column:
    """Collect the distinct elements of an array column. Size is bounded because a group is one document-item pair."""
    return array_distinct(flatten(collect_set(column))).alias(column)


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of distinct (kind, old, new) substitutions that neither split a value nor merge names."""
    name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
    num_splits = size(slots) - size(array_distinct(slots.old))
    num_merges = size(name_slots) - size(array_distinct(name_slots.new))
    return 1 - (num_splits + num_merges) / greatest(size(slots), lit(1))
