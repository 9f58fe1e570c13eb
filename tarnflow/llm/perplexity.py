"""Score documents with a sharded Katz backoff model of any size.

Each block of text sends lookup requests for its distinct n-grams to the model shards. A shard responds, in request
order, with the counts and backoff weights of the n-grams and their lower orders. Backoff is then applied per token.

Training texts never back off, so they only need counts. The shards return those during the counting pass; only shards
that were too large to do so need a separate lookup.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, lit

from tarnflow.llm import katz
from tarnflow.llm.arrays import changes, lengths_to_offsets
from tarnflow.llm.katz import ModelStats, NgramTrie
from tarnflow.llm.language_model import (
    ORDER,
    PAYLOAD_SCHEMA,
    TABLE_PARTS,
    LanguageModel,
    estimate,
    build_payload_batch,
)
from tarnflow.llm.parcels import (
    Columns,
    pack,
    pack_by_shard,
    sort_order,
    sum_by_key,
    unpack,
)
from tarnflow.llm.vocabulary import END, Block, split_into_blocks, with_token_ids
from tarnflow.llm.workspace import Workspace
from tarnflow.session import checkpoint

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_MESSAGE_SCHEMA = f"{PAYLOAD_SCHEMA}, about_held_out boolean"
_WEIGHT_ONE = np.float32(1).view(np.int32)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's log10 probability (``score``) and ``perplexity``.

    The result also has ``doc_id``, ``n_tokens``, the in-vocabulary token count (``n_known``), the model's
    ``train_tokens``, and a baseline log10 probability from an add-one smoothed unigram model (``base_score``).

    Null or empty text is scored as a single end token. Long texts are not truncated. Duplicate rows get equal scores,
    and null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        blocks = workspace.save(
            with_token_ids(
                workspace.save(split_into_blocks(docs, lit(True))), model.vocabulary
            )
        )
        return _score(
            blocks, _lookup_ngrams(workspace, blocks, model), model.figures
        ).drop("held_out")


def fit_and_score(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Fit on the rows that are not ``held_out`` and score all rows as in :func:`score_documents`, in one text scan."""
    with Workspace(docs.sparkSession) as workspace:
        with Workspace(docs.sparkSession) as model_workspace:
            model, blocks, fit_responses = estimate(
                workspace, docs, held_out, model_workspace.new_path(), order, reply=True
            )
            responses = _lookup_ngrams(
                workspace, blocks, model, _find_oversized_shards(model, fit_responses)
            )
            responses = responses.union(
                workspace.save(fit_responses.withColumn("about_held_out", lit(False)))
            )
        return _score(blocks, responses, model.figures)


def _find_oversized_shards(model: LanguageModel, responses: DataFrame) -> list[int]:
    """Return the shards that contain n-grams but produced no responses during fitting."""
    rows = (
        model.ngrams.select("shard", "block")
        .dropna(subset="shard")
        .union(responses.select("shard", "block"))
    )
    oversized = (
        rows.groupBy("shard").agg(count("block").alias("replies")).where("replies = 0")
    )
    return [row.shard for row in oversized.collect()]


def _lookup_ngrams(
    workspace: Workspace,
    blocks: DataFrame,
    model: LanguageModel,
    oversized: Sequence[int] = (),
) -> DataFrame:
    parts = [
        _answers(
            model, _build_lookup_requests(blocks, model.figures, part, oversized), part
        )
        for part in range(TABLE_PARTS)
    ]
    return reduce(DataFrame.union, map(workspace.save, parts))


def _score(blocks: DataFrame, responses: DataFrame, stats: ModelStats) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = checkpoint(
        cogrouped.applyInArrow(
            lambda block, lookups: _score_block(stats, Block.of(block), lookups),
            _SCORE_SCHEMA,
        )
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _iter_lookup_keys(
    stats: ModelStats, block: Block, held_out: bool
) -> Iterator[list[np.ndarray]]:
    """Yield the shard and token id columns for each token's n-gram, then for its unigram if ``held_out``.

    Held-out texts get an extra final row that represents the start-of-text context.
    """
    grams, widths = katz.ngrams(block, stats.order), [stats.order]
    if held_out:
        grams, widths = [np.append(column, END) for column in grams], [stats.order, 1]
    return ([stats.shard_of(grams[:width]), *grams[:width]] for width in widths)


def _build_lookup_requests(
    blocks: DataFrame, stats: ModelStats, part: int, oversized: Sequence[int]
) -> DataFrame:
    """Build requests to the shards in ``part``: all for held-out texts, only ``oversized`` ones for training texts."""
    oversized = [shard for shard in oversized if shard % TABLE_PARTS == part]

    def build_block_requests(
        block: Block, block_id: int, held_out: bool
    ) -> Iterator[pa.RecordBatch]:
        shards = np.arange(part, stats.shards, TABLE_PARTS) if held_out else oversized
        for keys in _iter_lookup_keys(stats, block.only(held_out), held_out):
            indices = np.flatnonzero(np.isin(keys[0], shards))
            payloads = pack_by_shard(*sum_by_key([column[indices] for column in keys]))
            yield _build_message_batch(payloads, len(keys) - 1, block_id, held_out)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                block = Block.of(batch, row)
                yield from build_block_requests(block, block_id, held_out=True)
                if oversized:
                    yield from build_block_requests(block, block_id, held_out=False)

    return blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA)


def _build_message_batch(
    payloads: Iterable[tuple[int, bytes]], width: int, block: int, held_out: bool
) -> pa.RecordBatch:
    batch = build_payload_batch(payloads, width, block)
    return batch.append_column(
        "about_held_out", pa.array([held_out] * len(batch), pa.bool_())
    )


def _answers(model: LanguageModel, questions: DataFrame, part: int) -> DataFrame:
    """Serve the lookup requests for ``part``. Each task loads one shard at a time and streams its requests."""
    stats = model.figures

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, lambda row: row["shard"]):
            shard = _ModelShard(stats)
            for row in shard_rows:
                if row["block"] is None:
                    shard.load(*unpack(row["parcel"]))
                else:
                    response = pack(
                        shard.answer(unpack(row["parcel"]), row["about_held_out"])
                    )
                    yield _build_message_batch(
                        [(shard_id, response)],
                        row["width"],
                        row["block"],
                        row["about_held_out"],
                    )

    tables = (model.ngrams, model.histories)
    columns = questions.drop("about_held_out").columns
    ngrams, histories = (
        table.where(col("part") == part).select(columns) for table in tables
    )
    rows = questions.unionByName(
        ngrams.union(histories), allowMissingColumns=True
    ).repartition("shard")
    return rows.sortWithinPartitions("shard", asc_nulls_first("block")).mapInArrow(
        serve_requests, _MESSAGE_SCHEMA
    )


class _ModelShard:
    """In-memory n-gram counts and backoff weights for one model shard."""

    def __init__(self, stats: ModelStats):
        self._figures = stats
        self._ngrams = None
        self._histories = {}

    def load(self, *columns: np.ndarray) -> None:
        """Load counts or weights, appending a default value so that unseen n-grams (index -1) resolve to it."""
        *grams, values = columns
        if len(grams) < self._figures.order:
            self._histories[len(grams)] = NgramTrie(self._figures, grams), np.append(
                values, _WEIGHT_ONE
            )
        else:
            counts = {
                n: np.append(katz.aggregate_suffixes(grams, values, n)[1], 0)
                for n in range(2, len(grams))
            }
            self._ngrams = NgramTrie(self._figures, grams), counts | {
                len(grams): np.append(values, 0)
            }

    def answer(self, grams: Columns, held_out: bool) -> list[np.ndarray]:
        count_widths, weight_widths = _response_widths(len(grams), held_out)
        return self._counts(grams, count_widths) + [
            self._weights(grams[:width]) for width in weight_widths
        ]

    def _counts(self, grams: Columns, widths: range) -> list[np.ndarray]:
        if not (self._ngrams and widths):
            return [np.zeros_like(grams[0]) for _ in widths]
        trie, counts = self._ngrams
        indices = trie.find(grams)
        return [counts[width][indices[width - 1]] for width in widths]

    def _weights(self, histories: Columns) -> np.ndarray:
        if len(histories) not in self._histories:
            return np.full_like(histories[0], _WEIGHT_ONE)
        trie, weights = self._histories[len(histories)]
        return weights[trie.find(histories)[-1]]


def _response_widths(request_width: int, held_out: bool) -> tuple[range, range]:
    """Return the n-gram widths of the counts and of the backoff weights included in a response."""
    weight_widths = range(2, request_width) if request_width > 1 else range(1, 2)
    return range(2, request_width + 1), weight_widths if held_out else range(0)


def _score_block(stats: ModelStats, block: Block, responses: pa.Table) -> pa.Table:
    responses, scores = responses.sort_by("shard").to_pylist(), []
    for held_out in np.unique(block.held_out).tolist():
        split_responses = [
            row for row in responses if row["about_held_out"] == held_out
        ]
        scores.append(
            _score_texts(stats, block.only(held_out), held_out, split_responses)
        )
    return pa.concat_tables(scores)


def _score_texts(
    stats: ModelStats, block: Block, held_out: bool, responses: list[dict]
) -> pa.Table:
    counts, weights = {}, {}
    for keys in _iter_lookup_keys(stats, block, held_out):
        width, order = len(keys) - 1, sort_order(keys)
        is_new, request_index = changes(
            *(column[order] for column in keys[1:])
        ), np.empty_like(order)
        request_index[order] = np.cumsum(is_new) - 1
        results = map(
            np.concatenate,
            zip(*(unpack(row["parcel"]) for row in responses if row["width"] == width)),
        )
        count_widths, weight_widths = _response_widths(width, held_out)
        counts |= {n: next(results)[request_index] for n in count_widths}
        weights |= {
            n: next(results).astype(np.int32).view(np.float32)[request_index]
            for n in weight_widths
        }
        if width == stats.order:
            unigram_counts = stats.word_counts(keys[1][order[is_new]])[
                request_index[: len(block.ids)]
            ]
            counts[1] = np.append(unigram_counts, stats.word_counts(END))

    starts = lengths_to_offsets(block.lengths)[:-1]
    word_counts = counts[1][:-1]
    baseline_log_probs = np.log10(
        (word_counts + 1) / (stats.tokens + stats.distinct_tokens + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(np.sign(word_counts), starts),
            "train_tokens": np.full(len(starts), stats.tokens),
            "base_score": np.add.reduceat(baseline_log_probs, starts),
            "score": np.add.reduceat(
                katz.log_probabilities(stats, block, counts, weights), starts
            ),
        }
    )
