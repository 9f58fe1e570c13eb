"""Toxicity scoring with weak supervision.

Lexicon and regex labelling functions vote on every document (``voters``). A generative model estimates their
accuracies and correlations from the votes (``label_model``) and converts each document's votes into a probabilistic
label. A linear classifier over the votes and hashed words is trained on those labels and produces the final scores.

Hand labels are optional. When provided, they are used to mine additional lexicons and to anchor the label model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit

from tarnflow.functions.hashing import hash_fraction
from tarnflow.llm.arrays import changes, to_list_array, slice_batches
from tarnflow.llm.documents import doc_id, sample_labels, sanitize_text
from tarnflow.llm.label_model import UNLABELLED, LabelModel
from tarnflow.llm.logistic import LinearModel, SparseMatrix, fit_logistic, sigmoid
from tarnflow.llm.voters import Voters, mine_lexicons
from tarnflow.llm.words import Words
from tarnflow.session import checkpoint

DEFAULT_THRESHOLD = 0.7
MAX_LABELLED_ROWS = 200_000
MAX_TRAINING_ROWS = 8_000
WORD_FEATURE_BITS = 15
# Each text's votes are packed into a bitmask. Few distinct masks occur, and only their counts are collected.
MAX_VOTERS = 31


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    classifier: LinearModel

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. The score depends only on the text."""

        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
            margins = [
                self.classifier.margin(
                    _build_feature_matrix(
                        _featurize_batch(self.voters, batch), self.voters
                    )
                )
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins])))

        return arrow_udf(score, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters | None = None,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the label model on the votes of all documents, and the classifier on at most ``max_training_rows`` of them.

    ``labels`` has the columns ``doc_id`` and ``toxic``. At most ``max_labelled_rows`` labels are used, excluding null
    and conflicting ones. Both samples are selected deterministically by hash.
    """
    voters = voters or Voters.of()
    texts = docs.select(doc_id(), sanitize_text(docs))
    if labels is None:
        texts = texts.withColumn("label", lit(UNLABELLED))
    else:
        sampled_labels = broadcast(
            checkpoint(sample_labels(labels, "toxic", max_labelled_rows))
        )
        voters = Voters(
            {**voters.lexicons, **mine_lexicons(texts.join(sampled_labels, "doc_id"))},
            voters.patterns,
        )
        texts = texts.join(sampled_labels, "doc_id", "left").fillna(
            {"label": UNLABELLED}
        )
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(f"there can be at most {MAX_VOTERS} voters")

    mask_counts = _count_vote_masks(texts, voters)
    vote_mask, label, count = (column.to_numpy() for column in mask_counts.columns)
    label_model = LabelModel.fit(_decode_votes(vote_mask, voters), count, label)

    sample = _sample_training_rows(texts, voters, max_training_rows, int(count.sum()))
    label = sample["label"].to_numpy()
    posterior = label_model.posterior(
        _decode_votes(sample["ballot"].to_numpy(), voters)
    )
    classifier = fit_logistic(
        _build_feature_matrix(sample, voters),
        np.where(label == UNLABELLED, posterior, label),
        penalty=0.3,
    )
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Null and empty texts are scored as texts on which no voter fires. Long texts are not truncated. Identical texts
    get identical scores regardless of ID. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(doc_id(), model.score(sanitize_text(docs)).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.where(model.score(sanitize_text(docs)) < threshold)


def _count_vote_masks(texts: DataFrame, voters: Voters) -> pa.Table:
    def compute_vote_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vote_masks = _encode_votes(voters, batch["text"], Words.of(batch["text"]))
            yield batch.select(["label"]).append_column("ballot", vote_masks)

    votes = texts.select("label", "text").mapInArrow(
        compute_vote_masks, "label int, ballot long"
    )
    mask_counts = votes.groupBy("ballot", "label").count()
    return mask_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )


def _sample_training_rows(
    texts: DataFrame, voters: Voters, max_rows: int, total_rows: int
) -> pa.Table:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_featurize_batch(voters, batch) for batch in slice_batches(batches))

    sample = texts.select(
        "label", hash_fraction("doc_id", "text").alias("draw"), "text"
    )
    sample = sample.where(col("draw") * total_rows <= max_rows)
    features = sample.mapInArrow(
        featurize, "label int, draw double, ballot long, words array<int>"
    )
    return features.orderBy("draw").limit(max_rows).toArrow()


def _featurize_batch(voters: Voters, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``text`` with its vote bitmask (``ballot``) and its distinct hashed word features (``words``)."""
    words = Words.of(batch["text"])
    pairs = np.sort(
        words.rows << WORD_FEATURE_BITS
        | (words.hashes >> (64 - WORD_FEATURE_BITS)).view(np.int64)
    )
    pairs = pairs[changes(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(batch) + 1) << WORD_FEATURE_BITS)
    features = to_list_array(
        (pairs & 2**WORD_FEATURE_BITS - 1).astype(np.int32), offsets
    )
    vote_masks = _encode_votes(voters, batch["text"], words)
    return (
        batch.drop_columns("text")
        .append_column("ballot", vote_masks)
        .append_column("words", features)
    )


def _build_feature_matrix(
    features: pa.Table | pa.RecordBatch, voters: Voters
) -> SparseMatrix:
    """Build a sparse matrix of L2-normalized hashed word features followed by vote indicators."""
    words = pa.chunked_array(features["words"]).combine_chunks()
    counts = np.diff(words.offsets)
    word_rows = np.repeat(np.arange(len(features)), counts)
    vote_rows, voter_indices = np.nonzero(
        _decode_votes(features["ballot"].to_numpy(), voters)
    )
    return SparseMatrix(
        np.concatenate([word_rows, vote_rows]),
        np.concatenate([words.flatten(), 2**WORD_FEATURE_BITS + voter_indices]),
        np.concatenate(
            [(np.maximum(counts, 1) ** -0.5)[word_rows], np.ones(len(voter_indices))]
        ),
        (len(features), 2**WORD_FEATURE_BITS + len(voters.names)),
    )


def _encode_votes(voters: Voters, texts: pa.Array, words: Words) -> pa.Array:
    return pa.array(voters.vote(texts, words) @ (1 << np.arange(len(voters.names))))


def _decode_votes(vote_masks: np.ndarray, voters: Voters) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(len(voters.names)) & 1 == 1
