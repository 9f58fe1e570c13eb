"""Score document quality with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other metadata features (see ``views``). Both start from the manual labels.
In each round both score all unlabelled documents, and each adds its most confident predictions to the other's training
set as pseudo-labels. A held-out calibration set is used to calibrate both and to weight them in the final score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, when, xxhash64

from tarnflow.functions.hashing import hash_fraction
from tarnflow.llm.documents import sample_labels
from tarnflow.llm.logistic import LinearModel, fit_logistic, sigmoid
from tarnflow.llm.views import VIEWS, extract_view_features, to_feature_matrix
from tarnflow.llm.workspace import Workspace
from tarnflow.operators.ordering import top_n_per_group
from tarnflow.session import checkpoint


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most ``labelled_rows`` manual labels are used, sampled by a hash of their ids.

    In each round a view pseudo-labels at most ``examples_per_round`` documents, matching the class balance of the
    manual labels. A pseudo-label requires a calibrated probability of at least ``confidence``.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    labelled_rows: int = 20_000
    calibration_share: float = 0.25
    rounds: int = 3
    examples_per_round: int = 1000
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their ensemble (``combination``) and pseudo-label counts (``taught``)."""

    metadata: tuple[str, ...]
    views: dict[str, LinearModel]
    combination: LinearModel
    taught: dict[str, int]


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``docs``. ``labels`` has ``doc_id`` and ``quality``; null or conflicting labels are skipped."""
    with Workspace(docs.sparkSession) as workspace:
        return _co_train(
            workspace.save(extract_view_features(docs, config.metadata)), labels, config
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, a ``keep`` flag and the per-view scores for each row.

    ``keep`` is true for scores of at least 0.5; a model fitted without labels scores every document 0.5. Null text is
    treated as empty, and null metadata as its own category. Long texts are not truncated. Duplicate rows get equal
    scores. Other columns are ignored, and empty input gives an empty result.
    """
    return _score(extract_view_features(docs, model.metadata), model)


def fit_and_score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Run :func:`fit_quality` and :func:`score_quality` on the same documents, reading the texts only once."""
    with Workspace(docs.sparkSession) as workspace:
        features = workspace.save(extract_view_features(docs, config.metadata))
        return checkpoint(_score(features, _co_train(features, labels, config)))


def _co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    sampled_labels = broadcast(
        checkpoint(sample_labels(labels, "quality", config.labelled_rows))
    )
    rows = features.withColumn("example", xxhash64(*VIEWS))
    labelled = (
        rows.join(sampled_labels, "doc_id")
        .orderBy("example", "label")
        .limit(config.labelled_rows)
    )
    # Split by content hash so that duplicates of training texts cannot leak into the calibration set.
    labelled = labelled.withColumn(
        "held_back", hash_fraction("content") < config.calibration_share
    ).toArrow()
    columns = ["example", "label", *VIEWS]
    calibration_set, seed_set = (
        labelled.filter(pc.field("held_back") == flag).select(columns)
        for flag in (True, False)
    )
    positive_rate = (seed_set["label"].to_numpy().sum() + 1) / (len(seed_set) + 2)

    train_sets = dict.fromkeys(VIEWS, seed_set)
    classifiers = {view: _fit_view(view, seed_set, calibration_set) for view in VIEWS}
    for _ in range(config.rounds):
        used_ids = np.concatenate(
            [train_set["example"].to_numpy() for train_set in train_sets.values()]
        )
        candidates = _select_most_confident(
            rows.join(sampled_labels, "doc_id", "anti"),
            classifiers,
            used_ids,
            positive_rate,
            config,
        )
        for student in VIEWS:
            pseudo_labelled = (
                candidates.filter(pc.field("teacher") != student)
                .select(columns)
                .cast(seed_set.schema)
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], pseudo_labelled]
            )
        classifiers = {
            view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
        }

    # Start from the mean of the views' margins and fit a correction to their weights on the calibration set.
    margins = np.column_stack(
        [
            classifiers[view].margin(to_feature_matrix(calibration_set, view))
            for view in VIEWS
        ]
    )
    correction = fit_logistic(
        margins, _soft_labels(calibration_set), offset=margins.mean(axis=1)
    )
    ensemble = LinearModel(correction.weights + 1 / len(VIEWS), correction.intercept)
    return QualityModel(
        config.metadata,
        classifiers,
        ensemble,
        {view: len(train_sets[view]) - len(seed_set) for view in VIEWS},
    )


def _fit_view(view: str, train_set: pa.Table, calibration_set: pa.Table) -> LinearModel:
    """Fit one view's classifier and calibrate its margin with Platt scaling (Platt, 1999)."""
    features = to_feature_matrix(train_set, view)
    mean = features.sum(axis=0) / max(len(features), 1)
    centered = fit_logistic(features - mean, train_set["label"].to_numpy())
    uncalibrated = LinearModel(
        centered.weights, centered.intercept - mean @ centered.weights
    )
    margin = uncalibrated.margin(to_feature_matrix(calibration_set, view))
    correction = fit_logistic(
        margin[:, None], _soft_labels(calibration_set), offset=margin
    )
    scale = 1 + correction.weights[0]
    return LinearModel(
        scale * uncalibrated.weights,
        scale * uncalibrated.intercept + correction.intercept,
    )


def _soft_labels(rows: pa.Table) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence when there are few labels."""
    positive = rows["label"].to_numpy() == 1
    return np.where(
        positive,
        (positive.sum() + 1) / (positive.sum() + 2),
        1 / ((~positive).sum() + 2),
    )


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: dict[str, LinearModel],
    used_ids: np.ndarray,
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Select the unused examples with the highest confidence per ``teacher`` and ``label``, across all partitions."""
    quotas = [
        math.ceil(config.examples_per_round * rate)
        for rate in (1 - positive_rate, positive_rate)
    ]
    min_margin = math.log(config.confidence / (1 - config.confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_ids, indices = np.unique(
                batch["example"].to_numpy(), return_index=True
            )
            batch = batch.take(indices[~np.isin(unique_ids, used_ids)])
            for teacher, classifier in classifiers.items():
                margin = classifier.margin(to_feature_matrix(batch, teacher)).round(9)
                for label, class_margin in enumerate([-margin, margin]):
                    top = np.argsort(-class_margin, kind="stable")[
                        : min(quotas[label], np.sum(class_margin >= min_margin))
                    ]
                    predictions = [
                        np.full(len(top), teacher),
                        np.full(len(top), label, np.int32),
                        class_margin[top],
                    ]
                    names = [*batch.column_names, "teacher", "label", "sureness"]
                    yield pa.record_batch([*batch.take(top), *predictions], names)

    rows = unlabelled.select("example", *VIEWS)
    candidates = rows.mapInArrow(
        select_candidates,
        f"{rows.schema.toNullable().toDDL()}, teacher string, label int, sureness double",
    )
    candidates = candidates.dropDuplicates(["teacher", "example"])
    ranked = top_n_per_group(
        candidates,
        ["teacher", "label"],
        [desc("sureness"), "example"],
        max(quotas),
        "place",
    )
    return ranked.where(
        col("place") <= when(col("label") == 1, quotas[1]).otherwise(quotas[0])
    ).toArrow()


def _score(features: DataFrame, model: QualityModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [
                model.views[view].margin(to_feature_matrix(batch, view))
                for view in VIEWS
            ]
            scores = sigmoid(model.combination.margin(np.column_stack(margins)))
            view_scores = {
                f"{view}_score": sigmoid(margin) for view, margin in zip(VIEWS, margins)
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "keep": scores >= 0.5,
                    **view_scores,
                }
            )

    schema = "doc_id long, score double, keep boolean, content_score double, metadata_score double"
    return features.mapInArrow(score_batches, schema)
