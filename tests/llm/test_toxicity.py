import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tarnflow.llm.label_model import UNLABELLED, LabelModel
from tarnflow.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tarnflow.llm.queries import toxicity_scores
from tarnflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    create_documents_df,
    labels,
    make_edge_case_rows,
    generate_text,
)

# Synthetic toxic text, written for these tests. The terms in UNSEEN_TOXIC_TEXT are not in any word list.
KNOWN_TOXIC_TEXT = "shut up, you are such a pathetic stupid idiot, worthless moron"
UNSEEN_TOXIC_TEXT = "grumbleworts snarfling"


def make_corpus(toxic_text, start_id=0):
    """Return 300 ``(doc_id, text)`` rows, with ``toxic_text`` inserted into every fifth one."""
    return [
        (
            n,
            f"{generate_text(n, 30)} {'' if n % 5 else toxic_text} {generate_text(-n, 30)}",
        )
        for n in range(start_id, start_id + 300)
    ]


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 3))
    rows, columns = np.nonzero(features)
    for matrix in (
        features,
        SparseMatrix(rows, columns, features[rows, columns], features.shape),
    ):
        model = fit_logistic(matrix, sigmoid(features @ [2, -1, 0] + 0.5), penalty=1e-6)
        assert [*model.weights, model.intercept] == pytest.approx(
            [2, -1, 0, 0.5], abs=0.01
        )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(30_000) < 0.3
    accuracies = [0.95, 0.9, 0.85, 0.9, 0.8, 0.7]
    votes = np.column_stack(
        [
            true_labels ^ (rng.random(len(true_labels)) > accuracy)
            for accuracy in accuracies
        ]
    )
    votes = np.column_stack([votes, votes[:, -1], votes[:, -1]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.accuracies == pytest.approx([*accuracies, 0.7, 0.7], abs=0.03)
    assert (model.correlations[5, 7], model.correlations[0, 1]) == pytest.approx(
        (1, 0), abs=0.1
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > 0.98
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels)
    )


def test_classifier_trains_on_weak_supervision_alone(spark):
    model = fit_toxicity(create_documents_df(spark, make_corpus(KNOWN_TOXIC_TEXT)))
    scored_rows = score_toxicity(
        create_documents_df(spark, make_corpus(KNOWN_TOXIC_TEXT, 1000)), model
    ).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored_rows)


def test_learns_new_terms_from_labels_and_retains_edge_case_rows(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(120)] + [
        (1, 0),
        (2, 1),
        (None, 1),
        (9001, 0),
        (9004, None),
    ]
    model = fit_toxicity(
        create_documents_df(
            spark, make_corpus(UNSEEN_TOXIC_TEXT) + make_edge_case_rows(100)
        ),
        labels(spark, label_rows, "toxic"),
    )
    long_toxic_row = (
        5,
        generate_text("long", 100_000) + f" {UNSEEN_TOXIC_TEXT}" * 1000,
    )
    docs_df = create_documents_df(
        spark,
        [*make_corpus(UNSEEN_TOXIC_TEXT, 1000), *make_edge_case_rows(), long_toxic_row],
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    filtered_df = drop_toxic(docs_df, model)
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [
        5,
        *range(1000, 1300, 5),
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        docs_df.dtypes,
        240 + len(make_edge_case_rows(0)),
    )


def test_empty_tables(spark):
    model = fit_toxicity(create_documents_df(spark, []), labels(spark, [], "toxic"))
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert drop_toxic(create_documents_df(spark, [(1, "fine")]), model).count() == 1


def test_query_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, str(data_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.agg(
        expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
