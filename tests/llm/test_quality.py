from pyspark.sql.functions import avg, col

from tarnflow.llm.documents import in_fold
from tarnflow.llm.quality import (
    CoTrainingConfig,
    fit_and_score_quality,
    fit_quality,
    score_quality,
)
from tarnflow.llm.queries import HELD_OUT_LABEL_FOLD, quality_scores
from tests.llm.corpus import (
    create_documents_df,
    labels,
    make_edge_case_rows,
    generate_text,
    words,
)


def generate_document_text(doc_id):
    """Generate text that is low quality for one site in three: symbol-heavy at first, mostly just uppercase later."""
    if doc_id % 3:
        return generate_text(doc_id, 60)
    return (
        "$".join(words(doc_id, 60))
        if doc_id < 300 or doc_id % 4 == 0
        else generate_text(doc_id, 60).upper()
    )


def test_co_training_learns_unlabelled_low_quality_pattern_from_metadata(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_document_text(doc_id)) for doc_id in range(1200)]
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], "quality"
    )
    unseen_uppercase_df = create_documents_df(
        spark, [(1, generate_text("new", 60).upper())]
    )
    baseline, co_trained = (
        fit_quality(
            docs_df, labels_df, CoTrainingConfig(rounds=rounds, examples_per_round=200)
        )
        for rounds in (0, 3)
    )
    assert min(co_trained.taught.values()) > max(baseline.taught.values()) == 0
    baseline_score, co_trained_score = (
        score_quality(unseen_uppercase_df, model).first().content_score
        for model in (baseline, co_trained)
    )
    assert co_trained_score < 0.1 and baseline_score > 0.5
    assert all(
        row.keep == (row.doc_id % 3 > 0)
        for row in score_quality(docs_df, co_trained).collect()
    )


def test_scores_every_edge_case_row(spark):
    labels_df = labels(
        spark,
        [
            (9001, 0),
            (9004, 1),
            (9004, 1),
            (9005, 1),
            (9005, 0),
            (None, 1),
            (9006, None),
        ],
        "quality",
    )
    scored_rows = fit_and_score_quality(
        create_documents_df(spark, make_edge_case_rows()), labels_df
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows(0))
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({round(row.score, 12) for row in scored_rows if row.doc_id == 9004}) == 1


def test_empty_tables(spark):
    model = fit_quality(create_documents_df(spark, []), labels(spark, [], "quality"))
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    assert tuple(
        score_quality(create_documents_df(spark, [(1, "text")]), model).first()
    )[:3] == (1, 0.5, True)


def test_query_accuracy_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    held_out_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        in_fold(*HELD_OUT_LABEL_FOLD)
    )
    scored_df = quality_scores(spark, str(data_dir)).join(held_out_df, "doc_id")
    assert (
        scored_df.agg(
            avg((col("keep").cast("int") == col("quality")).cast("int"))
        ).first()[0]
        >= 0.97
    )
