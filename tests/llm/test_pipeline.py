from pathlib import Path

import corpus_pipeline
from tarnflow.session import get_shared_dir
from tests.llm.corpus import (
    create_documents_df,
    items,
    labels,
    make_edge_case_rows,
    generate_text,
)

# Synthetic toxic text, written for this test.
TOXIC_TEXT = "you pathetic stupid idiot, worthless moron"


def test_each_stage_removes_its_target_content(spark, tmp_path):
    passage = generate_text("passage", 60)
    question = generate_text("question", 20)
    clean_ids, toxic_ids = range(100), range(100, 125)
    rows = [(n, generate_text(n, 80)) for n in clean_ids] + [
        (n, f"{generate_text(n, 60)} {TOXIC_TEXT}") for n in toxic_ids
    ]
    rows += [(200, generate_text(1, 80)), (201, generate_text(2, 80) + " more")]
    rows += [
        (300, f"{generate_text(300, 80)}<{passage}>"),
        (301, f"{generate_text(301, 80)}[{passage}]"),
    ]
    rows += [
        (400, f"{generate_text(400, 80)} {question}"),
        *make_edge_case_rows(50_000),
    ]
    labels(
        spark, [(n, int(n in toxic_ids)) for n in range(0, 125, 2)], "toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    items(spark, [(1, question)]).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df, removed_by_stage = create_documents_df(spark, rows), {}
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        texts = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        removed_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= removed_by_stage[name]
    assert list(removed_by_stage.values()) == [
        set(toxic_ids),
        {200, 201, 9002},
        set(),
        {400},
        set(),
    ]
    assert texts[300] == (
        f"{generate_text(300, 80)}<>",
        len(generate_text(300, 80)) + 2,
    )
    assert all(texts[doc_id][0] == generate_text(doc_id, 80) for doc_id in clean_ids)


def test_empty_input_returns_no_pieces_and_cleans_up_work_dir(spark, tmp_path):
    tables = {
        "documents": create_documents_df(spark, []),
        "labels": labels(spark, [], "toxic"),
        "benchmark": items(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert not list(Path(get_shared_dir(spark)).glob("work-*"))
