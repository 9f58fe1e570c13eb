import pyarrow.parquet as pq
import pytest

from tarnflow.llm.decontamination import drop_contaminated, find_contamination
from tarnflow.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    create_documents_df,
    items,
    make_edge_case_rows,
    generate_text,
)

# These benchmark questions are synthetic.
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {} to the park. How much farther than {} does {} walk before {} rests?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Ann", "Tom"
)
PASSAGE = generate_text("item", 50)
BENCHMARK = [
    (1, QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "which planet has most moons"),
    (5, "yes or no"),
    (6, None),
]
BENCHMARK += [(7, ""), (None, generate_text("unnumbered", 20))]
CASES = {
    "verbatim": (QUESTION, 1, False),
    "other_case_and_marks": (QUESTION.upper().replace(" ", ",\n"), 1, False),
    "other_values": (
        QUESTION_TEMPLATE.format(
            "Éva", "1,200.5", "km", "Mia", "twenty-five", "km", "Éva", "Mia", "Éva"
        ),
        1,
        True,
    ),
    "inconsistent_values": (
        QUESTION_TEMPLATE.format(
            "Bob", 4, "km", "Eva", 9, "hours", "Kim", "Lea", "Max"
        ),
        None,
        False,
    ),
    "part_of_an_item": (" ".join(PASSAGE.split()[20:33]), 2, False),
    "a_common_phrase": (" ".join(PASSAGE.split()[20:29]), None, False),
    "short_item": ("Which planet has most moons?", 4, False),
    "too_short_an_item": ("yes or no", None, False),
    "another_question": (
        "Tom buys 3 kg of pears and Ann sells 5 kg of plums. How much fruit has Tom?",
        None,
        False,
    ),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {case[0]} {generate_text(-n, 30)}")
        for n, case in enumerate(CASES.values())
    ]
    rows += [
        (100, f"{generate_text('long', 300_000)} {QUESTION}"),
        (101, generate_text("unnumbered", 20)),
        *make_edge_case_rows(100),
    ]
    return find_contamination(
        create_documents_df(spark, rows), items(spark, BENCHMARK)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_classifies_injected_contamination_cases(judged, name):
    (row,) = (row for row in judged if row.doc_id == list(CASES).index(name))
    _, item_id, reparameterised = CASES[name]
    assert (row.contaminated, row.n_items) == (item_id is not None,) * 2
    assert (row.item_id, row.reparameterised) == (item_id, reparameterised)


def test_returns_one_result_per_edge_case_row(judged):
    edge_cases = [row for row in judged if row.doc_id is None or row.doc_id >= 100]
    assert len(edge_cases) == 2 + len(make_edge_case_rows(0))
    assert {
        (row.doc_id, row.item_id, row.coverage)
        for row in edge_cases
        if row.contaminated
    } == {(100, 1, 1), (101, None, 1)}


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = create_documents_df(
        spark,
        [
            (1, QUESTION),
            (1, "clean"),
            (None, QUESTION),
            (None, None),
            (2, PASSAGE),
            (2, PASSAGE),
        ],
    )
    clean_docs = drop_contaminated(docs, items(spark, BENCHMARK))
    assert clean_docs.dtypes == docs.dtypes
    assert {(row.doc_id, row.text) for row in clean_docs.collect()} == {
        (1, "clean"),
        (None, None),
    }


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), items(spark, BENCHMARK)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [(1, QUESTION)]), items(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    benchmark_texts = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(text in doc["text"] for text in benchmark_texts)
    }
    actual = {
        row.doc_id
        for row in benchmark_leaks(spark, str(data_dir)).where("contaminated").collect()
    }
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)
