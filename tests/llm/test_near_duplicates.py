import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarnflow.llm.bag_minhash import Bags, compute_signatures
from tarnflow.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tarnflow.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    count_shingles,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    weighted_jaccard_similarity,
    words,
)


def cluster_by_brute_force(rows):
    """Compute each row's document ID, duplicate class ID and class size by comparing all pairs."""
    bags, classes = [count_shingles(text) for _, text in rows], [
        {index} for index in range(len(rows))
    ]
    sizes = [bag.total() for bag in bags]
    for i, j in combinations(range(len(rows)), 2):
        is_similar = (
            0.7 * sizes[i] <= sizes[j] <= 1.3 * sizes[i]
            and weighted_jaccard_similarity(bags[i], bags[j]) >= 0.8
        )
        if is_similar or (rows[i][1] or "") == (rows[j][1] or ""):
            merged = classes[i] | classes[j]
            classes = [
                merged if index in merged else members
                for index, members in enumerate(classes)
            ]
    class_ids = [
        min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        for members in classes
    ]
    return Counter(
        (doc_id, class_id, len(members))
        for (doc_id, _), class_id, members in zip(rows, class_ids, classes)
    )


def apply_random_edits(seed, original, num_edits):
    rng, edited = random.Random(seed), list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{seed}x{index}"
    return edited


def make_near_duplicate_rows():
    """Build a large sparse cluster, a transitive chain with dissimilar ends, partial overlaps and edge cases."""
    texts = [
        apply_random_edits(seed, words("base", 200), seed % 7) for seed in range(70)
    ]
    texts += [
        apply_random_edits(100 + seed, texts[seed], 1) for seed in range(5, 70, 7)
    ]
    texts.append(words("chain", 120))
    for step in range(25):
        texts.append(apply_random_edits(200 + step, texts[-1], 2))
    texts += [words("passage", 90) + words(seed, 30) for seed in range(40)]
    texts += [
        words("exact", 44),
        words("exact", 44)[:36],
        words("under", 44),
        words("under", 44)[:35],
    ]
    texts += [
        ["la"] * 50,
        ["la"] * 55,
        ["la"] * 500,
        ["Two", "words"],
        ["two,", "WORDS!"],
    ]
    return list(enumerate(map(" ".join, texts))) + make_edge_case_rows(50_000)


@pytest.mark.parametrize(
    "other", ["a b c " * 40, "a b c " * 7 + "d e f " * 30, "a b c d e f g " * 3, "x"]
)
def test_signatures_estimate_weighted_jaccard_without_bias(other):
    text = "a b c " * 25 + "d e f " * 3 + "g"
    num_registers = 20_000
    signature, other_signature = compute_signatures(
        Bags.of(pa.array([text, other]), 2), num_registers
    )
    assert np.mean(signature == other_signature) == pytest.approx(
        weighted_jaccard_similarity(count_shingles(text, 2), count_shingles(other, 2)),
        abs=2 / num_registers**0.5,
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(seed, seed * 9) for seed in range(30)]
    unbatched = [
        compute_signatures(Bags.of(pa.array([text]), 5), 160)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(Bags.of(pa.array(texts), 5), 160), unbatched
    )


@pytest.mark.parametrize("block_bytes", [2**20, 4000])
def test_classes_match_brute_force_across_block_sizes(spark, block_bytes):
    actual = find_duplicate_classes(
        create_documents_df(spark, make_near_duplicate_rows()),
        MinHashConfig(block_bytes=block_bytes),
    )
    assert Counter(map(tuple, actual.collect())) == cluster_by_brute_force(
        make_near_duplicate_rows()
    )


def test_keeps_one_complete_row_per_duplicate_class(spark):
    rows = [
        (3, generate_text("a", 90)),
        (2, generate_text("a", 88)),
        (4, generate_text("a", 90)),
        *make_edge_case_rows(100),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [2, 9001, 9003, None, 9004, 9005, 9005, 9006, 9007, 2**62]
    assert Counter(
        row.doc_id for row in deduplicated.collect() if (row.doc_id, row.text) in rows
    ) == Counter(expected)


def test_empty_input_returns_no_classes(spark):
    assert find_duplicate_classes(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    actual = near_duplicate_classes(spark, str(data_root / "sf0.001"))
    assert Counter(map(tuple, actual.collect())) == cluster_by_brute_force(
        list(zip(table["doc_id"], table["text"]))
    )
