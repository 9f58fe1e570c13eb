from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tarnflow.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    longest_common_extensions,
    compare_versions,
    fingerprint,
    spans_equal,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows

TEXT = st.text("a\x00😀", max_size=25)
POSITION = st.integers(0, 25)


@given(TEXT, POSITION, TEXT, POSITION, POSITION)
@settings(deadline=None, database=None, max_examples=500)
def test_hash_comparisons_match_string_comparisons(
    left, left_start, right, right_start, length
):
    common_length = len(commonprefix([left[left_start:], right[right_start:]]))
    in_bounds = left_start <= len(left) and right_start <= len(right)
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    assert left_hashes.extension(left_start, right_hashes, right_start) == common_length
    assert left_hashes.span_equals(left_start, right_hashes, right_start, length) == (
        in_bounds and length <= common_length
    )
    assert left_hashes.extension_before(len(left), right_hashes, len(right)) == len(
        commonprefix([left[::-1], right[::-1]])
    )
    assert (
        (left_hashes.fingerprint == right_hashes.fingerprint)
        == (left_hashes.likeness(right_hashes) == 1)
        == (left == right)
    )


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    rows = (
        create_documents_df(spark, make_edge_case_rows(50_000))
        .select("text", fingerprint(col("text")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows(0))
    for text, actual in rows:
        expected = [len(text or ""), 0, 0, 0]
        for character in reversed(text or ""):
            code = ord(character) + 1
            expected[1:] = [
                (value * base + code) % prime
                for value, (prime, base) in zip(expected[1:], HASH_PARAMS)
            ]
        assert actual == "".join(f"{value:08x}" for value in expected)


def test_column_functions_compare_spans_and_versions(spark):
    text = col("text")
    other = lit("the cat ran on the mat")
    comparisons = [
        spans_equal(
            text, other, expr("array((0, 15, 4), (8, 8, 3), (20, 20, 5), (null, 0, 1))")
        ),
        longest_common_extensions(
            text, other, expr("array((0, 0), (11, 11), (-1, 0))")
        ),
        compare_versions(text, other, text, lit(None).cast("string"))["likeness"],
    ]
    rows = (
        create_documents_df(spark, [(1, "the cat sat on the mat"), (2, None)])
        .orderBy("doc_id")
        .select(*comparisons)
        .collect()
    )
    assert tuple(rows[0]) == (
        [True, False, False, None],
        [8, 11, 0],
        [1, 19 / 22, 1, 0],
    )
    assert tuple(rows[1]) == ([False, False, False, None], [0, 0, 0], [1, 0, 1, 1])
    assert create_documents_df(spark, []).select(*comparisons).collect() == []
