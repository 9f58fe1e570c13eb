import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm.parcels import merge, merge_with_places, pack, sort_order, unpack
from tarnflow.llm.words import HashSet, Words

TEXTS = st.lists(
    st.none() | st.text("aAbéÉяЯ日7 \t\n\x00.,_’。 ", max_size=60), max_size=6
)


def assert_same_words(actual: Words, expected: list[list[str]]):
    all_words = [word for words in expected for word in words]
    assert actual.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_case_insensitive_alphanumeric_runs(texts):
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert_same_words(
        Words.of(pa.array(["skipped", *texts], pa.string())[1:]), expected
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_whitespace_tokenization_lowercases_only_ascii(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    assert_same_words(Words.between_spaces(pa.array(texts, pa.string())), expected)


def test_long_word_hashes_use_every_byte():
    long_words = [
        "a" * length + suffix for length in (7, 8, 31, 32, 33, 5000) for suffix in "bc"
    ]
    assert_same_words(
        Words.of(pa.array([" ".join(long_words)] * 2)), [long_words, long_words]
    )


def test_hash_set_contains_only_given_words():
    hashes = Words.of(pa.array(["red green BLUE grey"])).hashes
    assert HashSet.of_words(["blue", "red"]).holds(hashes).tolist() == [
        True,
        False,
        True,
        False,
    ]
    assert not HashSet.of_words([]).holds(hashes).any()


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**63 - 1), st.integers(0, 70_000)),
        max_size=40,
    )
)
@settings(deadline=None, database=None)
def test_pack_round_trips_and_sort_order_is_lexicographic(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert list(zip(*unpack(pack(columns)))) == rows
    assert [rows[index] for index in sort_order(columns)] == sorted(rows)


def test_incremental_merge_preserves_sums(monkeypatch):
    monkeypatch.setattr("tarnflow.llm.parcels.MERGED_AT_ONCE", 4)
    keys, sums = merge([pack([np.array([2, 1, 2]), np.array([1, 10, 100])])] * 5, 1)
    assert (keys.tolist(), sums.tolist()) == ([1, 2], [50, 505])


def test_indices_are_returned_only_for_single_pass_merge(monkeypatch):
    packed_batches = [
        pack([np.array([2, 7]), np.array([1, 10])]),
        pack([np.array([1, 7, 9]), np.array([5, 5, 5])]),
    ]
    for merge_limit, expected in ((5, [[1, 2], [0, 2, 3]]), (4, []), (1, [])):
        monkeypatch.setattr("tarnflow.llm.parcels.MERGED_AT_ONCE", merge_limit)
        (keys, sums), indices_by_batch = merge_with_places(packed_batches, 1)
        assert (keys.tolist(), sums.tolist()) == ([1, 2, 7, 9], [5, 1, 15, 5])
        assert [indices.tolist() for indices in indices_by_batch] == expected
