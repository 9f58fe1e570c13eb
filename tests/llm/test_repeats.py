import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm.queries import repeated_passages
from tarnflow.llm.repeats import find_repeats, remove_repeats
from tarnflow.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


def find_repeats_by_brute_force(rows, length):
    """Yield each row's ID, byte size, repeated spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield doc_id, len(text), tuple(spans), b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )


def test_difference_cover_generates_every_residue():
    assert set(
        ((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@given(
    st.lists(
        st.tuples(st.binary(max_size=3) | st.just(b"\0"), st.integers(1, 150)),
        max_size=4,
    ),
    st.integers(1, 3),
)
@settings(deadline=None, database=None)
def test_buckets_form_suffix_array_with_long_common_prefixes(parts, copies):
    text = b"".join(part * count for part, count in parts) * copies
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), bucket_suffixes=40).buckets(
        np.arange(len(text))
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(200, 2**21), (200, 5000), (24, 2**21)]
)
def test_repeats_match_brute_force(spark, length, shard_bytes):
    passage = generate_text("passage", 80).encode("ascii", "ignore").decode()
    line = generate_text("line", 25)
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {line} {generate_text(-doc_id, 40)}")
        for doc_id in range(1, 60)
    ]
    rows += [
        (60, rows[0][1]),
        (61, rows[1][1][:-30]),
        (62, "a" * 70_000),
        (63, "é" * 99),
        (64, "ab " * 90 + "end"),
    ]
    rows += [
        (65, f"<{passage[:200]}>"),
        (66, f"[{passage[:200]}]"),
        (67, f"({passage[1:200]})"),
    ]
    rows += [
        (68, passage[:120]),
        (69, passage[120:]),
        (70, (generate_text("inner", 50) + " | ") * 2),
        *make_edge_case_rows(60_000),
    ]
    actual = find_repeats(
        create_documents_df(spark, rows), length, shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(find_repeats_by_brute_force(rows, length))


def test_removal_preserves_multibyte_characters_and_schema(spark):
    shared_text = "q" + generate_text("shared", 60) + "q"
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    rows = [
        (1, f"oneé{shared_text}ä"),
        (2, f"two©{shared_text}ö"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: "oneéä",
        2: "two©ö",
        4: None,
        5: "",
        None: "short",
    }


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in find_repeats_by_brute_force(
            list(zip(table["doc_id"], table["text"])), 200
        )
    ]
    assert sorted(
        map(tuple, repeated_passages(spark, str(data_root / "sf0.001")).collect())
    ) == sorted(expected)
