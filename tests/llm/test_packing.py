import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnflow.llm.packing import (
    DEFAULT_TOKENIZER,
    CapacityTree,
    PackingConfig,
    pack_pieces,
    pack_sequences,
)
from tarnflow.llm.queries import packed_pieces
from tarnflow.llm.tokenization import BatchEncoder
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "42",
    "!",
    "😀",
]
FRAGMENTS += [".", ",", "<|endoftext|>"]


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return BatchEncoder(definition(request.param)), Tokenizer.from_str(
        definition(request.param)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_same_token_ids(encoders, texts):
    token_ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])] == expected


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_token_ids_match_when_word_cache_is_full(encoders, monkeypatch):
    monkeypatch.setattr("tarnflow.llm.tokenization.CACHE_BYTES", 2000)
    for seed in range(6):
        assert_same_token_ids(encoders, [generate_text(seed, 200, 2)])


def test_capacity_tree_uses_first_fit():
    tree = CapacityTree(300, 100)
    bin_loads = [0] * 300
    for length in random.Random(0).choices(range(1, 101), k=300):
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_each_token_is_in_exactly_one_piece(spark, ids_of):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 7 % 300)) for doc_id in range(200)
    ] + make_edge_case_rows(30_000)
    pieces = pack_pieces(
        create_documents_df(spark, rows), PackingConfig(capacity=256, group_pieces=200)
    ).collect()
    expected = Counter()
    for doc_id, token_ids in ((doc_id, ids_of(text)) for doc_id, text in rows):
        for start in range(0, len(token_ids), 256):
            chunk = token_ids[start : start + 256]
            expected[
                doc_id,
                start,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                len(token_ids),
            ] += 1
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected
    assert np.mean(get_sequence_lengths(pieces, 256)) > 0.97 * 256
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2


def test_documents_can_be_reconstructed_from_sequences(spark, ids_of):
    rows = [(doc_id, generate_text(doc_id, doc_id * 5)) for doc_id in range(30)]
    chunks_by_doc = defaultdict(dict)
    for sequence in pack_sequences(
        create_documents_df(spark, rows), PackingConfig(capacity=64)
    ).collect():
        for piece in sequence.pieces:
            chunks_by_doc[piece.doc_id][piece.start] = sequence.input_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in rows:
        assert [
            token
            for _, token_ids in sorted(chunks_by_doc[doc_id].items())
            for token in token_ids
        ] == ids_of(text)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(create_documents_df(spark, [])).collect() == []


def test_query_padding_is_under_one_percent(spark, data_root):
    assert (
        np.mean(
            get_sequence_lengths(
                packed_pieces(spark, str(data_root / "sf0.01")).collect(), 2048
            )
        )
        > 0.99 * 2048
    )
