"""Batch tokenization that produces the same token IDs as the ``tokenizers`` library."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tarnflow.llm.arrays import to_byte_buffer

CACHE_BYTES = 16 * 2**20
TOKENIZER_BATCH_SIZE = 2048
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class BatchEncoder:
    """Encodes texts without adding special tokens.

    A byte-level tokenizer never merges a word with the following space, comma or period, so texts are split at
    those boundaries and a word is encoded only on a cache miss. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the per-text offsets. Nulls are treated as empty strings."""
        if not self._by_word:
            ids = self._encode_each(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words, encoding and caching any misses.

        When the cache is full, the newer half is evicted, since frequent words tend to be seen early.
        """
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, self._encode_each(misses)])
        num_retained = (
            len(all_words)
            if all_words.nbytes + ids.nbytes <= CACHE_BYTES
            else len(all_words) // 2
        )
        self._words, self._ids = all_words[:num_retained], ids[:num_retained]
        return ids.take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start in range(0, len(texts), TOKENIZER_BATCH_SIZE):
            batch = texts[start : start + TOKENIZER_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """Return the encoder shared by a Python worker's tasks. Parallelism defaults to off, as a worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(_needs_context(token) for token in definition["added_tokens"])
    )


def _needs_context(added_token: dict) -> bool:
    return (
        bool(set(" ,.") & set(added_token["content"]))
        or added_token["rstrip"]
        or added_token["single_word"]
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which it is safe to split.

    These are text boundaries, spaces known not to follow whitespace, and commas and periods that follow a-z.
    """
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    spaces = spaces[data[spaces - 1] > 0x20]
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces - 1] < 0x80) | ~np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
