"""Vectorized word tokenization and 64-bit hashing for batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tarnflow.llm.arrays import GOLDEN, mix64, sliding_view, to_byte_buffer

# Longer words are rare enough to be hashed individually.
SHORT_WORD_BYTES = 32
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _normalize_codepoint(codepoint: int) -> int:
    """Lowercase an alphanumeric code point unless that changes its UTF-8 length. Return 0 for other characters."""
    character = chr(codepoint)
    if not character.isalnum():
        return 0
    lower = character.lower()
    return ord(lower) if len(lower.encode()) == len(character.encode()) else codepoint


_NORMALIZED_BYTES = bytes(
    _normalize_codepoint(byte) if byte < 0x80 else byte for byte in range(0x100)
)
_NORMALIZED_CODEPOINTS = np.array(
    [_normalize_codepoint(codepoint) for codepoint in range(0x800)], np.uint16
)


@dataclass
class Words:
    """The words of a batch of texts, in order. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize into alphanumeric runs, lowercasing Latin, Greek and Cyrillic letters."""
        data, text_offsets = _join_with_newlines(texts)
        normalized = _normalize_utf8(data)
        return cls._between(data, normalized, normalized != 0, text_offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A-Z."""
        data, text_offsets = _join_with_newlines(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        return cls._between(
            data, np.frombuffer(data.tobytes().lower(), np.uint8), in_word, text_offsets
        )

    @classmethod
    def _between(
        cls,
        data: np.ndarray,
        normalized: np.ndarray,
        in_word: np.ndarray,
        text_offsets: np.ndarray,
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            normalized,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return self._hash(self.lengths)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word."""
        return self._hash(np.minimum(self.lengths, length))

    def _hash(self, lengths: np.ndarray) -> np.ndarray:
        uint64_view = sliding_view(self.folded, "<u8")
        hashes = lengths.astype(np.uint64) * GOLDEN
        active = slice(None)
        for offset in range(0, SHORT_WORD_BYTES, 8):
            masks = _PREFIX_MASKS[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active] ^ (uint64_view[self.starts[active] + offset] & masks)
            )
            active = np.flatnonzero(lengths > offset + 8)
        for word_index, start in zip(active, self.starts[active]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.folded[start : start + lengths[word_index]]
            )
        return hashes


class HashSet:
    """A set of hashes optimized for vectorized membership tests in which most lookups miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._shift = 64 - min(20, 8 + len(self.hashes).bit_length())
        self._taken = np.zeros(2 ** (64 - self._shift), bool)
        self._taken[self.hashes >> self._shift] = True

    @classmethod
    def of_words(cls, words: Iterable[str]) -> "HashSet":
        return cls(Words.of(pa.array([" ".join(words)])).hashes)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self._taken[(hashes >> self._shift).view(np.int64)]
        candidates = hashes[found]
        found[found.copy()] = (
            self.hashes.take(np.searchsorted(self.hashes, candidates), mode="clip")
            == candidates
        )
        return found


def window_hashes(
    hashes: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that does not cross a text boundary."""
    num_windows = max(0, len(hashes) - ngram_size + 1)
    combined = hashes[:num_windows].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN
        combined += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(row_indices[:num_windows] == row_indices[ngram_size - 1 :])
    return starts, mix64(combined[starts])


def _join_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets, with a newline after each text so no word spans two."""
    data, offsets = to_byte_buffer(texts)
    return np.insert(data, offsets[1:], 0x0A), offsets + np.arange(len(offsets))


def _normalize_utf8(data: np.ndarray) -> np.ndarray:
    """Lowercase UTF-8 text and zero out non-alphanumeric characters."""
    normalized = np.frombuffer(bytearray(data).translate(_NORMALIZED_BYTES), np.uint8)
    lead_offsets = np.flatnonzero(data[:-2] >= 0xC2)
    two_byte_offsets = lead_offsets[data[lead_offsets] < 0xE0]
    codepoints = _NORMALIZED_CODEPOINTS[
        (data[two_byte_offsets] & 0x1F).astype(np.int64) << 6
        | data[two_byte_offsets + 1] & 0x3F
    ]
    normalized[two_byte_offsets] = np.where(codepoints, 0xC0 | codepoints >> 6, 0)
    normalized[two_byte_offsets + 1] = np.where(codepoints, 0x80 | codepoints & 0x3F, 0)
    # The range U+2000 to U+303F contains spaces, punctuation and symbols.
    symbol_offsets = lead_offsets[
        (data[lead_offsets] == 0xE2)
        | (data[lead_offsets] == 0xE3) & (data[lead_offsets + 1] == 0x80)
    ]
    normalized[symbol_offsets[:, None] + np.arange(3)] = 0
    return normalized
