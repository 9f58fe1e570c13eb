"""Normalize texts to templates by replacing numbers, names and units with typed placeholders (slots).

"Tom walks 3.5 miles" and "Maria walks twelve km" both become "<name> walks <number> <unit>".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarnflow.llm.arrays import mix64, find_runs
from tarnflow.llm.words import HashSet, Words

WORD, NUMBER, NAME, UNIT = range(4)
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Regular plurals ending in "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram kilogram
    ounce pound lb ton tonne milliliter millilitre liter litre gallon quart pint cup second minute hour day week
    month year cent dollar euro rupee peso degree watt volt joule newton acre hectare
""".split()
# Abbreviated units and units with irregular plurals.
OTHER_UNITS = "mm cm km ft inch inches foot feet mg kg oz ml sec min hr mph kph usd eur yen percent".split()
# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does during each every explain
    find for from given he her his how i if in is it its let my no not of on or our she since so solve suppose that
    the their then there these they this those to was we were what when where which while who why with write you your
""".split()

_NUMBER_HASHES = HashSet.of_words(NUMBER_WORDS)
_UNIT_HASHES = HashSet.of_words(
    [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *OTHER_UNITS]
)
_OPENER_HASHES = HashSet.of_words(SENTENCE_OPENERS)


@dataclass
class Tokens:
    """A tokenized batch of texts: each token's hash (``values``), kind and row index, plus per-text ``offsets``."""

    values: np.ndarray
    kinds: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts, ignoring case and punctuation. A number such as 1,200.50 or twenty-five is one token."""
        words = Words.of(texts)
        first_bytes = words.data[words.starts]
        is_digit = (first_bytes >= ord("0")) & (first_bytes <= ord("9"))
        is_capitalized = first_bytes != words.folded[words.starts]
        multibyte = np.flatnonzero(first_bytes >= 0xC0)
        is_capitalized[multibyte] |= (
            words.data[words.starts[multibyte] + 1]
            != words.folded[words.starts[multibyte] + 1]
        )

        kinds = np.zeros(len(first_bytes), np.int8)
        kinds[is_capitalized] = np.where(
            _OPENER_HASHES.holds(words.hashes[is_capitalized]), WORD, NAME
        )
        kinds[_UNIT_HASHES.holds(words.hashes)] = UNIT
        kinds[is_digit | _NUMBER_HASHES.holds(words.hashes)] = NUMBER
        tokens = cls(words.hashes, kinds, words.rows, words.offsets)
        return tokens._joined(_find_number_continuations(words, kinds, is_digit))

    @property
    def template(self) -> np.ndarray:
        """Token hashes with each slot replaced by the placeholder for its kind."""
        return np.where(
            self.kinds == WORD, self.values, _PLACEHOLDER_HASHES[self.kinds]
        )

    def _joined(self, indices: np.ndarray) -> "Tokens":
        """Merge each token at ``indices`` into the preceding token."""
        if not len(indices):
            return self
        run_starts, run_lengths = find_runs(indices - np.arange(len(indices)))
        targets = np.repeat(indices[run_starts] - 1, run_lengths)
        values = self.values.copy()
        np.add.at(
            values,
            targets,
            mix64(values[indices] + (indices - targets).astype(np.uint64)),
        )
        merged_columns = (
            np.delete(column, indices) for column in (values, self.kinds, self.rows)
        )
        return Tokens(
            *merged_columns, self.offsets - np.searchsorted(indices, self.offsets)
        )


def _find_number_continuations(
    words: Words, kinds: np.ndarray, is_digit: np.ndarray
) -> np.ndarray:
    candidates = np.flatnonzero((kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)) + 1
    prev_ends = words.starts[candidates - 1] + words.lengths[candidates - 1]
    separators = words.data[prev_ends]
    is_number_separator = np.where(
        is_digit[candidates],
        np.isin(separators, list(b".,")),
        np.isin(separators, list(b"- ")),
    )
    return candidates[is_number_separator & (words.starts[candidates] == prev_ends + 1)]
