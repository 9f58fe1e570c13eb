"""Document fingerprints based on polynomial prefix hashes.

Entry i of a text's prefix array is the sum of c[j] * base ** j over its first i code points, modulo a prime.
The difference of two entries is the hash of the span between them times a power of the base. Any two spans, from
the same or different texts, can therefore be compared in constant time, and the longest common extension from any
two positions is found by binary search. Using three primes gives a collision rate of about one in 2 ** 93
comparisons. The hash is not designed to resist adversarial input.

The functions in this module return column expressions: they accept columns of any name, leave other columns
unchanged, and require no shuffle. Positions are zero-based code point offsets. Null texts are treated as empty,
long texts are hashed in full, and results are deterministic.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarnflow.llm.workers import prepare_workers

# The three largest primes below 2 ** 31, each with an arbitrary base.
HASH_PARAMS = (
    (2147483647, 1103515245),
    (2147483629, 1540483477),
    (2147483587, 1812433253),
)


class PrefixHashes:
    """Prefix hash arrays for a single text."""

    _powers = np.ones((len(HASH_PARAMS), 1), np.uint64)

    def __init__(self, text: str | None):
        codes = (
            np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64)
            + 1
        )
        self.length = len(codes)
        self._sums = np.zeros((len(HASH_PARAMS), self.length + 1), np.uint64)
        for (prime, _), powers, sums in zip(
            HASH_PARAMS, self._powers_up_to(self.length), self._sums
        ):
            terms = codes * powers[: self.length]
            # A sum of terms below the prime cannot overflow, so its modular reduction is deferred until it is read.
            terms -= terms // np.uint64(prime) * np.uint64(prime)
            terms.cumsum(out=sums[1:])

    @property
    def fingerprint(self) -> str:
        """The text length and final prefix hashes, encoded as 32 hexadecimal digits."""
        hashes = [
            total % prime
            for total, (prime, _) in zip(self._sums[:, -1].tolist(), HASH_PARAMS)
        ]
        return "".join(f"{value:08x}" for value in (self.length, *hashes))

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether two spans are equal, or False if either is out of bounds."""
        if (
            min(
                start,
                other_start,
                length,
                self.length - start - length,
                other.length - other_start - length,
            )
            < 0
        ):
            return False
        for row, (prime, _) in enumerate(HASH_PARAMS):
            span_hash = self._sums.item(row, start + length) - self._sums.item(
                row, start
            )
            other_hash = other._sums.item(row, other_start + length) - other._sums.item(
                row, other_start
            )
            if (
                span_hash * self._powers.item(row, other_start)
                - other_hash * self._powers.item(row, start)
            ) % prime:
                return False
        return True

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the length, in code points, of the longest common extension from the two positions."""
        limit = min(self.length - start, other.length - other_start)
        return _search_max_length(
            limit, lambda length: self.span_equals(start, other, other_start, length)
        )

    def extension_before(self, end: int, other: "PrefixHashes", other_end: int) -> int:
        """Return the length, in code points, of the longest common suffix ending just before the two positions."""
        limit = min(end, other_end)
        return _search_max_length(
            limit,
            lambda length: self.span_equals(
                end - length, other, other_end - length, length
            ),
        )

    def likeness(self, other: "PrefixHashes") -> float:
        """Return the fraction of the longer text covered by the common prefix and suffix; 1 for identical texts."""
        min_length, max_length = sorted([self.length, other.length])
        overlap = self.extension(0, other, 0) + self.extension_before(
            self.length, other, other.length
        )
        return min(overlap, min_length) / max_length if max_length else 1.0

    @classmethod
    def _powers_up_to(cls, exponent: int) -> np.ndarray:
        while (size := cls._powers.shape[1]) <= exponent:
            next_powers = [
                row * pow(base, size, prime) % prime
                for row, (prime, base) in zip(cls._powers, HASH_PARAMS)
            ]
            cls._powers = np.hstack([cls._powers, next_powers])
        return cls._powers


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text."""
    return _apply_row_udf(lambda value: PrefixHashes(value).fingerprint, "string", text)


def spans_equal(text: Column, other: Column, spans: Column) -> Column:
    """Test span equality for each (start, start in ``other``, length) struct in the ``spans`` array.

    Both texts are hashed once, regardless of the number of spans. A struct with a null field produces null.
    """
    return _apply_row_udf(
        _make_span_evaluator(PrefixHashes.span_equals),
        "array<boolean>",
        text,
        other,
        spans,
    )


def longest_common_extensions(text: Column, other: Column, starts: Column) -> Column:
    """Return the longest common extension length for each (start, start in ``other``) struct in ``starts``."""
    return _apply_row_udf(
        _make_span_evaluator(PrefixHashes.extension), "array<long>", text, other, starts
    )


def compare_versions(text: Column, *versions: Column) -> Column:
    """Return an array of ``fingerprint`` and similarity to ``text`` (``likeness``) for the text, then each version."""

    def compare(*texts: str | None) -> list[tuple[str, float]]:
        baseline, *others = map(PrefixHashes, texts)
        return [
            (baseline.fingerprint, 1.0),
            *((other.fingerprint, baseline.likeness(other)) for other in others),
        ]

    return _apply_row_udf(
        compare, "array<struct<fingerprint: string, likeness: double>>", text, *versions
    )


def _search_max_length(limit: int, predicate: Callable[[int], bool]) -> int:
    """Binary search for the largest length up to ``limit`` that satisfies ``predicate``; return 0 if none does."""
    low, high = 0, limit
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if predicate(middle) else (low, middle - 1)
    return low


def _make_span_evaluator(method: Callable) -> Callable:
    def evaluate(
        text: str | None, other: str | None, queries: list[dict | None] | None
    ) -> list:
        hashes = PrefixHashes(text)
        other_hashes = PrefixHashes(other)
        query_args = [
            list(query.values()) if query else [None] for query in queries or []
        ]
        return [
            None if None in args else method(hashes, args[0], other_hashes, *args[1:])
            for args in query_args
        ]

    return evaluate


def _apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` row by row within each Arrow batch, so only one row's prefix arrays are in memory at a time."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return arrow_udf(apply, return_type)(*columns)
