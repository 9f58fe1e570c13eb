"""Hash expressions for row fingerprints and deterministic pseudorandom numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)


def row_digest(columns: Iterable[str]) -> Column:
    """Return a SHA-256 digest of the columns, so wide rows can be compared without shuffling their contents.

    Values are length-prefixed, so null, the empty string and the same text split differently
    across columns all produce distinct digests.
    """
    parts = []
    for column in columns:
        text = col(column).cast("string")
        parts += [coalesce(octet_length(text), lit(-1)).cast("string"), text]
    return unhex(sha2(concat_ws(":", *parts), 256))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1], independent of partitioning."""
    return xxhash64(*columns) / 2.0**64 + 0.5
