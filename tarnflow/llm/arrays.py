"""NumPy and Arrow helpers for vectorized text processing."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``size`` bytes of ``column`` plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        for start, length in zip(
            *find_runs(lengths_to_offsets(row_sizes)[:-1] // size)
        ):
            yield batch.slice(start, length)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as a contiguous byte buffer and its offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return overlapping ``dtype`` values, one per byte offset in ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps uint64 values one-to-one to pseudorandom values."""
    values = (values ^ (values >> 30)) * MIX_A
    values ^= values >> 27
    values *= MIX_B
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first row is always True."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean ``values`` within each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])
