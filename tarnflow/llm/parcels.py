"""Map-side aggregation and compression of small-integer rows into binary payloads for Spark shuffles.

A corpus has about as many distinct trigrams as words. As Spark rows they would take several times the space of
the text; sorted and compressed column by column, they take a few bytes each.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from tarnflow.llm.arrays import find_runs

Columns = Sequence[np.ndarray]
MERGED_AT_ONCE = 2**21


def pack(columns: Columns, compressor: zstandard.ZstdCompressor | None = None) -> bytes:
    """Compress equal-length columns of non-negative integers. Non-decreasing columns are delta-encoded."""
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj()
    header = [len(columns)]
    chunks = []
    for column in columns:
        values = column.astype("<i8")
        use_delta = bool((values[1:] >= values[:-1]).all())
        if use_delta:
            values[1:] -= column[:-1]
        byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        header.append(2 * byte_width + use_delta)
        # Bytes of the same significance are similar, so compress each byte plane as a separate block.
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([bytes(header), *chunks, stream.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decode a payload produced by :func:`pack` into its columns."""
    encodings = [divmod(entry, 2) for entry in parcel[1 : 1 + parcel[0]]]
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(parcel[1 + len(encodings) :])
    )
    planes = np.frombuffer(data, np.uint8).reshape(
        sum(byte_width for byte_width, _ in encodings), -1
    )
    columns = []
    for byte_width, use_delta in encodings:
        values = planes[0].astype(np.int64)
        for byte_index in range(1, byte_width):
            values.view(np.uint8)[byte_index::8] = planes[byte_index]
        columns.append(values.cumsum() if use_delta else values)
        planes = planes[byte_width:]
    return columns


def pack_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield one ``(shard, payload)`` pair per shard. Rows must be sorted by shard."""
    compressor = zstandard.ZstdCompressor(1)
    for start, length in zip(*find_runs(shards)):
        yield int(shards[start]), pack(
            [column[start : start + length] for column in columns], compressor
        )


def sort_order(keys: Columns) -> np.ndarray:
    """Like ``numpy.lexsort``, but the first key is primary. Radix sorts digits bit-packed with their row positions."""
    positions, order = np.arange(len(keys[0])), None
    position_bits = len(positions).bit_length()
    for digit in _radix_digits(keys, 63 - position_bits):
        packed = digit if order is None else digit[order]
        packed <<= position_bits
        packed |= positions
        packed.sort()
        packed &= 2**position_bits - 1
        order = packed if order is None else order[packed]
    return order


def _radix_digits(keys: Columns, size: int) -> Iterator[np.ndarray]:
    """Split the keys' concatenated bits into digits of ``size`` bits, yielding the least significant first."""
    digit = np.zeros(len(keys[0]), np.int64)
    used_bits = 0
    for key in reversed(keys):
        remaining_bits = int(key.max(initial=0)).bit_length()
        while used_bits + remaining_bits > size:
            free_bits = size - used_bits
            yield digit | (key & 2**free_bits - 1) << used_bits
            digit = np.zeros_like(digit)
            used_bits = 0
            key = key >> free_bits
            remaining_bits = remaining_bits - free_bits
        digit |= key << used_bits
        used_bits += remaining_bits
    yield digit


def sum_by_key(keys: Columns, values: Columns = ()) -> list[np.ndarray]:
    """Group by ``keys`` and sum ``values``. Return the key columns followed by the sums, sorted by key."""
    return _sum_by_sorted_key(keys, values, sort_order(keys))[0]


def _sum_by_sorted_key(
    keys: Columns, values: Columns, order: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum by key using the given sort ``order``. Return the aggregated columns and each group's row count."""
    keys = [key[order] for key in keys]
    starts, group_sizes = find_runs(*keys)
    return [
        *(key[starts] for key in keys),
        *(np.add.reduceat(value[order], starts) for value in values),
    ], group_sizes


def merge(payloads: Iterable[bytes], width: int) -> list[np.ndarray]:
    """Sum payloads by key (the first ``width`` columns). Memory scales with distinct keys rather than input size."""
    buffer, pending_rows = [], 0

    def flush_buffer() -> list[np.ndarray]:
        columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
        buffer.clear()
        return sum_by_key(columns[:width], columns[width:])

    for payload in payloads:
        buffer.append(unpack(payload))
        pending_rows += len(buffer[-1][0])
        if pending_rows > MERGED_AT_ONCE:
            buffer.append(flush_buffer())
            pending_rows = 0
    return flush_buffer()


def merge_with_places(
    payloads: Iterable[bytes], width: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Like :func:`merge`, but also return the indices of each payload's rows in the result.

    To bound memory, inputs with more than ``MERGED_AT_ONCE`` rows are merged incrementally and return no indices.
    """
    payloads, consumed, buffer, offsets = iter(payloads), [], [], [0]
    for payload in payloads:
        consumed.append(payload)
        buffer.append(unpack(payload))
        offsets.append(offsets[-1] + len(buffer[-1][0]))
        if offsets[-1] > MERGED_AT_ONCE:
            payloads = chain(iter(consumed), payloads)
            del consumed, buffer
            return merge(payloads, width), []
    columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
    del consumed, buffer
    order = sort_order(columns[:width])
    aggregated, group_sizes = _sum_by_sorted_key(
        columns[:width], columns[width:], order
    )
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return aggregated, np.split(inverse_indices, offsets[1:-1])
