"""Pack small records with the same partition id into one Spark row of binary columns.

With one record per word of a corpus, a separate row costs about 40 bytes and a microsecond per
record. A packed record takes a few bytes, and Spark shuffles it without deserializing it.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    run_offsets,
    to_binary,
)

Records = dict[str, np.ndarray]

# Column encodings: fixed-width 8-byte values (HASH, FLOAT), varints for non-negative integers
# (SMALL), or zigzag delta encoding (STEPS).
HASH = "hash"
FLOAT = "float"
SMALL = "small"
STEPS = "steps"
_FIXED_WIDTH_DTYPES = {HASH: "<i8", FLOAT: "<f8"}


def encode(values: np.ndarray, offsets: np.ndarray, encoding: str) -> pa.BinaryArray:
    """Encode each row of a ragged array as one binary value."""
    if encoding in _FIXED_WIDTH_DTYPES:
        return to_binary(
            np.ascontiguousarray(values, _FIXED_WIDTH_DTYPES[encoding]), 8 * offsets
        )
    values = values.astype(np.int64, copy=False)
    if encoding == STEPS:
        deltas = np.diff(values, prepend=0)
        row_starts = offsets[offsets < len(values)]
        deltas[row_starts] = values[row_starts]
        values = (deltas << 1) ^ (deltas >> 63)
    data, byte_offsets = _to_varints(values.view(np.uint64))
    return to_binary(data, byte_offsets[offsets])


def decode(
    column: pa.Array | pa.ChunkedArray, encoding: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``encode`` into its values and row offsets."""
    data, offsets = from_binary(column)
    if encoding in _FIXED_WIDTH_DTYPES:
        return data.copy().view(_FIXED_WIDTH_DTYPES[encoding]), offsets // 8
    values, ends = _from_varints(data)
    offsets = np.searchsorted(ends, offsets)
    if encoding == SMALL:
        return values.view(np.int64), offsets
    prefix_sums = lengths_to_offsets(
        (values >> np.uint64(1)).view(np.int64) ^ -(values.view(np.int64) & 1)
    )
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def take(records: Records, rows: np.ndarray | slice) -> Records:
    """Select the given rows from every column."""
    return {name: values[rows] for name, values in records.items()}


class PackedLayout:
    """Packed row layout: an int partition column named by ``address``, then binary fields."""

    def __init__(self, address: str, **codings: str):
        self.address, self.codings = address, codings
        self.schema = ", ".join(
            [f"{address} int", *(f"{name} binary" for name in codings)]
        )

    def pack(
        self, partition_ids: np.ndarray, records: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Pack one row per partition id, in ascending order, preserving record order in each."""
        is_sorted = (partition_ids[1:] >= partition_ids[:-1]).all()
        order = slice(None) if is_sorted else argsort_by_partition(partition_ids)
        partition_ids = partition_ids[order].astype(np.int32, copy=False)
        offsets = run_offsets(partition_ids)
        fields = {
            name: encode(records[name][order], offsets, encoding)
            for name, encoding in self.codings.items()
        }
        return pa.record_batch({self.address: partition_ids[offsets[:-1]], **fields})

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> Records:
        """Decode and concatenate the records of all packed rows."""
        return self.unpack_rows(packed)[0]

    def unpack_rows(
        self, packed: pa.Table | pa.RecordBatch
    ) -> tuple[Records, np.ndarray]:
        """Like ``unpack``, but also return the record offsets of the packed rows."""
        records = {}
        for name, encoding in self.codings.items():
            records[name], offsets = decode(packed[name], encoding)
        return records, offsets


def argsort_by_partition(partition_ids: np.ndarray) -> np.ndarray:
    """Return the stable sort order that ``PackedLayout.pack`` uses. Ids must be non-negative."""
    # Downcast because NumPy uses radix sort for integers of 16 bits or fewer.
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode as LEB128 varints: seven bits per byte, low bits first, plus a continuation bit."""
    max_value = int(values.max(initial=0))
    values = values.astype(np.min_scalar_type(max_value))
    if max_value < 128:
        return values, np.arange(len(values) + 1)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, max_value.bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (
            has_more.view(np.uint8) * np.uint8(128)
        )
        remaining = np.flatnonzero(has_more)
        values = values.take(remaining) >> 7
        positions = positions.take(remaining) + 1
    return data, byte_offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning the values and the position of each value's last byte."""
    ends = np.flatnonzero(data < 128)
    if len(ends) == len(data):
        return data.astype(np.uint64), ends
    padded = np.append(data, np.zeros(3, np.uint8))
    windows = np.ndarray(len(data), "<u4", padded, strides=(1,)).copy()
    return _read_varints(windows, np.append(0, ends[:-1] + 1)), ends


def _read_varints(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at ``starts``, given a four-byte window at every byte position."""
    bits = windows.take(starts)
    stop_bits = ~bits & 0x80808080
    # Mask off the bytes after the varint, then remove the continuation bits and compact the rest.
    bits &= stop_bits - 1
    bits = (bits & 0x007F007F) | (bits >> 1 & 0x3F803F80)
    values = ((bits & 0x3FFF) | (bits >> 2 & 0x0FFFC000)).astype(np.uint64)
    remaining = np.flatnonzero(stop_bits == 0)
    if len(remaining):
        values[remaining] |= _read_varints(windows, starts[remaining] + 4) << np.uint64(
            28
        )
    return values
