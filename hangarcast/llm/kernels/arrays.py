"""Utilities for ragged NumPy arrays, stored as flat values plus *offsets* that delimit each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Just under the upper limit of glibc's dynamic mmap threshold.
_REUSED_BYTES = 31 << 20


def reuse_freed_memory() -> None:
    """Avoid page faults on temporary arrays by letting the process retain about 60 MB of memory.

    glibc returns free memory to the OS once it exceeds twice the largest block freed so far.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For booleans, count the true values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal values across all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integer keys, several times faster than ``np.argsort``.

    Indices are packed into the low bits of the keys to use NumPy's vectorised sort. If packing
    truncates the keys, a second sort finishes the nearly sorted result.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64, copy=False) - keys.min()).view(np.uint64)
    truncated_bits = max(int(packed.max()).bit_length() + index_bits - 64, 0)
    packed >>= np.uint64(truncated_bits)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64)
    order &= (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def argsort_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by ``primary``, then by ``secondary``."""
    mins = [int(column.min(initial=0)) for column in (primary, secondary)]
    spans = [
        int(column.max(initial=0)) - low + 1
        for column, low in zip((primary, secondary), mins)
    ]
    if spans[0] * spans[1] < 1 << 63:
        return stable_argsort(
            (primary.astype(np.int64) - mins[0]) * spans[1] + (secondary - mins[1])
        )
    order = stable_argsort(secondary)
    return order[stable_argsort(primary[order])]


def pair_runs(
    primary: np.ndarray, secondary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``argsort_pairs`` indices and the ``run_starts`` mask of the sorted pairs."""
    order = argsort_pairs(primary, secondary)
    return order, run_starts(primary[order], secondary[order])


def find_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; a heavier row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating nulls as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
