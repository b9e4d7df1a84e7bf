"""Prefix doubling steps for duplicate span detection, on single and run-length encoded windows.

A window's *first occurrence* is the earliest window with the same words. A *run* is ``size``
consecutive windows of ``doc``, beginning at ``start``, whose first occurrences are also
consecutive: they are in document ``source``, offset by ``shift`` words. A run of *duplicates*
points to another position, while a run of first occurrences points to itself. A *receipt* is a
zero-size marker run recording that its document contains a repeat, whose length is in ``start``.

A window's ``name`` is a 64-bit hash of its words, or of the first occurrences of its two halves. A
second hash selects its bucket. Windows are only compared within a bucket, so the probability of a
false match depends on the bucket size rather than the corpus size.
"""

import numpy as np
import pyarrow as pa

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_row_ids,
    argsort_pairs,
    concat_ranges,
    run_offsets,
    run_starts,
    sorted_unique,
    stable_argsort,
    to_lists,
)
from hangarcast.llm.kernels.parcels import (
    HASH,
    SMALL,
    STEPS,
    PackedLayout,
    Records,
    take,
)
from hangarcast.llm.kernels.words import hash_pairs, hash_windows, split_words

WINDOWS = PackedLayout("bucket", name=HASH, doc=STEPS, start=STEPS)
RUNS = PackedLayout(
    "bucket", doc=STEPS, start=STEPS, size=SMALL, source=STEPS, shift=STEPS
)
# Union of both layouts. Fields that do not apply to a record type are null.
SHUFFLE_RECORDS = PackedLayout("bucket", **WINDOWS.codings | RUNS.codings)


def build_initial_windows(
    texts: pa.RecordBatch, length: int, n_buckets: int
) -> pa.Table:
    """Extract all windows and hash-partition them so that identical windows share a bucket."""
    return _partition_windows(*_extract_windows(texts, length), n_buckets)


def find_duplicate_windows(bucket: pa.Table, n_shards: int) -> pa.Table:
    """Find a bucket's duplicates and partition them by document. Existing runs pass through."""
    existing_runs = bucket.filter(bucket["name"].is_null()).drop_columns("name")
    windows = WINDOWS.unpack(bucket.filter(bucket["name"].is_valid()))
    duplicates = _make_duplicate_runs(windows, *_match_first_occurrences(windows))
    return pa.concat_tables(
        [_partition_runs(duplicates, "doc", n_shards), existing_runs]
    )


def resolve_duplicate_sources(shard: pa.Table, n_shards: int) -> pa.Table:
    """Resolve the output of ``find_duplicate_windows`` to global first occurrences.

    Returns duplicate runs, first-occurrence runs and receipts, partitioned by document.
    """
    runs, receipts = _unpack_runs_and_receipts(shard)
    duplicates = _merge_runs(_resolve_transitive_sources(runs))
    source_runs = duplicates | {
        "doc": duplicates["source"],
        "start": duplicates["start"] + duplicates["shift"],
        "shift": np.zeros_like(duplicates["shift"]),
    }
    return _partition_runs(
        _concat_runs(duplicates, _merge_runs(source_runs), receipts), "doc", n_shards
    )


def extend_windows(shard: pa.Table, length: int, step: int, n_buckets: int) -> pa.Table:
    """Return the windows ``step`` words longer whose subwindows all repeat, plus the receipts.

    If the first occurrences of a window's halves are also ``step`` apart, they form its first
    occurrence, since it cannot occur before its first half. Only the other windows need comparing.
    """
    runs, receipts = _unpack_runs_and_receipts(shard)
    offsets = lengths_to_offsets(runs["size"])
    split_points = sorted_unique(
        np.append(offsets, offsets - step).clip(0, max(offsets[-1] - step, 0))
    )
    left, right = _pieces(runs, split_points), _pieces(runs, split_points + step)
    is_contiguous = (left["doc"] == right["doc"]) & (
        right["start"] - left["start"] == step
    )
    same_source = (left["source"] == right["source"]) & (
        left["shift"] == right["shift"]
    )
    duplicates = take(left, is_contiguous & same_source & _is_duplicate(left))
    left, right = (take(half, is_contiguous & ~same_source) for half in (left, right))
    doc = np.repeat(left["doc"], left["size"])
    start = concat_ranges(left["start"], left["size"])

    new_receipts = take(runs, run_starts(runs["doc"]))
    new_receipts["start"][:], new_receipts["size"][:] = length, 0
    tables = [
        _partition_windows(
            _hash_source_positions(left),
            _hash_source_positions(right),
            doc,
            start,
            n_buckets,
        ),
        _partition_runs(
            _concat_runs(duplicates, receipts, new_receipts), "doc", n_buckets
        ),
    ]
    return pa.concat_tables(tables, promote_options="default")


def find_duplicate_spans(shard: pa.Table, length: int) -> pa.Table:
    """Return each document's ``starts`` and ``ends`` of the spans covered by duplicate windows."""
    runs, _ = _unpack_runs_and_receipts(shard)
    duplicates = take(runs, _is_duplicate(runs))
    doc = duplicates["doc"]
    start = duplicates["start"]
    end = start + duplicates["size"] - 1 + length
    is_span_start = run_starts(doc)
    is_span_start[1:] |= start[1:] > end[:-1]
    span_offsets = np.append(np.flatnonzero(is_span_start), len(doc))
    doc_offsets = run_offsets(doc[is_span_start])
    return pa.table(
        {
            "doc_id": doc[is_span_start][doc_offsets[:-1]],
            "starts": to_lists(start[is_span_start], doc_offsets),
            "ends": to_lists(end[span_offsets[1:] - 1], doc_offsets),
        }
    )


def _extract_windows(texts: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return each window's left-half hash, right-half hash, document id and start position."""
    words = split_words(texts["text"])
    positions = words.window_starts(length)
    half_length = (length + 1) // 2
    row_ids = offsets_to_row_ids(words.bounds)[positions]
    half_hashes = hash_windows(words.hashes(), half_length)
    doc = texts["doc_id"].to_numpy()[row_ids]
    start = positions - words.bounds[row_ids]
    return (
        half_hashes[positions],
        half_hashes[positions + length - half_length],
        doc,
        start,
    )


def _partition_windows(
    left: np.ndarray,
    right: np.ndarray,
    doc: np.ndarray,
    start: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Deduplicate windows locally, then partition them by content hash.

    Local duplicates become runs, partitioned by the document of their local first occurrence. This
    limits skew: however often a passage occurs, its bucket receives one window per input batch.
    """
    windows = {"name": hash_pairs(left, right), "doc": doc, "start": start}
    duplicate_idx, first_idx = _match_first_occurrences(windows)
    local_duplicates = _partition_runs(
        _merge_runs(_make_duplicate_runs(windows, duplicate_idx, first_idx)),
        "source",
        n_buckets,
    )
    buckets = np.delete(hash_pairs(~right, left), duplicate_idx) % n_buckets
    windows = {
        field: np.delete(values, duplicate_idx) for field, values in windows.items()
    }
    tables = [pa.table(WINDOWS.pack(buckets, windows)), local_duplicates]
    return pa.concat_tables(tables, promote_options="default")


def _match_first_occurrences(windows: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate windows, matched by hash, and of each one's earliest match."""
    order = stable_argsort(windows["name"])
    sizes = np.diff(run_offsets(windows["name"][order]))
    repeated_idx, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    group_starts = np.cumsum(sizes) - sizes

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(np.minimum.reduceat(values, group_starts), sizes)

    in_first_document = is_group_min(windows["doc"][repeated_idx])
    starts = np.where(
        in_first_document, windows["start"][repeated_idx], np.iinfo(np.int64).max
    )
    is_first = is_group_min(starts)
    return repeated_idx[~is_first], np.repeat(repeated_idx[is_first], sizes - 1)


def _make_duplicate_runs(
    windows: Records, duplicate_idx: np.ndarray, first_idx: np.ndarray
) -> Records:
    """Build a single-window run for each duplicate, pointing to its first occurrence."""
    doc, start = windows["doc"], windows["start"]
    runs = {
        "doc": doc[duplicate_idx],
        "start": start[duplicate_idx],
        "size": np.ones(len(duplicate_idx), np.int8),
    }
    return runs | {"source": doc[first_idx], "shift": start[first_idx] - runs["start"]}


def _resolve_transitive_sources(duplicates: Records) -> Records:
    """Redirect runs that point to another duplicate to that duplicate's source.

    Expects the output of ``_merge_runs``. Local deduplication only finds the earliest match in its
    batch; the global first occurrence is found later, in that match's bucket.
    """
    docs = sorted_unique(np.append(duplicates["doc"], duplicates["source"]))

    def to_global_position(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        # Texts are smaller than 2 GB, so positions from different documents cannot collide.
        return find_sorted(doc, docs) * 2**31 + start

    size = duplicates["size"]
    offsets = lengths_to_offsets(duplicates["size"])
    starts = to_global_position(duplicates["doc"], duplicates["start"])
    edges = np.column_stack([starts, starts + size]).ravel()
    source_starts = to_global_position(
        duplicates["source"], duplicates["start"] + duplicates["shift"]
    )
    first_edge = np.searchsorted(edges, source_starts, "right")
    n_edges = np.searchsorted(edges, source_starts + size) - first_edge
    split_points = edges[concat_ranges(first_edge, n_edges)] + np.repeat(
        offsets[:-1] - source_starts, n_edges
    )
    segments = _pieces(duplicates, sorted_unique(np.append(offsets, split_points)))

    source_starts = to_global_position(
        segments["source"], segments["start"] + segments["shift"]
    )
    run_idx = np.searchsorted(starts, source_starts, "right") - 1
    is_transitive = (run_idx >= 0) & (source_starts < starts[run_idx] + size[run_idx])
    segments["source"][is_transitive] = duplicates["source"][run_idx[is_transitive]]
    segments["shift"][is_transitive] += duplicates["shift"][run_idx[is_transitive]]
    return segments


def _merge_runs(runs: Records) -> Records:
    """Sort runs by position and merge overlapping or adjacent ones with equal source and shift."""
    runs = _sort_by_position(runs)
    start = runs["start"]
    end = runs["start"] + runs["size"]
    is_group_start = run_starts(runs["doc"], runs["source"], runs["shift"])
    # Offset each group above the previous one so that the running maximum resets per group.
    group_offset = np.cumsum(is_group_start) * end.max(initial=0)
    end = np.maximum.accumulate(end + group_offset) - group_offset
    is_group_start[1:] |= start[1:] > end[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return take(runs, group_starts) | {
        "size": np.maximum.reduceat(end, group_starts) - start[group_starts]
    }


def _pieces(runs: Records, split_points: np.ndarray) -> Records:
    """Split runs at offsets into their concatenated windows. No segment may span two runs."""
    offsets = lengths_to_offsets(runs["size"])
    run_idx = np.searchsorted(offsets, split_points[:-1], "right") - 1
    segments = take(runs, run_idx)
    return segments | {
        "start": segments["start"] + split_points[:-1] - offsets[run_idx],
        "size": np.diff(split_points),
    }


def _hash_source_positions(runs: Records) -> np.ndarray:
    """Hash the document id and start position of each window's first occurrence."""
    size = runs["size"]
    return hash_pairs(
        np.repeat(runs["source"], size),
        concat_ranges(runs["start"] + runs["shift"], size),
    )


def _unpack_runs_and_receipts(shard: pa.Table) -> tuple[Records, Records]:
    records = RUNS.unpack(shard)
    is_receipt = records["size"] == 0
    records, receipts = take(records, ~is_receipt), take(records, is_receipt)
    return _merge_runs(records), receipts


def _is_duplicate(runs: Records) -> np.ndarray:
    return (runs["source"] != runs["doc"]) | (runs["shift"] != 0)


def _concat_runs(*parts: Records) -> Records:
    return {
        field: np.concatenate([part[field] for part in parts]) for field in RUNS.codings
    }


def _partition_runs(runs: Records, partition_key: str, n_partitions: int) -> pa.Table:
    return pa.table(
        RUNS.pack(_document_partition_ids(runs[partition_key], n_partitions), runs)
    )


def _sort_by_position(windows: Records) -> Records:
    return take(windows, argsort_pairs(windows["doc"], windows["start"]))


def _document_partition_ids(doc: np.ndarray, n_partitions: int) -> np.ndarray:
    return hash_pairs(doc, doc) % n_partitions
