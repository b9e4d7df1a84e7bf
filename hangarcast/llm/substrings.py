"""Deduplicate repeated passages across a corpus using prefix doubling.

The first level compares all windows of a short initial length. Only duplicated windows are doubled
in length and compared again, until no candidates remain. Later levels do not need the text, since
a longer window is identified by its two halves. Duplicates are stored as runs that reference their
first occurrence, so a copied passage of any length is extended as a single record.

Windows are packed at about eleven bytes each and shuffled into buckets of bounded size. Map-side
deduplication prevents bucket skew, even for a passage shared by a third of all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hangarcast.llm.batches import BATCH_BYTES, split_batches
from hangarcast.llm.kernels import doubling
from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    coverage_mask,
    from_lists,
    offsets_to_row_ids,
    reuse_freed_memory,
    row_sums,
    to_lists,
)
from hangarcast.llm.kernels.doubling import SHUFFLE_RECORDS, RUNS
from hangarcast.llm.kernels.parcels import SMALL, decode
from hangarcast.llm.kernels.words import split_words
from hangarcast.llm.tables import (
    WorkTables,
    deliver,
    deduplicate_by_doc_id,
    compute_shard_count,
)
from hangarcast.operators.joins import broadcast_if_small

# Only used to size the first level's buckets. Denser text makes them at most three times as large.
_BYTES_PER_WORD = 6
# Number of levels to run between checkpoints once the window length has reached ``window_words``.
_LEVELS_PER_JOB = 3


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Settings for substring deduplication.

    Repeats of at least ``window_words`` words are removed, regardless of the other settings.
    """

    window_words: int = 20
    first_words: int = 10
    bucket_windows: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.first_words <= self.window_words:
            raise ValueError("first_words runs from 1 to window_words")

    def after(self, length: int) -> int:
        """Return the next window length: double ``length``, without skipping ``window_words``."""
        return (
            min(2 * length, self.window_words)
            if length < self.window_words
            else 2 * length
        )


def find_repeated_spans(
    documents: DataFrame, config: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``longest_repeat``, ``starts`` and ``ends`` for documents with repeats.

    Spans are zero-based, end-exclusive word offsets. They cover every window of ``window_words``
    words that also occurs earlier, in the same document or one with a smaller id, and are null if
    there is no such window. ``longest_repeat`` is the largest tested length at which the document
    had a duplicated window, so the true longest repeat is less than twice that length.
    """
    return _compute_spans(deduplicate_by_doc_id(documents), config)[0]


def remove_repeats(
    documents: DataFrame, config: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``longest_repeat`` and the remaining ``text``.

    Words are split on ASCII whitespace and compared without normalisation. The remaining words are
    joined by single spaces. A null text has no words and becomes empty. Rows with the same id are
    deduplicated, keeping the maximum text. Rows with a null id cannot be ordered, so they are
    excluded from matching. Other columns are ignored, and empty input gives an empty result.
    """
    texts_df = deduplicate_by_doc_id(documents)
    spans_df, n_cells = _compute_spans(texts_df, config)
    joined_df = texts_df.join(broadcast_if_small(spans_df, n_cells), "doc_id", "left")
    schema = (
        "doc_id long, n_words long, n_removed long, longest_repeat long, text string"
    )
    return joined_df.mapInArrow(_remove_spans, schema)


@dataclass(frozen=True)
class _Level:
    """Materialised runs of duplicated windows of one length, sharded by document.

    A first occurrence is stored and counted once per shard that found a duplicate of it.
    ``n_records`` also counts earlier levels' repeat-length markers, which are carried through the
    shuffles with the windows.
    """

    length: int
    windows: DataFrame
    n_windows: int
    n_records: int
    n_shards: int


def _compute_spans(
    texts_df: DataFrame, config: PrefixDoublingConfig
) -> tuple[DataFrame, int]:
    """Return the materialised ``find_repeated_spans`` result and its total of rows and spans."""
    tables = WorkTables(texts_df.sparkSession, "repeated-spans")
    level = _build_first_level(texts_df.filter(F.isnotnull("doc_id")), config, tables)
    while level.length < config.window_words:
        level = _build_next_level(level, 1, config, tables)
    window_words = config.window_words
    runs_df = level.windows.select("bucket", *RUNS.codings)
    spans_df = tables.keep(
        _group_by_bucket(runs_df, level.n_shards).applyInArrow(
            lambda shard: doubling.find_duplicate_spans(shard, window_words),
            "doc_id long, starts array<long>, ends array<long>",
        )
    )
    while level.n_windows:
        level = _build_next_level(level, _LEVELS_PER_JOB, config, tables)

    repeat_lengths_df = level.windows.mapInArrow(
        _unpack_repeat_lengths, "doc_id long, length long"
    )
    longest_df = repeat_lengths_df.groupBy("doc_id").agg(
        F.max("length").alias("longest_repeat")
    )
    result_df, metrics = tables.keep_measured(
        longest_df.join(spans_df, "doc_id", "left"),
        cells=F.count("*") + F.zeroifnull(F.sum(F.array_size("starts"))),
    )
    tables.drop_all_but(result_df)
    return result_df, metrics["cells"]


def _build_first_level(
    texts_df: DataFrame, config: PrefixDoublingConfig, tables: WorkTables
) -> _Level:
    n_bytes = texts_df.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = compute_shard_count(
        tables.spark, n_bytes // _BYTES_PER_WORD, config.bucket_windows
    )
    length = config.first_words

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in split_batches(batches, 2 * BATCH_BYTES):
            yield from doubling.build_initial_windows(
                batch, length, n_buckets
            ).to_batches()

    duplicates_df = _compare_candidates(
        texts_df.mapInArrow(build_windows, SHUFFLE_RECORDS.schema), n_buckets
    )
    return _write_level(duplicates_df, length, n_buckets, tables)


def _build_next_level(
    level: _Level, n_steps: int, config: PrefixDoublingConfig, tables: WorkTables
) -> _Level:
    windows_df = level.windows
    length = level.length
    n_shards = level.n_shards
    n_buckets = compute_shard_count(
        tables.spark, level.n_records, config.bucket_windows
    )
    for _ in range(n_steps):
        next_length = config.after(length)
        windows_df = _compare_candidates(
            _extend_windows(windows_df, n_shards, length, next_length, n_buckets),
            n_buckets,
        )
        length, n_shards = next_length, n_buckets
    next_level = _write_level(windows_df, length, n_shards, tables)
    tables.drop(level.windows)
    return next_level


def _extend_windows(
    windows_df: DataFrame, n_shards: int, length: int, next_length: int, n_buckets: int
) -> DataFrame:
    def extend(shard: pa.Table) -> pa.Table:
        return doubling.extend_windows(shard, length, next_length - length, n_buckets)

    return _group_by_bucket(windows_df, n_shards).applyInArrow(
        extend, SHUFFLE_RECORDS.schema
    )


def _compare_candidates(candidates_df: DataFrame, n_buckets: int) -> DataFrame:
    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return doubling.find_duplicate_windows(bucket, n_buckets)

    def resolve_sources(shard: pa.Table) -> pa.Table:
        packed_runs = doubling.resolve_duplicate_sources(shard, n_buckets)
        sizes, offsets = decode(packed_runs["size"], SMALL)
        with_counts = packed_runs.append_column(
            "n_records", pa.array(row_sums(sizes.clip(1), offsets))
        )
        return with_counts.append_column(
            "n_windows", pa.array(row_sums(sizes, offsets))
        )

    duplicates_df = _group_by_bucket(candidates_df, n_buckets).applyInArrow(
        find_duplicates, RUNS.schema
    )
    schema = f"{RUNS.schema}, n_records long, n_windows long"
    return _group_by_bucket(duplicates_df, n_buckets).applyInArrow(
        resolve_sources, schema
    )


def _write_level(
    windows_df: DataFrame, length: int, n_shards: int, tables: WorkTables
) -> _Level:
    count_exprs = {
        name: F.zeroifnull(F.sum(name)) for name in ("n_records", "n_windows")
    }
    stored_df, metrics = tables.keep_measured(windows_df, **count_exprs)
    return _Level(length, stored_df, n_shards=n_shards, **metrics)


def _group_by_bucket(packed_df: DataFrame, n_buckets: int) -> GroupedData:
    return deliver(packed_df, "bucket", n_buckets).groupBy("bucket")


def _unpack_repeat_lengths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        markers = RUNS.unpack(batch)
        yield pa.record_batch({"doc_id": markers["doc"], "length": markers["start"]})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        (starts, span_offsets), (ends, _) = from_lists(batch["starts"]), from_lists(
            batch["ends"]
        )
        doc_offsets = words.bounds[offsets_to_row_ids(span_offsets)]
        keep_mask = ~coverage_mask(
            starts.to_numpy() + doc_offsets,
            ends.to_numpy() + doc_offsets,
            len(words.codes),
        )
        output_offsets = lengths_to_offsets(keep_mask)[words.bounds]
        remaining_words = to_lists(
            words.vocabulary.take(words.codes[keep_mask]), output_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(output_offsets),
                "longest_repeat": batch["longest_repeat"].fill_null(0),
                "text": pc.binary_join(remaining_words, b" ").view(pa.string()),
            }
        )
