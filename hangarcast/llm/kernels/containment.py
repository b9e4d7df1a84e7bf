"""A prefix-filtered containment join of benchmark passages with the windows of a batch of texts.

A *probe* is a contiguous token sequence from one benchmark item. A text window of the same length
matches if it contains at least ``t`` of the probe's ``size`` distinct shingles. Any match must
contain one of the ``size - t + 1`` rarest shingles, so only those are looked up.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    run_starts,
    slices_by_weight,
    sorted_unique,
)
from hangarcast.llm.kernels.words import TokenizedTexts, hash_windows, split_words

# Chunk size, in array elements, for expanding candidates.
_CELLS = 1 << 20


class Spans(NamedTuple):
    """Token spans that match a benchmark item's probes, with positions relative to the batch."""

    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    containment: np.ndarray


class ProbeIndex:
    """An index of probes from benchmark items. Each item must be at least one shingle long."""

    def __init__(
        self, items: pa.Array, separators: bytes, width: int, probe_words: int | None
    ):
        tokens = split_words(items, separators, lower=True)
        self.width = width
        self.vocabulary = tokens.vocabulary
        self.codes = tokens.codes
        shingle_hashes = hash_windows(tokens.codes, width)
        self.keys = sorted_unique(shingle_hashes[tokens.window_starts(width)])
        self.shingles = find_sorted(shingle_hashes, self.keys).astype(np.int32)
        lengths = np.minimum(tokens.counts(), probe_words or tokens.counts())
        n_probes = tokens.counts() - lengths + 1
        self.item = offsets_to_row_ids(lengths_to_offsets(n_probes))
        self.start = concat_ranges(tokens.bounds[:-1], n_probes).astype(np.int32)
        self.length = lengths[self.item].astype(np.int32)

    def look_up(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return this index's token ID and shingle ID for each position, or -1 if unknown."""
        token_ids = (
            pc.index_in(tokens.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        starts = tokens.window_starts(self.width)
        unknown_cumsum = lengths_to_offsets(token_ids < 0)
        starts = starts[unknown_cumsum[starts] == unknown_cumsum[starts + self.width]]
        shingle_ids = np.full(len(token_ids), -1)
        shingle_ids[starts] = find_sorted(
            hash_windows(token_ids, self.width)[starts], self.keys
        )
        return token_ids, shingle_ids

    def tagged(
        self, shingle_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each span's shingle IDs with the span index packed into the upper 32 bits."""
        counts = lengths - self.width + 1
        return (
            offsets_to_row_ids(lengths_to_offsets(counts)).astype(np.int64) << 32
            | shingle_ids[concat_ranges(starts, counts)]
        )


class PrefixJoin:
    """An inverted index of each probe's rarest shingles, ranked by corpus frequency."""

    def __init__(
        self,
        probes: ProbeIndex,
        frequencies: np.ndarray,
        threshold_pct: int,
        verbatim: bool,
    ):
        self.probes = probes
        self.percent = threshold_pct
        self.verbatim = verbatim
        chunks = slices_by_weight(probes.length, _CELLS)
        parts = zip(*(self._prefixes(chunk, frequencies) for chunk in chunks))
        self.size, shingle_ids, probe_ids, offsets = map(np.concatenate, parts)
        order = np.argsort(shingle_ids)
        self.list_bounds = lengths_to_offsets(
            np.bincount(shingle_ids, minlength=len(probes.keys))
        )
        self.listed_probe = probe_ids[order]
        self.listed_offset = offsets[order]

    def spans(self, tokens: TokenizedTexts) -> Iterator[Spans]:
        """Yield the windows that match a probe, merging overlapping windows of the same item."""
        token_ids, shingle_ids = self.probes.look_up(tokens)
        known_cumsum = lengths_to_offsets(shingle_ids >= 0)
        positions = np.flatnonzero(shingle_ids >= 0)
        posting_starts = self.list_bounds[shingle_ids[positions]]
        counts = self.list_bounds[shingle_ids[positions] + 1] - posting_starts
        max_probe_length = int(self.probes.length.max())
        for hit_chunk in slices_by_weight(counts, _CELLS // max_probe_length):
            postings = concat_ranges(posting_starts[hit_chunk], counts[hit_chunk])
            hits = np.repeat(positions[hit_chunk], counts[hit_chunk])
            probe_ids, starts, ends = self._windows(
                postings, hits, tokens.bounds, known_cumsum
            )
            for chunk in slices_by_weight(self.probes.length[probe_ids], _CELLS):
                yield self._verify(
                    probe_ids[chunk], starts[chunk], ends[chunk], token_ids, shingle_ids
                )

    def _needed(self, sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * sizes // 100)

    def _prefixes(
        self, chunk: slice, frequencies: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a chunk's probe sizes and each prefix entry's shingle ID, probe ID and offset."""
        probes = self.probes
        packed_keys = probes.tagged(
            probes.shingles, probes.start[chunk], probes.length[chunk]
        )
        unique_keys, first_indices = np.unique(packed_keys, return_index=True)
        probe_ids = unique_keys >> 32
        shingle_ids = unique_keys & 0xFFFFFFFF
        offsets = (
            first_indices
            - lengths_to_offsets(probes.length[chunk] - probes.width + 1)[probe_ids]
        )
        sizes = np.bincount(probe_ids)
        frequency_order = np.lexsort((frequencies[shingle_ids], probe_ids))
        prefix = frequency_order[
            concat_ranges(
                lengths_to_offsets(sizes)[:-1], sizes - self._needed(sizes) + 1
            )
        ]
        return (
            sizes,
            shingle_ids[prefix],
            probe_ids[prefix] + chunk.start,
            offsets[prefix],
        )

    def _windows(
        self,
        postings: np.ndarray,
        hits: np.ndarray,
        text_offsets: np.ndarray,
        known_cumsum: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe IDs, starts and ends of the candidate windows around the hits."""
        probe_ids = self.listed_probe[postings]
        width = self.probes.width
        lengths = self.probes.length[probe_ids]
        text_ids = np.searchsorted(text_offsets, hits, "right") - 1
        text_starts = text_offsets[text_ids]
        text_ends = text_offsets[text_ids + 1]
        # Length filter: the text must be long enough to contain the required shingles.
        min_lengths = (
            lengths if self.verbatim else self._needed(self.size[probe_ids]) + width - 1
        )
        is_long_enough = text_ends - text_starts >= min_lengths
        # Positional filters: the window must lie within the text, cover the hit (at the same offset
        # for a verbatim probe), and have a known benchmark shingle at enough positions.
        aligned_starts = hits - self.listed_offset[postings]
        min_starts, max_starts = (
            (aligned_starts, aligned_starts)
            if self.verbatim
            else (hits + width - lengths, hits)
        )
        min_starts = np.maximum(min_starts, text_starts)
        max_starts = np.minimum(
            max_starts, np.maximum(text_ends - lengths, text_starts)
        )
        counts = np.maximum(max_starts - min_starts + 1, 0) * is_long_enough
        probe_ids = np.repeat(probe_ids, counts)
        starts = concat_ranges(min_starts, counts)
        ends = np.minimum(
            starts + self.probes.length[probe_ids], np.repeat(text_ends, counts)
        )
        n_known = known_cumsum[ends - width + 1] - known_cumsum[starts]
        candidates = np.flatnonzero(n_known >= self._needed(self.size[probe_ids]))
        candidates = candidates[np.lexsort((probe_ids[candidates], starts[candidates]))]
        candidates = candidates[run_starts(starts[candidates], probe_ids[candidates])]
        return probe_ids[candidates], starts[candidates], ends[candidates]

    def _verify(
        self,
        probe_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_ids: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Spans:
        probes = self.probes
        probe_starts = probes.start[probe_ids]
        lengths = probes.length[probe_ids]
        sizes = self.size[probe_ids]
        probe_keys = sorted_unique(
            probes.tagged(probes.shingles, probe_starts, lengths)
        )
        window_keys = sorted_unique(probes.tagged(shingle_ids, starts, ends - starts))
        n_shared = np.bincount(
            probe_keys[find_sorted(probe_keys, window_keys) >= 0] >> 32,
            minlength=len(probe_ids),
        )
        is_match = n_shared >= self._needed(sizes)
        if self.verbatim:
            mismatches = (
                probes.codes[concat_ranges(probe_starts, lengths)]
                != token_ids[concat_ranges(starts, lengths)]
            )
            is_match &= row_sums(mismatches, lengths_to_offsets(lengths)) == 0
        span_columns = (probes.item[probe_ids], starts, ends, n_shared / sizes)
        return _merge_spans(Spans(*(column[is_match] for column in span_columns)))


def _merge_spans(windows: Spans) -> Spans:
    order = np.lexsort((windows.start, windows.item))
    item_ids, starts, ends, containment = (column[order] for column in windows)
    is_group_start = run_starts(item_ids)
    is_group_start[1:] |= starts[1:] >= ends[:-1]
    indices = np.flatnonzero(is_group_start)
    return Spans(
        item_ids[indices],
        starts[indices],
        *(np.maximum.reduceat(x, indices) for x in (ends, containment))
    )
