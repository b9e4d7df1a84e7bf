"""Apply the merges of a BPE vocabulary, in rank order, to a batch of words."""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    run_offsets,
    sorted_unique,
    stable_argsort,
)

_TOMBSTONE = -1


class MergeTable(NamedTuple):
    """Vocabulary tokens, single-byte token ids, and a mapping from pairs to merged token ids."""

    tokens: pa.BinaryArray
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> "MergeTable":
        """Build the table from tokens listed in BPE training order."""
        ranks = {token: rank for rank, token in enumerate(tokens)}
        missing = [code for code in range(256) if bytes([code]) not in ranks]
        if missing:
            raise ValueError(f"The vocabulary lacks the single bytes {missing}")
        merges = sorted(
            (ranks[token[:split]] * len(tokens) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        byte_tokens = np.array([ranks[bytes([code])] for code in range(256)], np.int32)
        return cls(pa.array(tokens, pa.binary()), byte_tokens, pairs, merged)


class _PairIndex:
    """An inverted index from each mergeable pair to the positions at which it was seen."""

    def __init__(self, table: MergeTable):
        self._table = table
        self._positions: dict[int, list[np.ndarray]] = {}
        self._by_rank: list[tuple[int, int]] = []

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Index the mergeable token pairs that start at these positions."""
        is_valid = (left != _TOMBSTONE) & (right != _TOMBSTONE)
        pairs = (left.astype(np.int64) * len(self._table.tokens) + right)[is_valid]
        order = stable_argsort(pairs)
        pairs = pairs[order]
        positions = positions[is_valid][order]
        offsets = run_offsets(pairs)
        table_idx = find_sorted(pairs[offsets[:-1]], self._table.pairs)
        matched = np.flatnonzero(table_idx >= 0)
        starts = offsets[matched]
        ends = offsets[matched + 1]
        ranks = self._table.merged[table_idx[matched]]
        runs = np.column_stack([ranks, pairs[starts], starts, ends])
        for rank, pair, start, end in runs.tolist():
            if pair not in self._positions:
                self._positions[pair] = []
                heapq.heappush(self._by_rank, (rank, pair))
            self._positions[pair].append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Pop each ``(merged, left, right, positions)`` by rank, including any added meanwhile."""
        while self._by_rank:
            rank, pair = heapq.heappop(self._by_rank)
            positions = sorted_unique(np.concatenate(self._positions.pop(pair)))
            yield rank, *divmod(pair, len(self._table.tokens)), positions


def replay_merges(
    data: np.ndarray, offsets: np.ndarray, word_token_ids: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the token ids with per-word offsets.

    ``word_token_ids`` holds the token id of each word that is itself a token, or -1 otherwise.

    All words share one doubly linked list, delimited by sentinel nodes. Each merge visits only the
    indexed positions of its pair and reindexes only their neighbours.
    """
    lengths = np.diff(offsets)
    word_starts = offsets[:-1] + np.arange(1, len(offsets))
    nodes = np.arange(len(data) + len(offsets), dtype=np.int32)
    # Store a node's three fields contiguously, since a merge accesses them together.
    tokens, prev_idx, next_idx = np.column_stack(
        [np.full_like(nodes, _TOMBSTONE), nodes - 1, nodes + 1]
    ).T
    needs_split = word_token_ids < 0
    word_bytes = data[concat_ranges(offsets[:-1][needs_split], lengths[needs_split])]
    tokens[concat_ranges(word_starts[needs_split], lengths[needs_split])] = (
        table.byte_tokens[word_bytes]
    )
    tokens[word_starts[~needs_split]] = word_token_ids[~needs_split]

    index = _PairIndex(table)
    index.add(nodes[:-1], tokens[:-1], tokens[1:])
    for merged, left, right, positions in index.in_rank_order():
        # Drop stale positions: earlier merges may have consumed either token since indexing.
        positions = positions[
            (tokens[positions] == left) & (tokens[next_idx[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(positions, next_idx)
        removed = next_idx[positions]
        tokens[positions], tokens[removed] = merged, _TOMBSTONE
        next_idx[positions] = next_idx[removed]
        prev_idx[next_idx[positions]] = positions
        affected = np.concatenate([prev_idx[positions], positions])
        index.add(affected, tokens[affected], tokens[next_idx[affected]])

    is_valid = tokens != _TOMBSTONE
    return (
        tokens[is_valid],
        lengths_to_offsets(is_valid)[np.append(word_starts, len(tokens))],
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_idx: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs, left to right, within each run of identical tokens."""
    indices = np.arange(len(positions))
    overlaps_previous = np.append(False, next_idx[positions[:-1]] == positions[1:])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))) % 2
        == 0
    ]
