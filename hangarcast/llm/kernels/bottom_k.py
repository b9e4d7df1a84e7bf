"""Shingle sets, bottom-k sketches, and similarity comparisons within groups of bounded size."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    sorted_unique,
)
from hangarcast.llm.kernels.words import hash_windows, split_words

# Takes a member index and candidate indices, and returns a mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_NO_VALUE = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes; the first k are its bottom-k sketch."""
    tokens = split_words(texts, lower=True)
    hashes = tokens.hashes()
    shingles = hash_windows(hashes, width)
    return [
        (
            sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else hash_windows(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(tokens.bounds[:-1].tolist(), tokens.bounds[1:].tolist())
    ]


def least_matches(k: int, similarity: float, false_negative_rate: float) -> int:
    """Return how many of a union sketch's ``k`` values must match for the given similarity.

    Sets with this similarity share fewer with probability below ``false_negative_rate``. The count
    is hypergeometric; the binomial approximation used here has a heavier tail.
    """
    cdf = 0.0
    for matches in range(k):
        cdf += (
            math.comb(k, matches)
            * similarity**matches
            * (1 - similarity) ** (k - matches)
        )
        if cdf > false_negative_rate:
            return max(matches, 1)
    return k


def make_sketch_predicate(
    values: np.ndarray, offsets: np.ndarray, k: int, min_matches: int
) -> SimilarityPredicate:
    """Build a predicate for pairs sharing at least ``min_matches / k`` of their union sketch."""
    lengths = np.diff(offsets)
    sketches = np.full((len(lengths), k), _NO_VALUE)
    sketches[
        offsets_to_row_ids(offsets), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        merged = np.hstack(
            [
                sketches[candidates],
                np.broadcast_to(sketches[member], (len(candidates), k)),
            ]
        )
        merged.sort(axis=1)
        is_present = merged[:, 1:] != _NO_VALUE
        is_shared = (merged[:, 1:] == merged[:, :-1]) & is_present
        dense_rank = 1 + np.cumsum(is_present & ~is_shared, axis=1, dtype=np.int32)
        n_shared = np.count_nonzero(is_shared & (dense_rank <= k), axis=1)
        return n_shared * k >= min_matches * np.minimum(dense_rank[:, -1], k)

    return is_similar


def make_jaccard_predicate(
    values: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> SimilarityPredicate:
    """Build a predicate for sorted sets whose Jaccard similarity meets ``threshold_pct``."""
    sizes = np.diff(offsets)

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        member_values = values[offsets[member] : offsets[member + 1]]
        is_shared = (
            find_sorted(
                values[concat_ranges(offsets[candidates], sizes[candidates])],
                member_values,
            )
            >= 0
        )
        n_shared = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        return 100 * n_shared >= threshold_pct * (
            len(member_values) + sizes[candidates] - n_shared
        )

    return is_similar


def find_connected_groups(
    component_ids: np.ndarray, sides: np.ndarray, is_similar: SimilarityPredicate
) -> list[np.ndarray]:
    """Return the connected components with two or more members, each in ascending order.

    Members are compared only if both their existing component and their side differ. The
    breadth-first search skips visited members, so similar members cost one comparison each.
    """
    unvisited = np.ones(len(component_ids), bool)
    groups = []
    for root in range(len(component_ids)):
        if not unvisited[root]:
            continue
        unvisited[root], group = False, [root]
        for member in group:
            candidates = np.flatnonzero(
                unvisited
                & (component_ids != component_ids[member])
                & (sides != sides[member])
            )
            if len(candidates):
                neighbours = candidates[is_similar(member, candidates)]
                unvisited[neighbours] = False
                group.extend(neighbours.tolist())
        if len(group) > 1:
            groups.append(np.sort(group))
    return groups
