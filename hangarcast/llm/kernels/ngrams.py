"""Extract n-grams from blocks of texts, then count and look them up in sharded tables.

An n-gram is represented as a pair: the id of its context, which is an (n-1)-gram, and the id of
its last word. A unigram has context 0 and is identified by its word hash.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    from_binary,
    offsets_to_row_ids,
    pair_runs,
    concat_ranges,
    run_offsets,
    run_starts,
    stable_argsort,
    to_binary,
    to_lists,
)
from hangarcast.llm.kernels.parcels import (
    FLOAT,
    HASH,
    SMALL,
    STEPS,
    PackedLayout,
    Records,
    argsort_by_partition,
    decode,
    encode,
    take,
)
from hangarcast.llm.kernels.words import hash_bytes, hash_pairs, split_words

BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, "
    "tokens binary, words binary"
)
# ``suffix`` is the count of the n-gram without its first word.
STORED_NGRAMS = PackedLayout(
    "shard", context=STEPS, word=STEPS, count=SMALL, suffix=SMALL
)
# A context's backoff weight is computed from its n-grams and two counts available to every block:
# the context's own count (``total``) and its count without the first word (``shorter``).
CONTINUATIONS = PackedLayout("shard", context=STEPS, count=SMALL, suffix=SMALL)
CONTEXTS = PackedLayout("shard", context=STEPS, total=SMALL, shorter=SMALL)
# N-grams whose context is salted across multiple shards.
CROSS_SHARD_NGRAMS = PackedLayout("shard", **CONTINUATIONS.codings | CONTEXTS.codings)
# ``CONTEXTS`` of the unseen n-grams requested from a shard, excluding cross-shard contexts.
UNSEEN_CONTEXTS = PackedLayout("shard", unseen=STEPS, total=SMALL, shorter=SMALL)
# A response has an id and a count for each requested n-gram, plus the contexts of unseen ones.
SHARD_RESPONSES = PackedLayout("shard", id=SMALL, count=SMALL, **CONTEXTS.codings)
# Responses as stored on a block, with those contexts replaced by their log10 backoff weights.
LOOKUP_RESULTS = PackedLayout("shard", id=SMALL, count=SMALL, weight=FLOAT)
# Per-shard partial sums for a context: continuation counts (``seen``) and discounts (``freed``),
# for this order and the next lower one.
_SUMMED_FIELDS = {
    "seen": SMALL,
    "freed": FLOAT,
    "seen_below": SMALL,
    "freed_below": FLOAT,
}
MASSES = PackedLayout(
    "shard", context=STEPS, total=SMALL, shorter=SMALL, **_SUMMED_FIELDS
)
WEIGHTS = PackedLayout("shard", context=STEPS, weight=FLOAT)

# Hash of the end-of-text token, which has code 0 in every block and is the first word's context.
_END_HASH = 0
_WORD_ID_BITS = 40


class NgramLevel(NamedTuple):
    """Parameters for one order of an n-gram model.

    Only n-grams seen at least ``min_extended`` times can be contexts of the next order and need an
    id; it is ``None`` for the highest order. ``discounts[c]`` is subtracted from a count ``c``, and
    the last discount applies to all larger counts.
    """

    order: int
    min_count: int
    min_extended: int | None
    n_tokens: int
    n_shards: int
    discounts: tuple[float, ...] = ()

    def discount(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return np.array(self.discounts)[np.minimum(counts, len(self.discounts) - 1)]

    def n_parts(self, totals: np.ndarray) -> np.ndarray:
        """Return the number of shards each context is salted across, based on its frequency."""
        load = totals * (4 * self.n_shards / max(self.n_tokens, 1))
        return np.clip(np.ceil(load, out=load), 1, self.n_shards, out=load).astype(
            np.int64
        )

    def homes(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's primary shard, before salting."""
        hashes = hash_pairs(contexts, contexts)
        # In NumPy, division by a constant is several times faster than modulo.
        return hashes - hashes // self.n_shards * self.n_shards

    def questions(self) -> PackedLayout:
        """Return the layout of n-gram lookup requests.

        ``total`` and ``shorter`` are 0 unless the n-gram may be unseen or its context spans shards.
        """
        return PackedLayout(
            "shard", **CONTEXTS.codings, word=HASH if self.order == 1 else SMALL
        )

    def tallies(self) -> PackedLayout:
        """Return the request layout extended with each n-gram's per-block count and suffix count."""
        return PackedLayout(
            "shard", **self.questions().codings, count=SMALL, suffix=SMALL
        )


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams of one order.

    ``at`` maps each token position to the n-gram ending there, or -1. Each n-gram has a last
    ``word``, a ``shard`` and, if it has a context, the end position of one occurrence (``place``).
    """

    at: np.ndarray
    word: np.ndarray | None = None
    shard: np.ndarray | None = None
    place: np.ndarray | None = None


def make_block(block_id: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as one ``BLOCK_SCHEMA`` row, assigning shorter codes to frequent words."""
    words = split_words(texts["text"], lower=True)
    by_frequency = stable_argsort(-np.bincount(words.codes))
    tokens = np.insert(
        1 + _invert_permutation(by_frequency)[words.codes], words.bounds[1:], 0
    )
    hashes = np.append(_END_HASH, hash_bytes(words.vocabulary)[by_frequency])
    row_offsets = np.array([0, len(texts)])
    return pa.record_batch(
        {
            "block": np.array([block_id], np.int64),
            "doc_ids": to_lists(texts["doc_id"], row_offsets),
            "training": to_lists(texts["training"], row_offsets),
            "lengths": to_lists(words.counts() + 1, row_offsets),
            "tokens": encode(tokens, np.array([0, len(tokens)]), SMALL),
            "words": encode(hashes, np.array([0, len(hashes)]), HASH),
        }
    )


class Block:
    """A block's tokens and its stored lookup results for the given ``levels``."""

    def __init__(self, row: pa.RecordBatch | pa.Table, levels: list[NgramLevel]):
        self.row = row
        self.codes = decode(row["tokens"], SMALL)[0]
        self.bounds = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self._known: list[tuple[NgramLevel, _BlockNgrams, Records]] = []
        for level in levels:
            self.learn(
                level,
                {name: row[f"{name}_{level.order}"] for name in LOOKUP_RESULTS.codings},
            )

    def learn(self, level: NgramLevel, results: dict[str, pa.Array]) -> None:
        """Decode and store the output of ``merge_shard_responses`` for the next order."""
        decoded = {
            name: decode(results[name], encoding)[0]
            for name, encoding in LOOKUP_RESULTS.codings.items()
        }
        ngrams = _BlockNgrams(self.codes) if level.order == 1 else self._grams(level)
        if level.order > 1:
            decoded["id"] = decoded["id"] * level.n_shards + ngrams.shard
        self._known.append((level, ngrams, decoded))

    def parcels(
        self, level: NgramLevel, layout: PackedLayout, shard_range: range
    ) -> pa.RecordBatch:
        """Pack the next order's distinct n-grams in ``shard_range`` as requests or partial counts."""
        if level.order == 1:
            hashes = decode(self.row["words"], HASH)[0]
            ngrams = _BlockNgrams(self.codes, hashes, hashes % level.n_shards)
        else:
            ngrams = self._grams(level, shard_range)
        is_training = self.row["training"][0].values.to_numpy(zero_copy_only=False)
        training_ngrams = ngrams.at[np.repeat(is_training, np.diff(self.bounds))]
        counts = np.bincount(training_ngrams + 1, minlength=len(ngrams.word) + 1)[1:]
        if level.order == 1:
            zeros = np.zeros_like(counts)
            records = {
                "context": zeros,
                "word": ngrams.word,
                "count": counts,
                "suffix": zeros,
            }
            records |= {"total": zeros + level.n_tokens, "shorter": zeros + 1}
            in_range = _in_shard_range(ngrams.shard, shard_range)
            return layout.pack(ngrams.shard[in_range], take(records, in_range))

        counts *= ngrams.word > 0
        _, lower_ngrams, results = self._known[-1]
        contexts = lower_ngrams.at[ngrams.place - 1]
        is_cross_shard = level.n_parts(results["count"]) > 1
        backoff_idx = np.flatnonzero(
            (counts < level.min_count) | is_cross_shard[contexts]
        )
        totals, lower_totals = np.zeros((2, len(counts)), np.int64)
        totals[backoff_idx] = results["count"][contexts[backoff_idx]]
        lower_totals[backoff_idx] = self.counts(
            level.order - 2, ngrams.place[backoff_idx] - 1
        )
        records = {
            "context": results["id"][contexts],
            "total": totals,
            "shorter": lower_totals,
        }
        records |= {
            "word": ngrams.word,
            "suffix": self.counts(level.order - 1, ngrams.place),
        }
        return layout.pack(ngrams.shard, records | {"count": counts})

    def counts(self, order: int, positions: np.ndarray | slice) -> np.ndarray:
        """Return model counts for the n-grams ending at ``positions``. Order 0 counts all tokens."""
        level, ngrams, results = self._known[max(order - 1, 0)]
        if order == 0:
            return np.full(len(positions), level.n_tokens)
        return np.append(results["count"], 0)[ngrams.at[positions]]

    def log_probabilities(self, order: int) -> np.ndarray:
        """Return each token's log10 probability from discounted counts, backing off if unseen."""
        if order == 0:
            return np.zeros(len(self.codes))
        level, ngrams, results = self._known[order - 1]
        is_seen = results["count"] > 0
        counts = results["count"][is_seen]
        totals = (
            level.n_tokens
            if order == 1
            else self.counts(order - 1, ngrams.place[is_seen] - 1)
        )
        log_scores = np.zeros(len(is_seen) + 1)
        log_scores[:-1][is_seen] = np.log10((counts - level.discount(counts)) / totals)
        log_scores[:-1][~is_seen] = results["weight"]
        needs_backoff = np.append(~is_seen, True)[ngrams.at]
        return log_scores[ngrams.at] + needs_backoff * self.log_probabilities(order - 1)

    def _grams(
        self, level: NgramLevel, shard_range: range | None = None
    ) -> _BlockNgrams:
        """Return the n-grams whose context is in the model, sorted by shard to match the responses.

        An n-gram whose suffix is too rare cannot be in the table. It is assigned word 0, so all
        such n-grams of a context collapse into a single request for its backoff weight.
        """
        (_, lower_ngrams, results), word_ids = self._known[-1], np.append(
            self._known[0][2]["id"], 0
        )
        is_frequent = np.append(results["count"] >= level.min_count, False)[
            lower_ngrams.at
        ]
        has_context = np.roll(is_frequent, 1)
        if level.order > 2:
            has_context[self.bounds[:-1]] = False
        contexts = np.roll(lower_ngrams.at, 1)
        words = np.where(is_frequent, self.codes, len(word_ids) - 1)

        n_salts = np.append(level.n_parts(results["count"]), 1).astype(np.uint32)
        shards = np.append(level.homes(results["id"]), 0).astype(np.uint32)[contexts]
        word_hashes = (hash_pairs(word_ids, word_ids) & 0x7FFFFFFF).astype(np.uint32)
        cross_shard_idx = np.flatnonzero((n_salts > 1)[contexts])
        salts = word_hashes[words[cross_shard_idx]] % n_salts[contexts[cross_shard_idx]]
        shards[cross_shard_idx] = (shards[cross_shard_idx] + salts) % level.n_shards

        positions = np.flatnonzero(
            has_context & _in_shard_range(shards, shard_range or range(level.n_shards))
        )
        keys = shards.astype(np.int64) * len(n_salts) + contexts
        sort_idx, is_group_start = pair_runs(keys[positions], words[positions])
        positions = positions[sort_idx]
        ngram_idx = np.full(len(self.codes), -1)
        ngram_idx[positions] = np.cumsum(is_group_start) - 1
        positions = np.compress(is_group_start, positions)
        return _BlockNgrams(
            ngram_idx, word_ids[words[positions]], shards[positions], positions
        )


def merge_shard_responses(
    row: pa.Table, level: NgramLevel, responses: pa.Table
) -> dict[str, pa.Array]:
    """Merge all shard responses for a block into one value per ``LOOKUP_RESULTS`` field."""
    responses = responses.sort_by("shard")
    if level.order > 1:
        buffers = {
            name: from_binary(responses[name])[0] for name in LOOKUP_RESULTS.codings
        }
        return {
            name: to_binary(data, np.array([0, len(data)]))
            for name, data in buffers.items()
        }
    # Unigrams are indexed by frequency, not by shard.
    response_idx = _invert_permutation(
        argsort_by_partition(decode(row["words"], HASH)[0] % level.n_shards)
    )
    results = LOOKUP_RESULTS.unpack(responses)
    weights = np.zeros(len(response_idx))
    weights[results["count"] == 0] = results["weight"]
    results = take(results | {"weight": weights}, response_idx)
    return encode_single_row(
        results | {"weight": results["weight"][results["count"] == 0]}, LOOKUP_RESULTS
    )


def encode_single_row(records: Records, layout: PackedLayout) -> dict[str, pa.Array]:
    """Encode each field of the layout as a single binary value."""
    encodings = layout.codings.items()
    return {
        name: encode(records[name], np.array([0, len(records[name])]), encoding)
        for name, encoding in encodings
    }


def count_shard(
    packed_counts: pa.Table, level: NgramLevel
) -> tuple[np.ndarray, Records, Records, pa.Table]:
    """Aggregate a shard's partial counts by context and word.

    Returns the counts of all n-grams, the ``STORED_NGRAMS`` together with the ``UNSEEN_CONTEXTS``,
    the ``CROSS_SHARD_NGRAMS``, and the responses.
    """
    partials, request_offsets = level.tallies().unpack_rows(packed_counts)
    sort_idx, is_group_start = pair_runs(partials["context"], partials["word"])
    group_offsets = np.append(np.flatnonzero(is_group_start), len(sort_idx))
    counts = np.diff(lengths_to_offsets(partials["count"][sort_idx])[group_offsets])
    ngram_idx = np.empty_like(sort_idx)
    ngram_idx[sort_idx] = np.cumsum(is_group_start) - 1
    stored_counts = counts * (counts >= level.min_count)
    ids = _assign_ngram_ids(stored_counts, packed_counts["shard"][0].as_py(), level)
    responses = _build_responses(
        packed_counts,
        partials,
        request_offsets,
        ids[ngram_idx],
        stored_counts[ngram_idx],
    )

    def select_ngrams(layout: PackedLayout, indices: np.ndarray) -> Records:
        fields = {name: partials[name] for name in layout.codings if name != "count"}
        return take(fields, first_idx[indices]) | {"count": counts[indices]}

    first_idx = sort_idx[group_offsets[:-1]]
    stored_idx = np.flatnonzero(counts >= level.min_count)
    is_cross_shard = (level.n_parts(partials["total"]) > 1)[first_idx]
    unseen_idx = np.flatnonzero((counts < level.min_count) & ~is_cross_shard)
    contexts = select_ngrams(
        CONTEXTS, unseen_idx[run_starts(partials["context"][first_idx[unseen_idx]])]
    )
    shard_records = (
        contexts
        | {"unseen": contexts["context"]}
        | select_ngrams(STORED_NGRAMS, stored_idx)
    )
    return (
        counts,
        shard_records,
        select_ngrams(CROSS_SHARD_NGRAMS, stored_idx[is_cross_shard[stored_idx]]),
        responses,
    )


def context_masses(
    row: pa.RecordBatch, level: NgramLevel, below: NgramLevel
) -> pa.RecordBatch:
    """Sum a shard's ``CROSS_SHARD_NGRAMS`` by context and partition the sums by primary shard."""
    sums = _compute_masses(CROSS_SHARD_NGRAMS.unpack(row), level, below)
    return MASSES.pack(level.homes(sums["context"]), sums)


def backoff_weights(masses: pa.Table, level: NgramLevel) -> pa.RecordBatch:
    """Compute each context's log10 backoff weight and replicate it to every shard it spans."""
    partials = MASSES.unpack(masses)
    sums = _sum_by_context(take(partials, stable_argsort(partials["context"])))
    weights = {"context": sums["context"], "weight": _log_weights(sums)}
    primary_shards = level.homes(sums["context"])
    n_salts = level.n_parts(sums["total"])
    replicas = take(weights, offsets_to_row_ids(lengths_to_offsets(n_salts)))
    return WEIGHTS.pack(
        concat_ranges(primary_shards, n_salts) % level.n_shards, replicas
    )


def unseen_weights(
    row: pa.RecordBatch, level: NgramLevel, below: NgramLevel
) -> pa.RecordBatch:
    """Compute ``WEIGHTS`` for a shard's ``UNSEEN_CONTEXTS`` from the row's ``CONTINUATIONS``."""
    requests = UNSEEN_CONTEXTS.unpack(row)
    requests["context"] = requests.pop("unseen")
    weights = requests | {"weight": _make_weight_fn(row, level, below)(requests)}
    return pa.record_batch(
        {"shard": row["shard"], **encode_single_row(weights, WEIGHTS)}
    )


def count_finder(
    row: pa.Table, level: NgramLevel
) -> Callable[[pa.RecordBatch], pa.Table]:
    """Build an id and count lookup function from a shard's stored n-grams (zero or one row)."""
    ngrams = STORED_NGRAMS.unpack(row)
    context_offsets = run_offsets(ngrams["context"])
    context_ids = ngrams["context"][context_offsets[:-1]]
    keys = (
        offsets_to_row_ids(context_offsets).astype(np.int64) << _WORD_ID_BITS
    ) + ngrams["word"]
    counts = np.append(ngrams["count"], 0)
    ids = _assign_ngram_ids(counts, row["shard"][0].as_py() if len(row) else 0, level)

    def lookup_counts(batch: pa.RecordBatch) -> pa.Table:
        requests, offsets = level.questions().unpack_rows(batch)
        context_idx = find_sorted(requests["context"], context_ids)
        ngram_idx = np.where(
            context_idx >= 0,
            find_sorted((context_idx << _WORD_ID_BITS) + requests["word"], keys),
            -1,
        )
        return _build_responses(
            batch, requests, offsets, ids[ngram_idx], counts[ngram_idx]
        )

    return lookup_counts


def weight_finder(
    shard: pa.Table, level: NgramLevel, below: NgramLevel
) -> Callable[[pa.RecordBatch], pa.Table]:
    """Build a function that looks up log10 backoff weights for ``CONTEXTS``.

    A context with no n-grams has weight 0. The shard's rows hold ``WEIGHTS`` for cross-shard
    contexts, and either ``WEIGHTS`` or ``CONTINUATIONS`` for the rest.
    """
    stored = WEIGHTS.unpack(shard.filter(shard["weight"].is_valid()))
    stored = take(stored, stable_argsort(stored["context"]))
    stored_weights = np.append(stored["weight"], 0)
    compute_weights = _make_weight_fn(
        shard.filter(shard["weight"].is_null()), level, below
    )

    def lookup_weights(batch: pa.RecordBatch) -> pa.Table:
        requests, offsets = CONTEXTS.unpack_rows(batch)
        context_idx = find_sorted(requests["context"], stored["context"])
        is_stored = (context_idx >= 0) | (level.n_parts(requests["total"]) > 1)
        weights = encode(
            np.where(is_stored, stored_weights[context_idx], compute_weights(requests)),
            offsets,
            FLOAT,
        )
        return pa.table(
            {"block": batch["block"], "shard": batch["shard"], "weight": weights}
        )

    return lookup_weights


def _make_weight_fn(
    continuations: pa.Table | pa.RecordBatch, level: NgramLevel, below: NgramLevel
) -> Callable[[Records], np.ndarray]:
    """Build a function that computes log10 backoff weights for ``CONTEXTS``.

    ``continuations`` must contain all ``CONTINUATIONS`` of the requested contexts.
    """
    sums = _compute_masses(CONTINUATIONS.unpack(continuations), level, below)
    context_ids = sums["context"]
    masses = {name: np.append(sums[name], 0) for name in _SUMMED_FIELDS}
    return lambda requests: _log_weights(
        requests | take(masses, find_sorted(requests["context"], context_ids))
    )


def _compute_masses(ngrams: Records, level: NgramLevel, below: NgramLevel) -> Records:
    """Compute the n-grams' contribution to each context's ``MASSES``. Input must be sorted by context."""
    counts = ngrams["count"]
    suffix_counts = ngrams["suffix"]
    masses = {"seen": counts, "freed": level.discount(counts)}
    masses |= {
        "seen_below": suffix_counts,
        "freed_below": below.discount(suffix_counts),
    }
    return _sum_by_context(ngrams | masses)


def _sum_by_context(partials: Records) -> Records:
    """Sum partial ``MASSES`` for each context. Input must be sorted by context."""
    starts = np.flatnonzero(run_starts(partials["context"]))
    context_fields = {
        name: partials[name][starts] for name in CONTEXTS.codings if name in partials
    }
    return context_fields | {
        name: np.add.reduceat(partials[name], starts) for name in _SUMMED_FIELDS
    }


def _log_weights(sums: Records) -> np.ndarray:
    """Compute log10 backoff weights from per-context sums.

    Integer counts are subtracted first to avoid losing precision on very frequent contexts.
    """
    totals = np.maximum(sums["total"], 1)
    leftover_mass = (totals - sums["seen"] + sums["freed"]) / totals
    lower_leftover_mass = (
        sums["shorter"] - sums["seen_below"] + sums["freed_below"]
    ) / sums["shorter"]
    return np.log10(leftover_mass / lower_leftover_mass)


def _assign_ngram_ids(counts: np.ndarray, shard: int, level: NgramLevel) -> np.ndarray:
    """Assign ids in descending frequency order. N-grams that cannot be contexts get 0.

    Blocks already know the shard of each higher-order n-gram, so its rank in the shard is enough.
    """
    ids = np.zeros_like(counts)
    if level.min_extended:
        eligible_idx = np.flatnonzero(counts >= level.min_extended)
        ranked_idx = eligible_idx[stable_argsort(-counts[eligible_idx])]
        ranks = np.arange(len(ranked_idx))
        ids[ranked_idx] = (
            ranks if level.order > 1 else 1 + shard + ranks * level.n_shards
        )
    return ids


def _build_responses(
    batch: pa.Table,
    requests: Records,
    offsets: np.ndarray,
    ids: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    unseen_idx = np.flatnonzero(counts == 0)
    unseen_offsets = np.searchsorted(unseen_idx, offsets)
    return pa.table(
        {
            "block": batch["block"],
            "shard": batch["shard"],
            "id": encode(ids, offsets, SMALL),
            "count": encode(counts, offsets, SMALL),
            **{
                name: encode(requests[name][unseen_idx], unseen_offsets, encoding)
                for name, encoding in CONTEXTS.codings.items()
            },
        }
    )


def _in_shard_range(shards: np.ndarray, shard_range: range) -> np.ndarray:
    return (shards >= shard_range.start) & (shards < shard_range.stop)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
