"""Fit a Katz backoff language model (Katz 1987) on a corpus and score documents with it.

    P(w | h) = (count(h w) - discount) / count(h)     if h w is in the n-gram table
             = weight(h) * P(w | h without its first word)     otherwise

Counts use Good-Turing discounting. Each backoff weight is the probability mass freed by discounting
in its context, divided by the mass the shorter context assigns to the words not seen there, so that
every distribution sums to one. The mass discounted from unigrams is the unknown-word probability.

Each order has a Parquet table of n-grams, sharded by context, so a shard has everything it needs to
compute a context's backoff weight on demand. Frequent contexts are split across several shards, and
their weights are aggregated into a second table. The corpus is split into blocks. For each order, a
block looks up each of its distinct n-grams once in the owning shard and receives the count or the
backoff weight. After the last order, it evaluates the recursion for each token. Blocks are shuffled
once and then stored in bucketed tables, with responses partitioned to match. Nothing is broadcast,
and frequent words or phrases cannot cause skew by sending all their occurrences to one task.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from hangarcast.llm.batches import split_batches, slice_texts_by_bytes
from hangarcast.llm.kernels import ngrams
from hangarcast.llm.kernels.arrays import reuse_freed_memory, row_sums, run_offsets
from hangarcast.llm.kernels.ngrams import (
    LOOKUP_RESULTS,
    CONTEXTS,
    CONTINUATIONS,
    MASSES,
    SHARD_RESPONSES,
    CROSS_SHARD_NGRAMS,
    STORED_NGRAMS,
    UNSEEN_CONTEXTS,
    WEIGHTS,
    Block,
    NgramLevel,
)
from hangarcast.llm.kernels.parcels import PackedLayout
from hangarcast.llm.tables import (
    WorkTables,
    compute_bucket_count,
    deliver,
    compute_shard_count,
    write_compact,
)
from hangarcast.sources.storage import resolve_hadoop_path, read_json, write_json

# Largest count that gets a Good-Turing discount. Larger counts get a small fixed discount,
# which reserves some probability mass for unseen words in every context.
GOOD_TURING_RANGE = 5
LARGE_COUNT_DISCOUNT = 0.01
# Used when the counts of counts are too sparse or too irregular for Good-Turing.
FALLBACK_DISCOUNT = 0.5
# Additive smoothing constant for the unigram baseline.
ADDED_COUNT = 0.1

# Large shuffles run in waves to reduce peak disk usage: the cogroup of blocks with their
# responses and, for trigrams and above, the shuffle of n-grams to their shards.
_BLOCK_WAVES, _SHARD_WAVES = 3, 2
# A block has about as many tokens as a shard, so this gives a bucket a few blocks in each wave.
_SHARDS_PER_BUCKET = 2 * _BLOCK_WAVES
_RESPONSE_SCHEMA = f"block long, {SHARD_RESPONSES.schema}"
_WEIGHT_SOURCE_SCHEMA = PackedLayout(
    "shard", **WEIGHTS.codings | CONTINUATIONS.codings
).schema
_WEIGHT_RESPONSE_SCHEMA = "block long, shard int, weight binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class KatzSettings:
    """Model settings. ``min_counts`` gives the minimum count to store an n-gram of each order.

    The default is a trigram model that stores every n-gram. A value of 2 prunes singletons: they
    still count in every total, and their mass goes to backoff. Size settings do not affect results.
    """

    min_counts: tuple[int, ...] = (1, 1, 1)
    block_bytes: int = 3 << 20
    shard_tokens: int = 500_000

    def __post_init__(self) -> None:
        counts = list(self.min_counts)
        if counts[:1] != [1] or counts != sorted(counts) or counts[-1] > 2:
            raise ValueError(
                "min_counts is one or more ones, followed by any number of twos"
            )


@dataclass(frozen=True)
class KatzModel:
    """The table location and metadata of a fitted model."""

    folder: str
    n_types: int
    levels: list[NgramLevel]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a model saved by ``fit_and_score``."""
        metadata = read_json(spark, f"{model_dir}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"{model_dir} holds no finished model")
        return cls(
            model_dir,
            metadata["n_types"],
            [NgramLevel(*level) for level in metadata["levels"]],
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.levels[0].n_tokens


def fit_and_score(
    documents: DataFrame,
    training: Column,
    model_dir: str,
    settings: KatzSettings = KatzSettings(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the ``training`` rows, save it to a new ``model_dir``, and score all rows.

    Scores match those of ``score_documents``, plus a ``training`` column in which null is treated
    as false. Duplicate rows are counted each time. With no training rows, every token is unknown
    and all scores are 0.
    """
    spark = documents.sparkSession
    corpus = _TokenizedCorpus(documents, training, settings)
    n_tokens, n_types = corpus.n_grams[0], 0
    n_shards = compute_shard_count(spark, n_tokens, settings.shard_tokens)
    levels = []
    for order, thresholds in enumerate(pairwise([*settings.min_counts, None]), 1):
        with _fit_level(
            corpus, NgramLevel(order, *thresholds, n_tokens, n_shards), model_dir
        ) as fit:
            levels.append(fit.level)
            n_types = n_types or fit.n_distinct
            corpus.receive(
                fit.replies, fit.weights, KatzModel(model_dir, n_types, levels)
            )
    model = KatzModel(model_dir, n_types, levels)
    write_json(spark, f"{model_dir}/model.json", asdict(model))
    return model, corpus.rows


def score_documents(
    documents: DataFrame, model: KatzModel, settings: KatzSettings = KatzSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null text
    has only the end token. ``score`` is the log10 probability of the tokens under the model, and
    ``unigram_score`` is a unigram baseline with add-0.1 smoothing. IDs are passed through, so they
    may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    corpus = _TokenizedCorpus(documents, F.lit(False), settings)
    for level in model.levels:
        path = f"{_ngram_folder(model.folder, level)}/part=ngrams"
        ngrams_df = documents.sparkSession.read.schema(STORED_NGRAMS.schema).parquet(
            path
        )
        make_lookup = partial(ngrams.count_finder, level=level)
        requests_df = corpus.parcels(level, level.questions(), range(level.n_shards))
        responses_df = corpus.tables.keep(
            _lookup_in_shards(
                ngrams_df, requests_df, level, make_lookup, _RESPONSE_SCHEMA
            )
        )
        corpus.receive(
            responses_df, ngrams_df.select("shard", *CONTINUATIONS.codings), model
        )
        corpus.tables.drop(responses_df)
    return corpus.rows.drop("training")


def good_turing_discounts(
    counts_of_counts: Sequence[int], min_count: int
) -> tuple[float, ...]:
    """Return the discount to subtract from each count, starting at 0, given the counts of counts."""
    n, max_count = counts_of_counts, GOOD_TURING_RANGE
    correction = (max_count + 1) * n[max_count + 1] / n[1] if n[1] else 1

    def compute_discount(count: int) -> float:
        if count < min_count:
            return float(count)
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            if 0 < ratio < 1:
                return count * (1 - ratio)
        return FALLBACK_DISCOUNT

    return (*map(compute_discount, range(max_count + 1)), LARGE_COUNT_DISCOUNT)


class _TokenizedCorpus:
    """Documents stored as token blocks, with lookup results for the orders processed so far."""

    def __init__(self, documents: DataFrame, training: Column, settings: KatzSettings):
        self.tables = WorkTables(documents.sparkSession, "language-model")
        self.levels: list[NgramLevel] = []
        block_bytes = settings.block_bytes

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reuse_freed_memory()
            for index, batch in enumerate(split_batches(batches, block_bytes)):
                yield ngrams.make_block(
                    TaskContext.get().partitionId() << 32 | index, batch
                )

        texts_df = documents.select(
            F.col("doc_id").cast("long"),
            "text",
            training.eqNullSafe(True).alias("training"),
        )
        orders = range(1, len(settings.min_counts) + 1)
        blocks_df, metrics = self.tables.keep_measured(
            texts_df.mapInArrow(build_blocks, ngrams.BLOCK_SCHEMA),
            n_tokens=_sum_over_texts(F.col("lengths")),
            **{f"n_{order}": _count_training_ngrams(order) for order in orders},
        )
        self.n_grams = [metrics[f"n_{order}"] for order in orders]
        bucket_tokens = _SHARDS_PER_BUCKET * settings.shard_tokens
        self._n_buckets = compute_bucket_count(
            self.tables.spark, metrics["n_tokens"], bucket_tokens
        )
        self._stored = [blocks_df]

    @property
    def rows(self) -> DataFrame:
        """The token blocks, or the document scores once the last order has been processed."""
        return reduce(DataFrame.union, self._stored)

    def parcels(
        self, level: NgramLevel, layout: PackedLayout, shards: range
    ) -> DataFrame:
        """Pack the next order's n-grams for ``shards``, with the source block ID in ``block``."""
        levels = list(self.levels)

        def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                packed = Block(row, levels).parcels(level, layout, shards)
                yield packed.append_column(
                    "block", pa.repeat(row["block"][0], len(packed))
                )

        return self.rows.mapInArrow(pack_ngrams, f"{layout.schema}, block long")

    def below(self, level: NgramLevel) -> NgramLevel:
        """Return the last processed level, or ``level`` itself for unigrams."""
        return self.levels[-1] if self.levels else level

    def receive(
        self, responses_df: DataFrame, single_shard_df: DataFrame, model: KatzModel
    ) -> None:
        """Merge the stored responses and the backoff weights of unseen n-grams into the blocks.

        ``single_shard_df`` has the ``WEIGHTS`` or ``CONTINUATIONS`` of single-shard contexts.
        """
        level = model.levels[len(self.levels)]
        reader = self.tables.spark.read.schema(_WEIGHT_SOURCE_SCHEMA)
        lookup_df = reader.parquet(_weight_folder(model.folder, level)).unionByName(
            single_shard_df, allowMissingColumns=True
        )
        unseen_df = responses_df.select("block", "shard", *CONTEXTS.codings).filter(
            F.length("context") > 0
        )
        make_lookup = partial(
            ngrams.weight_finder, level=level, below=self.below(level)
        )
        weights_df = self.tables.keep(
            _lookup_in_shards(
                lookup_df, unseen_df, level, make_lookup, _WEIGHT_RESPONSE_SCHEMA
            )
        )
        results_df = responses_df.drop(*CONTEXTS.codings).unionByName(
            weights_df, allowMissingColumns=True
        )

        step = (
            _make_attach_step(self.rows, level)
            if level.min_extended
            else _make_scoring_step(model)
        )
        n_waves, pending_dfs, self._stored = (
            min(_BLOCK_WAVES, level.n_shards),
            self._stored,
            [],
        )
        for wave in range(n_waves):
            in_wave = F.pmod(F.xxhash64("block"), F.lit(n_waves)) == wave
            blocks_df = pending_dfs[0].filter(in_wave)
            if level.order == 1:
                blocks_df = blocks_df.repartition(self._n_buckets, "block")
            wave_results_df = results_df.filter(in_wave).repartition(
                self._n_buckets, "block"
            )
            output_df = (
                blocks_df.groupBy("block")
                .cogroup(wave_results_df.groupBy("block"))
                .applyInArrow(*step)
            )
            if level.min_extended:
                self._stored.append(
                    self.tables.keep_bucketed(output_df, self._n_buckets, "block")
                )
            else:
                self._stored.append(self.tables.keep(output_df))
            # For unigrams, all waves share one block table. Higher orders have one table per wave.
            if level.order > 1:
                self.tables.drop(pending_dfs.pop(0))
        self.tables.drop(weights_df, *pending_dfs)
        self.levels.append(level)


def _make_attach_step(
    blocks_df: DataFrame, level: NgramLevel
) -> tuple[Callable, StructType]:
    """Return the cogroup function and schema for adding an order's lookup results to a block."""
    base_schema = blocks_df.drop("words").schema
    result_columns = {name: f"{name}_{level.order}" for name in LOOKUP_RESULTS.codings}

    def attach_results(row: pa.Table, responses: pa.Table) -> pa.Table:
        results = ngrams.merge_shard_responses(row, level, responses)
        row = row.select(base_schema.names)
        for name, column in result_columns.items():
            row = row.append_column(column, results[name])
        return row

    return attach_results, StructType(
        [*base_schema, *(StructField(c, BinaryType()) for c in result_columns.values())]
    )


def _make_scoring_step(model: KatzModel) -> tuple[Callable, str]:
    """Return the cogroup function and schema for merging the last order and scoring documents."""
    *lower_levels, level = model.levels
    smoothed_total = model.n_tokens + ADDED_COUNT * (model.n_types + 1)

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(row, lower_levels)
        block.learn(level, ngrams.merge_shard_responses(row, level, responses))
        counts = block.counts(1, slice(None))
        offsets = block.bounds
        unigram_log_probs = np.log10((counts + ADDED_COUNT) / smoothed_total)
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "training": row["training"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(counts > 0, offsets),
                "unigram_score": row_sums(unigram_log_probs, offsets),
                "score": row_sums(block.log_probabilities(level.order), offsets),
            }
        )

    return score_block, _SCORE_SCHEMA


class _LevelFit(NamedTuple):
    level: NgramLevel
    n_distinct: int
    weights: DataFrame
    replies: DataFrame


@contextmanager
def _fit_level(
    corpus: _TokenizedCorpus, level: NgramLevel, model_dir: str
) -> Iterator[_LevelFit]:
    """Count, discount and normalise one order, producing the blocks' responses while counting.

    Responses and n-grams of cross-shard contexts are written alongside the table in the same pass
    and deleted after use. Each shard records which other contexts need a backoff weight, so those
    weights can be computed map-side without shuffling the table.
    """
    layout = level.tallies()
    bins = range(GOOD_TURING_RANGE + 2)
    path = _ngram_folder(model_dir, level)
    schema = StructType.fromDDL(
        f"part string, block long, id binary, {layout.schema}, unseen binary, "
        "n_distinct long, n_counted long, histogram array<long>"
    )
    columns = schema.names

    def count_ngrams(packed_counts: pa.Table) -> pa.Table:
        counts, stored, cross_shard, responses = ngrams.count_shard(
            packed_counts, level
        )
        shard = packed_counts["shard"][:1]
        shard_row = {
            "part": ["ngrams"],
            "shard": shard,
            **ngrams.encode_single_row(stored, STORED_NGRAMS),
            **ngrams.encode_single_row(stored, UNSEEN_CONTEXTS),
            "n_distinct": [int(np.count_nonzero(counts))],
            "n_counted": [int(counts.sum())],
            "histogram": [np.bincount(counts[counts < len(bins)], minlength=len(bins))],
        }
        parts = [
            pa.table(shard_row),
            pa.table(
                {
                    "part": ["spread"],
                    "shard": shard,
                    **ngrams.encode_single_row(cross_shard, CROSS_SHARD_NGRAMS),
                }
            ),
            responses.append_column("part", [["replies"] * len(responses)]),
        ]
        return pa.concat_tables(parts, promote_options="default").select(columns)

    metric_cols = {name: F.col(name) for name in ("n_distinct", "n_counted")}
    metric_cols |= {f"n_{count}": F.col("histogram")[count] for count in bins}
    aggregates = {
        name: F.zeroifnull(F.sum(column)) for name, column in metric_cols.items()
    }
    n_waves = min(_SHARD_WAVES if level.order > 2 else 1, level.n_shards)
    metrics = Counter()
    for start, stop in pairwise(
        level.n_shards * wave // n_waves for wave in range(n_waves + 1)
    ):
        partial_counts_df = deliver(
            corpus.parcels(level, layout, range(start, stop)), "shard", stop - start
        )
        output_df = partial_counts_df.groupBy("shard").applyInArrow(
            count_ngrams, schema
        )
        counts_df, wave_metrics = write_compact(
            output_df, path, ["part"], append=start > 0, **aggregates
        )
        metrics.update(wave_metrics)

    counts_of_counts = [metrics[f"n_{count}"] for count in bins]
    # N-grams containing a lower-order singleton were not shuffled, as they must be singletons too.
    counts_of_counts[1] += corpus.n_grams[level.order - 1] - metrics["n_counted"]
    fitted_level = level._replace(
        discounts=good_turing_discounts(counts_of_counts, level.min_count)
    )
    ngrams_df, cross_shard_df, responses_df = (
        counts_df.filter(F.col("part") == part).select("shard", *fields)
        for part, fields in (
            ("ngrams", CONTINUATIONS.codings | UNSEEN_CONTEXTS.codings),
            ("spread", CROSS_SHARD_NGRAMS.codings),
            ("replies", ["block", *SHARD_RESPONSES.codings]),
        )
    )
    lower_level = corpus.below(fitted_level)
    write_compact(
        _backoff_weights(cross_shard_df, fitted_level, lower_level),
        _weight_folder(model_dir, level),
    )

    yield _LevelFit(
        fitted_level,
        metrics["n_distinct"],
        _unseen_weights(ngrams_df, fitted_level, lower_level),
        responses_df,
    )
    for part in ("replies", "spread"):
        file_system, partition_path = resolve_hadoop_path(
            corpus.tables.spark, f"{path}/part={part}"
        )
        file_system.delete(partition_path, True)


def _backoff_weights(
    cross_shard_df: DataFrame, level: NgramLevel, lower_level: NgramLevel
) -> DataFrame:
    """Compute packed ``WEIGHTS`` of cross-shard contexts for every shard that they span."""

    def sum_context_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield ngrams.context_masses(row, level, lower_level)

    def compute_weights(masses: pa.Table) -> pa.Table:
        return pa.table(ngrams.backoff_weights(masses, level))

    partial_masses_df = cross_shard_df.mapInArrow(sum_context_masses, MASSES.schema)
    masses_by_shard = deliver(partial_masses_df, "shard", level.n_shards).groupBy(
        "shard"
    )
    return masses_by_shard.applyInArrow(compute_weights, WEIGHTS.schema)


def _unseen_weights(
    ngrams_df: DataFrame, level: NgramLevel, lower_level: NgramLevel
) -> DataFrame:
    """Compute a packed row of ``WEIGHTS`` for each shard's ``UNSEEN_CONTEXTS``."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield ngrams.unseen_weights(row, level, lower_level)

    return ngrams_df.filter(F.length("unseen") > 0).mapInArrow(
        compute_weights, WEIGHTS.schema
    )


def _lookup_in_shards(
    lookup_df: DataFrame,
    requests_df: DataFrame,
    level: NgramLevel,
    make_lookup: Callable,
    schema: str,
) -> DataFrame:
    """Look up requests in their shard of ``lookup_df``, streaming them in bounded chunks."""

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            is_table_row = batch["block"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(shards, is_table_row)):
                rows = batch[start:end]
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    table_batches = [rows[:0]]
                    lookup = None
                if is_table_row[start]:
                    table_batches.append(rows)
                    continue
                lookup = lookup or make_lookup(pa.Table.from_batches(table_batches))
                for chunk in slice_texts_by_bytes(rows["context"]):
                    yield from lookup(rows[chunk]).to_batches()

    combined_df = deliver(
        lookup_df.unionByName(requests_df, allowMissingColumns=True),
        "shard",
        level.n_shards,
    )
    return combined_df.sortWithinPartitions("shard", "block").mapInArrow(
        process_requests, schema
    )


def _count_training_ngrams(order: int) -> Column:
    """Count the n-grams of the given order in the training texts, including duplicates."""

    def count_ngrams(length: Column, training: Column) -> Column:
        return F.greatest(length - max(order - 2, 0), F.lit(0)) * training.cast("long")

    return _sum_over_texts(F.zip_with("lengths", "training", count_ngrams))


def _sum_over_texts(array_col: Column) -> Column:
    """Sum an array column of per-text values across all blocks."""
    return F.zeroifnull(
        F.sum(F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _ngram_folder(model_dir: str, level: NgramLevel) -> str:
    return f"{model_dir}/counts-{level.order}"


def _weight_folder(model_dir: str, level: NgramLevel) -> str:
    return f"{model_dir}/weights-{level.order}"
