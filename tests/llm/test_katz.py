"""Test the distributed Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hangarcast.llm.katz import (
    FALLBACK_DISCOUNT,
    KatzModel,
    KatzSettings,
    fit_and_score,
    good_turing_discounts,
    score_documents,
)
from hangarcast.llm.queries import language_model_scores
from hangarcast.llm.tables import deliver
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    windows,
    words,
)
from tests.stages import stages_of

START, END, UNSEEN = " start", " end", " unseen"


def tokens(text):
    return [*words(text, lower=True), END]


class DictionaryModel:
    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.totals = Counter()
        self.followers = defaultdict(dict)
        for order, min_count in enumerate(min_counts, 1):
            padded = ([START] * (order > 1) + tokens(text) for text in texts)
            counts = Counter(ngram for text in padded for ngram in windows(text, order))
            discounts = good_turing_discounts(Counter(counts.values()), min_count)
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                if count >= min_count:
                    self.followers[ngram[:-1]][ngram[-1]] = (
                        count - discounts[min(count, 6)]
                    )
        self.weight = cache(self._weight)

    def probability(self, context, word):
        if word in self.followers[context]:
            return self.followers[context][word] / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def _weight(self, context):
        seen = self.followers[context]
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen) if context else 0
        )
        return (1 - sum(self.probability(context, word) for word in seen)) / (
            1 - lower_order_mass
        )

    def score(self, text):
        padded = (START, *tokens(text))
        contexts = (
            padded[max(end - self.order + 1, 0) : end] for end in range(1, len(padded))
        )
        return sum(
            math.log10(self.probability(*pair)) for pair in zip(contexts, padded[1:])
        )


def corpus():
    rng = random.Random(5)
    texts = [
        generate_text(rng, rng.randint(0, 120), vocabulary=900) for _ in range(150)
    ]
    return list(
        enumerate([*texts, *texts[:7], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "W1 w1 new"])
    )


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 2), (1, 2, 2), (1, 1, 1, 1)])
def test_scores_match_reference_model(spark, output, min_counts):
    rows = corpus()
    settings = KatzSettings(min_counts, block_bytes=4000, shard_tokens=1500)
    docs_df = make_documents_df(spark, rows, "score", "training", "block")
    model, scores_df = fit_and_score(
        docs_df, F.col("doc_id") % 4 != 0, output, settings
    )

    training_texts = [text for doc_id, text in rows if doc_id % 4]
    reference = DictionaryModel(training_texts, min_counts)
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    for (doc_id, text), actual in zip(rows, sorted(scores_df.collect()), strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert actual[:4] == (
            doc_id,
            doc_id % 4 != 0,
            len(token_counts),
            len(token_counts) - token_counts.count(0),
        )
        assert actual.unigram_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert actual.score == pytest.approx(reference.score(text), rel=1e-7)


def test_query_does_not_prune_singleton_trigrams(spark, output):
    rows = corpus()
    make_documents_df(spark, rows).write.parquet(f"{output}/documents.parquet")
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    reference = DictionaryModel(training_texts, (1, 1, 1))
    actual = [
        row.score for row in sorted(language_model_scores(spark, output).collect())
    ]
    assert actual == pytest.approx(
        [reference.score(text) for _, text in rows], rel=1e-7
    )


def test_every_distribution_sums_to_one():
    model = DictionaryModel([text for _, text in corpus()], (1, 1, 2))
    vocabulary = [*model.followers[()], UNSEEN]
    for context in [
        (),
        (START,),
        ("w1",),
        ("w1", "w1"),
        (START, "w2"),
        ("a", "a"),
        ("no", "such"),
    ]:
        total = sum(model.probability(context, word) for word in vocabulary)
        assert total == pytest.approx(1, abs=1e-9)


def test_total_discount_equals_singleton_count():
    n = [0, 138741, 25413, 10531, 5997, 3565, 2486]
    discounts = good_turing_discounts(n, min_count=1)
    assert sum(n[count] * discounts[count] for count in range(1, 6)) == pytest.approx(
        n[1]
    )
    assert good_turing_discounts([0] * 7, min_count=2)[:3] == (0, 1, FALLBACK_DISCOUNT)


@pytest.mark.parametrize("min_counts", [(1, 1, 1), (1, 1, 2)])
def test_saved_model_scores_new_documents(spark, output, min_counts):
    texts = ["the cat sat on the mat", "the dog sat on the mat", "a cat sat"]
    settings = KatzSettings(min_counts)
    fit_and_score(
        make_documents_df(spark, list(enumerate(texts))), F.lit(True), output, settings
    )
    rows = [(1, "the cat sat"), (1, "the cat sat"), (None, "sat the cat"), (2, "zebra")]
    actual = score_documents(
        make_documents_df(spark, rows), KatzModel.load(spark, output)
    ).collect()
    reference = DictionaryModel(texts, min_counts)
    assert sorted(row.score for row in actual) == pytest.approx(
        sorted(reference.score(t) for _, t in rows)
    )
    assert max(actual, key=lambda row: row.score / row.n_tokens).doc_id == 1


def test_stores_backoff_weights_only_for_multi_shard_contexts_without_changing_scores(
    spark, output
):
    rows = corpus()
    settings = KatzSettings(block_bytes=8000, shard_tokens=300)
    model, _ = fit_and_score(
        make_documents_df(spark, rows[40:]), F.lit(True), output, settings
    )
    for level in model.levels:
        weights = spark.read.parquet(f"{output}/weights-{level.order}").collect()
        assert sum(len(row.weight) // 8 for row in weights) <= 8 * level.n_shards

    reference = DictionaryModel([text for _, text in rows[40:]], (1, 1, 1))
    scores_df = score_documents(
        make_documents_df(spark, rows), KatzModel.load(spark, output)
    )
    actual = [row.score for row in sorted(scores_df.collect())]
    assert actual == pytest.approx(
        [reference.score(text) for _, text in rows], rel=1e-7
    )


def test_trigrams_are_shuffled_to_half_of_the_shards_at_a_time(
    spark, output, monkeypatch
):
    shards_per_shuffle = []

    def deliver_spy(df, partition_col, n_partitions):
        if "word" in df.columns:
            shards_per_shuffle.append(
                {row[0] for row in df.select(partition_col).collect()}
            )
        return deliver(df, partition_col, n_partitions)

    monkeypatch.setattr("hangarcast.llm.katz.deliver", deliver_spy)
    docs_df = make_documents_df(spark, [(1, " ".join(map(str, range(399))))])
    fit_and_score(docs_df, F.lit(True), output, KatzSettings(shard_tokens=100))
    assert shards_per_shuffle[2:] == [{0, 1}, {2, 3}]


def test_tokens_are_shuffled_once_for_all_ngram_orders(spark, output):
    rng, n_texts, length = random.Random(6), 400, 1000
    rows = [
        (doc_id, " ".join(rng.choices("abcdefgh", k=length)))
        for doc_id in range(n_texts)
    ]
    with stages_of(spark) as stages:
        fit_and_score(make_documents_df(spark, rows), F.lit(True), output)
    # With a vocabulary this small, each token takes one byte and the n-gram data is negligible.
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * n_texts * length


def test_fit_computes_backoff_weights_without_shuffling_ngram_counts(
    spark, output, monkeypatch
):
    ngram_rows_per_shuffle = []

    def deliver_spy(df, partition_col, n_partitions):
        if "weight" in df.columns:
            ngram_rows_per_shuffle.append(df.filter(F.length("count") > 0).count())
        return deliver(df, partition_col, n_partitions)

    monkeypatch.setattr("hangarcast.llm.katz.deliver", deliver_spy)
    fit_and_score(
        make_documents_df(spark, corpus()[:20]), F.col("doc_id") % 4 != 0, output
    )
    assert ngram_rows_per_shuffle == [0, 0, 0]


def test_scores_null_and_duplicate_rows_and_leaves_catalog_unchanged(spark, output):
    rows = [
        *corpus()[:30],
        *corpus()[:5],
        (None, "w1 w2"),
        (None, None),
        (3, None),
        (3, ""),
    ]
    tables = spark.catalog.listTables()
    settings = KatzSettings(block_bytes=900, shard_tokens=300)
    _, scores_df = fit_and_score(
        make_documents_df(spark, rows), F.col("doc_id") % 4 != 0, output, settings
    )
    reference = DictionaryModel(
        [text for doc_id, text in rows if doc_id and doc_id % 4], (1, 1, 1)
    )
    actual = Counter((row.doc_id, round(row.score, 6)) for row in scores_df.collect())
    assert actual == Counter(
        (doc_id, round(reference.score(text), 6)) for doc_id, text in rows
    )
    assert spark.catalog.listTables() == tables


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_scores_are_zero_without_training_rows(spark, output, rows):
    _, scores_df = fit_and_score(make_documents_df(spark, rows), F.lit(None), output)
    assert [tuple(row) for row in scores_df.collect()] == [
        (1, False, 3, 0, 0, 0)
    ] * len(rows)


def test_writes_few_files_despite_many_shuffle_partitions(spark, configure, output):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = corpus()[:20]
    settings = KatzSettings((1, 1), block_bytes=500, shard_tokens=100)
    _, scores_df = fit_and_score(
        make_documents_df(spark, rows), F.lit(True), output, settings
    )
    reference = DictionaryModel([text for _, text in rows], (1, 1))
    actual = [row.score for row in sorted(scores_df.collect())]
    assert actual == pytest.approx([reference.score(text) for _, text in rows])
    assert len(list(Path(output, "counts-1").rglob("*.parquet"))) <= 4
