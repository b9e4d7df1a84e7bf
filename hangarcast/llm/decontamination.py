"""Find benchmark text in a corpus with a prefix-filtered set containment join.

The first pass counts each benchmark shingle's corpus frequency to order the shingles by rarity.
The second joins the corpus with the required prefix shingles, applies length and positional
filters, and verifies containment on probe-sized windows. Corpus texts are never shuffled. The
benchmark is sent to the tasks in size-bounded chunks, and each chunk takes two passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.batches import split_batches, make_text_udf
from hangarcast.llm.kernels.arrays import lengths_to_offsets
from hangarcast.llm.kernels.containment import PrefixJoin, ProbeIndex
from hangarcast.llm.kernels.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from hangarcast.llm.tables import WorkTables
from hangarcast.operators.joins import broadcast_if_small
from hangarcast.sources.storage import create_small_dataframe

_SPAN_SCHEMA = "doc_id long, text_key long, item_id string, start long, end long, containment double"


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for matching benchmark text.

    A probe is any ``probe_words`` consecutive words of an item, or the whole item if it is shorter
    or ``probe_words`` is ``None``. A probe-sized window matches if it contains ``min_percent`` of
    the probe's distinct shingles and, when ``verbatim`` is set, the same words in the same order.
    """

    probe_words: int | None = 10
    shingle_words: int = 3
    min_percent: int = 100
    verbatim: bool = True
    slice_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or (
            self.verbatim and self.min_percent < 100
        ):
            raise ValueError(
                "min_percent runs from 1 to 100, and is 100 for verbatim matches"
            )
        if not 0 < self.shingle_words <= (self.probe_words or self.shingle_words):
            raise ValueError(
                "A shingle has at least one word, and no more than a probe"
            )


def find_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return word spans that match benchmark items, with ``doc_id``, ``text_key`` and ``item_id``.

    ``start`` and ``end`` (exclusive) are zero-based word offsets, and ``containment`` is the span's
    highest probe containment; spans may overlap. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. ``text_key``, a hash of the text, distinguishes rows
    with duplicate or null ids. Documents and items with null text or no words never match.
    """
    spark = documents.sparkSession
    tables = WorkTables(spark, "benchmark-spans")
    texts = documents.select(F.col("doc_id").cast("long"), _text_key(), "text")
    span_dfs = [
        tables.keep(_containment_join(texts, items, settings))
        for items in _iter_benchmark_chunks(benchmark, settings.slice_bytes)
    ]
    return reduce(
        DataFrame.union, span_dfs, create_small_dataframe(spark, [], _SPAN_SCHEMA)
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    ``n_hit`` counts the words covered by ``find_benchmark_spans``. ``item_ids`` lists the distinct
    ids as sorted strings; items with a null id count towards ``n_hit`` but are not listed.
    Duplicate rows and rows with a null id each get their own result, and other columns are
    ignored. If the benchmark is empty, no row is flagged.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans_by_doc = find_benchmark_spans(documents, benchmark, settings).groupBy(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")
    )
    hits, metrics = WorkTables(documents.sparkSession, "contamination").keep_measured(
        spans_by_doc.agg(
            _count_covered_words(spans).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        ),
        cells=F.zeroifnull(F.sum(F.size("item_ids") + 1)),
    )
    count_words = make_text_udf(
        lambda texts: pa.array(_tokenize(texts).counts()), "long"
    )
    word_counts = documents.select(
        "doc_id", _text_key(), count_words("text").alias("n_words")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (
        F.col("text_key") == F.col("hit_key")
    )
    return word_counts.join(
        broadcast_if_small(hits, metrics["cells"]), join_condition, "left"
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_spans``, preserving all columns."""
    spans = find_benchmark_spans(documents, benchmark, settings)
    hits, n_hits = WorkTables(documents.sparkSession, "contamination").keep_counted(
        spans.select("doc_id", "text_key").distinct()
    )
    same_id = documents["doc_id"].eqNullSafe(hits["doc_id"])
    same_text = F.xxhash64(documents["text"]) == hits["text_key"]
    return documents.join(broadcast_if_small(hits, n_hits), same_id & same_text, "anti")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct(end.alias("end"), (acc["words"] + n_new_words).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("end"), zero.alias("words")), merge_span
    )["words"]


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in chunks of about ``chunk_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    total_bytes = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_chunks = math.ceil(total_bytes / chunk_bytes)
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))
    for i in range(n_chunks):
        yield items.filter(chunk_id == i).distinct().toArrow()


def _containment_join(
    texts: DataFrame, items: pa.Table, settings: ContainmentSettings
) -> DataFrame:
    # An item shorter than a shingle becomes a single shorter shingle, in an index of that width.
    widths = np.minimum(_tokenize(items["text"]).counts(), settings.shingle_words)
    items_by_width = {
        width: items.filter(widths == width) for width in set(widths.tolist()) - {0}
    }
    indexes = [
        ProbeIndex(group["text"], NOT_ALPHANUMERIC, width, settings.probe_words)
        for width, group in items_by_width.items()
    ]
    joins = [
        PrefixJoin(index, frequencies, settings.min_percent, settings.verbatim)
        for index, frequencies in zip(
            indexes, _count_shingle_frequencies(texts, indexes)
        )
    ]
    item_ids = [group["item_id"].combine_chunks() for group in items_by_width.values()]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            for join, ids in zip(joins, item_ids):
                for spans in join.spans(words):
                    row_indices = (
                        np.searchsorted(words.bounds, spans.start, "right") - 1
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(row_indices),
                            "text_key": batch["text_key"].take(row_indices),
                            "item_id": ids.take(spans.item),
                            "start": spans.start - words.bounds[row_indices],
                            "end": spans.end - words.bounds[row_indices],
                            "containment": spans.containment,
                        }
                    )

    return texts.mapInArrow(match_partition, _SPAN_SCHEMA)


def _count_shingle_frequencies(
    texts: DataFrame, indexes: list[ProbeIndex]
) -> list[np.ndarray]:
    """Return the corpus frequency of every indexed shingle, as one array per index."""
    offsets = lengths_to_offsets([len(index.keys) for index in indexes])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            for offset, index in zip(offsets, indexes):
                _, shingles = index.look_up(words)
                np.add.at(counts, offset + shingles[shingles >= 0], 1)
        seen_shingles = np.flatnonzero(counts)
        yield pa.record_batch(
            {"shingle": seen_shingles, "count": counts[seen_shingles]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle long, count long"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(offsets[-1], np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return np.split(frequencies, offsets[1:-1])
