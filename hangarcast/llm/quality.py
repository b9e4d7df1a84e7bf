"""Document quality: text statistics, two fixed rules, and a decision list learned from labels."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.batches import struct_array, make_text_udf
from hangarcast.llm.columns import expand_struct
from hangarcast.llm.decision_list import Rule, first_match, learn_rules
from hangarcast.llm.kernels.arrays import (
    coverage_mask,
    from_binary,
    offsets_to_row_ids,
    row_sums,
    sorted_unique,
    stable_argsort,
)
from hangarcast.llm.kernels.words import (
    WHITESPACE,
    TokenizedTexts,
    bytes_isin,
    hash_pairs,
    hash_windows,
    split_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# The characters that each of these statistics counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
_CODE_POINT_STARTS = bytes(code for code in range(256) if not 0x80 <= code < 0xC0)
_STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines``
    counts non-blank lines, ``n_dup_lines`` counts those that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in _STATISTICS)
    )(text)


def quality_features(stats: Column) -> dict[str, Column]:
    """Derive interpretable features from ``text_statistics`` for the rules to threshold."""

    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / F.greatest(stats[denominator], F.lit(1))

    return {
        "n_words": stats["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rules that reject the documents whose ``quality`` in ``labels`` is 0.

    The rules are fitted on the statistics of at most ``max_labelled`` documents, sampled by a hash
    of their id. Null labels are excluded, as are documents that fail the fixed rules, since those
    are rejected anyway. If an id has several labels, the lowest is used. No rules are returned
    unless both classes are present.
    """
    doc_hash = F.xxhash64("doc_id")
    doc_labels = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) == 0).alias("bad"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = F.broadcast(doc_labels.orderBy(doc_hash).limit(max_labelled))
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    stats = F.col("counts")
    features = quality_features(stats)
    sample = (
        labelled.select("doc_id", "bad", text_statistics("text").alias("counts"))
        .orderBy(doc_hash, stats)
        .limit(max_labelled)
        .filter(~_fails_fixed_rules(stats))
        .select("bad", *(column.alias(name) for name, column in features.items()))
        .toArrow()
    )
    feature_values = {name: sample[name].to_numpy() for name in features}
    return learn_rules(feature_values, sample["bad"].to_numpy())


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``text_statistics``, ``base_failed``, ``rejected_by`` and ``kept`` to every row.

    ``base_failed`` flags texts under 50 words (including null and blank ones) and texts with more
    than half of their words repeated. ``rejected_by`` describes the first matching learned rule.
    A row is ``kept`` if neither applies. Rows are evaluated independently, so duplicate rows and
    null ids are preserved. The new columns overwrite existing columns of the same name.
    """
    stats = text_statistics("text")
    base_failed, rejected_by = _rejection_columns(stats, rules)
    quality_struct = F.struct(
        *(stats[name].alias(name) for name in _STATISTICS),
        base_failed.alias("base_failed"),
        rejected_by.alias("rejected_by"),
        (~base_failed & rejected_by.isNull()).alias("kept"),
    )
    return expand_struct(documents, quality_struct)


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    base_failed, rejected_by = _rejection_columns(text_statistics("text"), rules)
    return documents.filter(~base_failed & rejected_by.isNull())


def _rejection_columns(stats: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    return _fails_fixed_rules(stats), first_match(rules, quality_features(stats))


def _fails_fixed_rules(stats: Column) -> Column:
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )
    return (stats["n_words"] < MIN_WORDS) | is_repetitive


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, separators=b"\n")
    line_lengths = np.diff(from_binary(lines.vocabulary)[1])
    has_word = (_count_matching_bytes(lines.vocabulary, WHITESPACE) < line_lengths)[
        lines.codes
    ]
    n_lines = row_sums(has_word, lines.bounds)
    word_lengths = _count_matching_bytes(words.vocabulary, _CODE_POINT_STARTS)[
        words.codes
    ]
    return struct_array(
        n_words=words.counts(),
        word_chars=row_sums(word_lengths, words.bounds),
        n_distinct_words=_count_distinct_words(words, slice(None)),
        n_repeat_words=row_sums(_in_repeated_window(words), words.bounds),
        n_lines=n_lines,
        n_dup_lines=n_lines - _count_distinct_words(lines, has_word),
        **{
            name: _count_matching_bytes(texts, byte_set)
            for name, byte_set in _CHARACTER_CLASSES.items()
        },
    )


def _count_matching_bytes(values: pa.Array, byte_set: bytes) -> np.ndarray:
    data, offsets = from_binary(values)
    return np.diff(
        np.searchsorted(np.flatnonzero(bytes_isin(data.tobytes(), byte_set)), offsets)
    )


def _count_distinct_words(
    words: TokenizedTexts, selection: np.ndarray | slice
) -> np.ndarray:
    text_word_keys = (
        offsets_to_row_ids(words.bounds).astype(np.int64) << 32 | words.codes
    )[selection]
    return np.bincount(
        sorted_unique(text_word_keys) >> 32, minlength=len(words.bounds) - 1
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = hash_pairs(
        hash_windows(words.codes, REPEAT_WINDOW)[starts],
        offsets_to_row_ids(words.bounds)[starts],
    )
    order = stable_argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.codes))
