"""Detect licence notices by classifying each paragraph and confirming with template matching.

The classifier is a logistic regression on word unigrams and bigrams. Its classes are the licence
families, plain text, and notices of an ``unknown`` licence. A notice is also ``unknown`` if no
family's calibrated probability reaches the threshold. The scan needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.batches import struct_array, make_text_udf
from hangarcast.llm.columns import bind, expand_struct
from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    find_sorted,
    row_sums,
    sorted_unique,
    to_lists,
)
from hangarcast.llm.kernels.softmax import SoftmaxModel, fit_softmax
from hangarcast.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_windows,
    split_words,
)
from hangarcast.llm.seeds.licences import NO_LICENCE, UNKNOWN

# Split paragraphs at blank lines and after lines that end a sentence, but not at wrapped lines.
_PARAGRAPH_END = re.compile(r"\n(?:[ \t\r]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))")
_FINDINGS_TYPE = "array<struct<paragraph: long, family: string, probability: double, template_match: double>>"


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, its class names, and each family's templates as bigram hashes and offsets."""

    classifier: SoftmaxModel
    classes: list[str]
    templates: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_licence_model(
    paragraphs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    max_labelled: int = 20_000,
) -> LicenceModel:
    """Fit the model on at most ``max_labelled`` rows of ``text`` and ``family``, sampled by hash.

    The sample must include plain text, labelled ``none``. Rows with a null are skipped.
    """
    labelled = paragraphs.select("text", "family").dropna()
    sample = (
        labelled.orderBy(F.xxhash64("text", "family")).limit(max_labelled).toArrow()
    )
    classes, labels = np.unique(sample["family"].to_numpy(), return_inverse=True)
    if NO_LICENCE not in classes:
        raise ValueError(
            f"The labelled paragraphs must include the family {NO_LICENCE!r}"
        )
    template_bigrams = {
        family: _hash_bigrams(pa.array(texts, pa.string()))
        for family, texts in templates.items()
    }
    classifier = fit_softmax(_tokenize(sample["text"]), labels, len(classes))
    return LicenceModel(classifier, list(classes), template_bigrams)


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.6,
    min_match: float = 0.75,
) -> DataFrame:
    """Add ``licence_findings`` and ``licences`` to every row.

    A finding is a paragraph (zero-indexed) that is more likely a notice than plain text. Its
    ``family`` is ``unknown`` if its ``probability`` is below ``min_probability``. Its
    ``template_match`` is the fraction of bigrams it contains from the family's best-matching
    template. ``licences`` is the sorted list of families with a match of at least ``min_match``.

    Null or blank texts have no findings. Each row is scanned independently and in full, so
    duplicate rows and empty tables need no special handling. The new columns overwrite existing
    columns of the same name.
    """

    def summarise(findings: Column) -> Column:
        confirmed = F.filter(
            findings, lambda finding: finding["template_match"] >= min_match
        )
        families = F.sort_array(F.array_distinct(confirmed["family"]))
        return F.struct(findings.alias("licence_findings"), families.alias("licences"))

    scan_udf = make_text_udf(
        lambda texts: _detect_licences(texts, model, min_probability), _FINDINGS_TYPE
    )
    return expand_struct(documents, bind(scan_udf("text"), summarise))


def _detect_licences(
    texts: pa.Array, model: LicenceModel, min_probability: float
) -> pa.Array:
    paragraphs_by_text = [
        _PARAGRAPH_END.split(text or "") for text in texts.to_pylist()
    ]
    paragraphs = pa.array(list(chain.from_iterable(paragraphs_by_text)), pa.string())
    words = _tokenize(paragraphs)
    probs = model.classifier.probabilities(words)
    no_licence_index = model.classes.index(NO_LICENCE)
    notice_indices = np.flatnonzero(
        (probs[:, no_licence_index] < 0.5) & (words.counts() > 0)
    )
    probs = probs[notice_indices].astype(np.float64)
    probs[:, no_licence_index] = 0
    predictions = np.array(model.classes, object)[probs.argmax(axis=1)]
    families = np.where(probs.max(axis=1) >= min_probability, predictions, UNKNOWN)

    paragraph_offsets = lengths_to_offsets([len(parts) for parts in paragraphs_by_text])
    finding_offsets = np.searchsorted(notice_indices, paragraph_offsets)
    findings = struct_array(
        paragraph=notice_indices
        - np.repeat(paragraph_offsets[:-1], np.diff(finding_offsets)),
        family=pa.array(families, pa.string()),
        probability=probs.max(axis=1),
        template_match=_template_matches(
            paragraphs.take(notice_indices), families, model
        ),
    )
    return to_lists(findings, finding_offsets)


def _template_matches(
    paragraphs: pa.Array, families: np.ndarray, model: LicenceModel
) -> np.ndarray:
    bigrams, offsets = _hash_bigrams(paragraphs)
    scores = np.zeros(len(families))
    for i, family in enumerate(families):
        if family in model.templates:
            template_bigrams, template_offsets = model.templates[family]
            is_match = (
                find_sorted(
                    template_bigrams,
                    sorted_unique(bigrams[offsets[i] : offsets[i + 1]]),
                )
                >= 0
            )
            coverage = row_sums(is_match, template_offsets) / np.maximum(
                np.diff(template_offsets), 1
            )
            scores[i] = coverage.max(initial=0)
    return scores


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize(texts)
    bigrams = hash_windows(words.hashes(), 2)[words.window_starts(2)]
    return bigrams, lengths_to_offsets(np.maximum(words.counts() - 1, 0))
