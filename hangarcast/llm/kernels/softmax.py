"""Multinomial logistic regression on the sparse word unigrams and bigrams of short texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hangarcast.llm.kernels.arrays import (
    find_sorted,
    offsets_to_row_ids,
    run_offsets,
    sorted_unique,
    stable_argsort,
)
from hangarcast.llm.kernels.words import TokenizedTexts

_STEPS = 80
_STEP_SIZE = 0.3
_WEIGHT_PENALTY = 1e-4
_HEAD_START = 8
_TEMPERATURES = np.geomspace(0.5, 4, 25)


class SoftmaxModel(NamedTuple):
    """A classifier with one weight per n-gram and class. Logits are already temperature-scaled."""

    vocabulary: pa.BinaryArray
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return one row of class probabilities per text."""
        return _softmax(self.logits(words))

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        """Return the bias plus the summed weights of each text's distinct n-grams."""
        codes = pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        text_ids, keys = _ngram_keys(words._replace(codes=codes[words.codes]))
        text_ids, feature_ids = _deduplicate_features(
            text_ids, find_sorted(keys, self.ngrams)
        )
        return self.bias + _sum_rows(
            self.weights[feature_ids], text_ids, len(words.bounds) - 1
        )


def fit_softmax(
    words: TokenizedTexts, labels: np.ndarray, n_classes: int
) -> SoftmaxModel:
    """Train on 80% of the texts and calibrate on the rest. The texts must be in random order.

    An n-gram must occur in at least two training texts to become a feature. Calibration uses
    temperature scaling, choosing the temperature that minimises log loss on the holdout set.
    """
    is_holdout = np.arange(len(labels)) % 5 == 4
    text_ids, keys = _ngram_keys(words)
    text_ids, keys = text_ids[~is_holdout[text_ids]], keys[~is_holdout[text_ids]]
    unique_keys = sorted_unique(keys)
    ngrams = unique_keys[
        np.bincount(
            _deduplicate_features(text_ids, find_sorted(keys, unique_keys))[1],
            minlength=len(unique_keys),
        )
        > 1
    ]
    params = _descend(
        *_deduplicate_features(text_ids, find_sorted(keys, ngrams)),
        labels,
        ~is_holdout,
        len(ngrams),
        n_classes
    )
    model = SoftmaxModel(words.vocabulary, ngrams, params[:-1], params[-1])

    logits = model.logits(words)[is_holdout]
    y_true = labels[is_holdout]

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(y_true)), y_true] + 1e-12
        ).sum()

    temperature = np.float32(min([1.0, *_TEMPERATURES], key=log_loss))
    return model._replace(
        weights=model.weights / temperature, bias=model.bias / temperature
    )


def _descend(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
    n_features: int,
    n_classes: int,
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy with Adam. The last row of the result is the bias."""
    weights = np.zeros((n_features + 1, n_classes), np.float32)
    # Give the majority class a large initial bias, so other classes need n-gram evidence.
    weights[-1, np.bincount(labels).argmax()] = _HEAD_START
    mean = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    feature_order = stable_argsort(feature_ids)
    for step in range(1, _STEPS + 1):
        errors = _softmax(
            weights[-1] + _sum_rows(weights[feature_ids], text_ids, len(labels))
        )
        errors[np.arange(len(labels)), labels] -= 1
        errors *= (is_train / is_train.sum())[:, None]
        weight_grad = _sum_rows(
            errors[text_ids[feature_order]], feature_ids[feature_order], n_features
        )
        gradient = np.vstack(
            [weight_grad + _WEIGHT_PENALTY * weights[:-1], errors.sum(axis=0)]
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        scale = np.sqrt(variance / (1 - 0.99**step)) + 1e-4
        weights -= _STEP_SIZE * mean / (1 - 0.9**step) / scale
    return weights


def _ngram_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and key of each unigram and bigram, skipping out-of-vocabulary words."""
    positions = np.flatnonzero(words.codes >= 0)
    text_ids = offsets_to_row_ids(words.bounds)[positions]
    codes = words.codes[positions].astype(np.int64)
    bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(text_ids) == 0))
    bigrams = (codes[bigram_starts] + 1) << 32 | codes[bigram_starts + 1]
    return np.append(text_ids, text_ids[bigram_starts]), np.append(codes, bigrams)


def _deduplicate_features(
    text_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text id, feature id) pairs sorted by text, dropping unknown features."""
    pairs = sorted_unique(
        (text_ids.astype(np.int64) << 32 | feature_ids)[feature_ids >= 0]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sum_rows(
    rows: np.ndarray, sorted_group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    starts = run_offsets(sorted_group_ids)[:-1]
    sums[sorted_group_ids[starts]] = np.add.reduceat(rows, starts)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
