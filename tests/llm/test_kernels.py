"""Test the array kernels against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm.kernels import parcels
from hangarcast.llm.kernels.arrays import (
    lengths_to_offsets,
    argsort_pairs,
    slices_by_weight,
    stable_argsort,
)
from hangarcast.llm.kernels.words import NOT_ALPHANUMERIC, WHITESPACE, split_words
from tests.llm.corpora import plain_words, words

LONGS = st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(-3, 3))
TEXTS = st.lists(st.one_of(st.none(), st.text(), st.text("aB é.\n\t")), max_size=6)
no_deadline = settings(deadline=None)


@pytest.mark.parametrize(
    "separators, lower, expected",
    [(WHITESPACE, False, words), (NOT_ALPHANUMERIC, True, plain_words)],
)
@no_deadline
@given(texts=TEXTS)
def test_split_words_matches_regex_tokenizer(separators, lower, expected, texts):
    actual = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], separators, lower
    )
    tokens = [
        word.decode() for word in actual.vocabulary.take(actual.codes).to_pylist()
    ]
    assert [tokens[a:b] for a, b in zip(actual.bounds, actual.bounds[1:])] == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("coding", [parcels.HASH, parcels.SMALL, parcels.STEPS])
@no_deadline
@given(rows=st.lists(st.lists(LONGS)))
def test_every_encoding_round_trips(coding, rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded, decoded_offsets = parcels.decode(
        parcels.encode(values, offsets, coding), coding
    )
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@no_deadline
@given(pairs=st.lists(st.tuples(LONGS, LONGS)))
def test_argsort_is_stable_over_full_int64_range(pairs):
    major, minor = np.array(pairs, np.int64).reshape(-1, 2).T
    assert stable_argsort(major).tolist() == np.argsort(major, kind="stable").tolist()
    assert argsort_pairs(major, minor).tolist() == np.lexsort((minor, major)).tolist()


def test_oversized_row_gets_its_own_slice():
    assert list(slices_by_weight(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
