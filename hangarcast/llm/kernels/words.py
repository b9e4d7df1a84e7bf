"""Vectorized word tokenization and n-gram hashing for batches of UTF-8 texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hangarcast.llm.kernels.arrays import from_binary, concat_ranges, to_binary

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# Odd constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """The concatenated words of a batch, dictionary-encoded as ``codes`` into a ``vocabulary``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_bytes(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))


def bytes_isin(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split on ASCII ``separators``. ``lower`` lowercases A-Z only; a null text has no words."""
    data, byte_offsets = from_binary(texts)
    raw = data.tobytes()
    is_word_byte = ~bytes_isin(raw, separators)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = byte_offsets[byte_offsets < len(raw)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = raw.translate(_LOWER_CASE if lower else None, separators)
    words = to_binary(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def hash_bytes(values: pa.BinaryArray) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value."""
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values)).view(np.int64)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    state = left.astype(np.int64, copy=False).view(np.uint64) * _GOLDEN
    state ^= state >> np.uint64(29)
    state += right.astype(np.int64, copy=False).view(np.uint64)
    state *= _SCRAMBLE
    state ^= state >> np.uint64(32)
    return state.view(np.int64)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    n_windows = max(len(values) - width + 1, 0)
    state = values[:n_windows].astype(np.int64, copy=False)
    for offset in range(1, width):
        state = hash_pairs(state, values[offset : offset + n_windows])
    return state
