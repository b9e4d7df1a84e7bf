"""Vectorized byte-level BPE encoding and decoding.

Each task pre-tokenizes its partition into words and applies the vocabulary's merges to the
distinct words, in batches of several megabytes of text. Each word is therefore encoded once per
batch, each merge is a single array operation over all words, and no text is shuffled.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.llm.batches import struct_array, make_text_udf, slice_texts_by_bytes
from hangarcast.llm.kernels.arrays import (
    from_binary,
    from_lists,
    release_freed_memory,
    sorted_unique,
    to_binary,
    to_lists,
)
from hangarcast.llm.kernels.merge_replay import MergeTable, replay_merges
from hangarcast.llm.kernels.words import bytes_isin

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_BYTES = 4
REPLAY_BYTES = 6 << 20

_SPLIT_BYTES = 32 << 10
_TOKEN_DTYPE = "<u4"
# ASCII control characters, the space, and the UTF-8 lead bytes of other whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for a trained vocabulary of token bytes, indexed by rank (token id).

    Encoded texts are binary values of little-endian unsigned 32-bit ids, the layout that training
    loaders memory-map. Methods return column expressions, so other columns, duplicate rows and
    empty tables are unaffected. Null input is treated as empty, and texts are never truncated.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(
            tuple(by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)), pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids. Special token strings are treated as ordinary text."""
        pattern = self.pattern
        merge_table = MergeTable.of(self.tokens)

        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode(texts, pattern, merge_table)

        return make_text_udf(encode_texts, "binary", REPLAY_BYTES)(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to bytes, skipping out-of-vocabulary ids."""
        vocab = pa.array([*self.tokens, b""])
        return make_text_udf(lambda encoded: _decode(encoded, vocab), "binary")(
            token_ids
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip``, true if they decode to the input.

        Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        pattern = self.pattern
        merge_table = MergeTable.of(self.tokens)
        vocab = pa.array([*self.tokens, b""])

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            encoded = _encode(texts, pattern, merge_table)
            original = to_binary(*from_binary(texts))
            round_trip_ok = pc.equal(_decode(encoded, vocab), original)
            return struct_array(token_ids=encoded, round_trip=round_trip_ok)

        schema = "token_ids binary, round_trip boolean"
        return make_text_udf(encode_and_verify, schema, REPLAY_BYTES)(text)


def token_count(token_ids: Column | str) -> Column:
    """Return the number of tokens in an encoded text."""
    return (F.octet_length(token_ids) / TOKEN_BYTES).cast("long")


def token_array(token_ids: Column | str) -> Column:
    """Unpack an encoded text into an array of integer token ids."""

    def unpack(encoded: pa.Array) -> pa.Array:
        ids, offsets = _unpack_token_ids(encoded)
        return to_lists(ids.astype(np.int32), offsets)

    return make_text_udf(unpack, "array<int>")(token_ids)


def _unpack_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary(encoded)
    if (offsets % TOKEN_BYTES).any():
        raise ValueError(f"Encoded texts hold {TOKEN_BYTES} bytes for each token")
    return data.view(_TOKEN_DTYPE), offsets // TOKEN_BYTES


def _decode(encoded: pa.Array, vocab: pa.BinaryArray) -> pa.Array:
    """Decode ids to bytes. Out-of-vocabulary ids map to the last ``vocab`` entry, which is empty."""
    ids, offsets = _unpack_token_ids(encoded)
    return _concat_parts(vocab, np.minimum(ids, len(vocab) - 1), offsets)


def _encode(texts: pa.Array, pattern: str, merge_table: MergeTable) -> pa.Array:
    chunks, chunk_offsets = _split_chunks(texts, pattern)
    words, word_offsets = _pretokenize(chunks.dictionary, pattern)
    whole_word_ids = (
        pc.index_in(words.dictionary, merge_table.tokens).fill_null(-1).to_numpy()
    )
    # NumPy uses a different allocator, so the merge step cannot reuse Arrow's hash table memory.
    release_freed_memory()
    tokens, token_offsets = replay_merges(
        *from_binary(words.dictionary), whole_word_ids, merge_table
    )
    release_freed_memory()

    encoded_words = to_binary(tokens.astype(_TOKEN_DTYPE), TOKEN_BYTES * token_offsets)
    encoded_chunks = _concat_parts(encoded_words, words.indices, word_offsets)
    return _concat_parts(encoded_chunks, chunks.indices, chunk_offsets)


def _split_chunks(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe word boundaries. Return the chunks and each text's offsets into them."""
    data, offsets = from_binary(texts)
    split_points = sorted_unique(
        np.concatenate([offsets, _find_safe_split_points(data, pattern)])
    )
    return to_binary(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def _pretokenize(
    chunks: pa.BinaryArray, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words and per-chunk offsets, using small batches to limit live Python objects."""
    splitter = regex.compile(pattern)
    list_type = pa.list_(pa.binary())

    def split(batch: pa.BinaryArray) -> pa.ListArray:
        texts = (
            chunk.decode(errors="replace")
            for chunk in batch.to_numpy(zero_copy_only=False)
        )
        return pa.array([splitter.findall(text) for text in texts], list_type)

    parts = [split(chunks[rows]) for rows in slice_texts_by_bytes(chunks, _SPLIT_BYTES)]
    words, offsets = from_lists(pa.chunked_array(parts, list_type).combine_chunks())
    return words.dictionary_encode(), offsets


def _find_safe_split_points(data: np.ndarray, pattern: str) -> np.ndarray:
    """Find split offsets that preserve word boundaries, so duplicate chunks are tokenized once.

    With ``SPLIT_PATTERN``, every space that is not followed by whitespace starts a word.
    """
    if pattern != SPLIT_PATTERN:
        return np.zeros(0, np.int64)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~bytes_isin(data[spaces + 1].tobytes(), _WHITESPACE_LEAD_BYTES)]


def _concat_parts(
    parts: pa.BinaryArray, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the parts selected by ``indices`` within each row delimited by ``offsets``."""
    data, part_offsets = from_binary(parts.take(indices))
    return to_binary(data, part_offsets[offsets])
