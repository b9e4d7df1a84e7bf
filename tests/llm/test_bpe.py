"""Test BPE encoding against tiktoken, and the encode/decode round trip."""

import os
import random

import pytest
import tiktoken

from hangarcast.llm.bpe import BytePairCodec, token_array, token_count
from hangarcast.llm.queries import default_codec
from hangarcast.sources.storage import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

TEXT_FRAGMENTS = [
    *"aaeilnst   \n\t.'-0123éß漢🙂  　 \x1c\x85",
    "'s",
    "'ll",
    "the",
    " ing",
]


def generate_edge_case_texts():
    rng = random.Random(10)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 300))) for _ in range(400)
    ]
    runs = [
        character * length for character in "a= \n0" for length in (2, 3, 7, 64, 1001)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *runs,
        "<|endoftext|>",
        "It's a test:  they've   gone. " * 2,
    ]


@pytest.mark.parametrize("pattern", [None, r"\S+\s*|\s+"])
def test_token_ids_match_tiktoken_and_round_trip(spark, pattern):
    codec = default_codec()
    codec = BytePairCodec(codec.tokens, pattern or codec.pattern)
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=codec.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = make_documents_df(
        spark, [(None, text) for text in generate_edge_case_texts()], "ids"
    ).withColumn("ids", codec.encode("text"))
    result_df = encoded_df.select(
        "text", token_array("ids"), token_count("ids"), codec.decode("ids")
    )
    for text, ids, count, decoded in result_df.collect():
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert count == len(ids) and bytes(decoded).decode() == (text or "")


def test_long_text_round_trips_with_custom_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = BytePairCodec.from_rank_file(path)
    text = "Grüße, 世界! " * 500_000
    decoded = (
        make_documents_df(spark, [(1, text)])
        .select(codec.decode(codec.encode("text")))
        .first()[0]
    )
    assert bytes(decoded).decode() == text


def test_null_and_unknown_ids_decode_to_empty_bytes(spark):
    codec = default_codec()
    df = create_small_dataframe(
        spark, [(None,), (b"\xff\xff\xff\xff\x00\x00\x00\x00",)], "ids binary"
    )
    assert [bytes(row[0]) for row in df.select(codec.decode("ids")).collect()] == [
        b"",
        b"!",
    ]
    assert make_documents_df(spark, []).select(codec.encode("text")).collect() == []
