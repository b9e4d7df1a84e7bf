"""Test substring deduplication against a brute-force reference that indexes every window."""

import random
from collections import Counter

import pytest

from hangarcast.llm.substrings import (
    PrefixDoublingConfig,
    remove_repeats,
    find_repeated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    windows,
    words,
)
from tests.stages import stages_of


def brute_force_substring_dedup(rows, config):
    tokens_by_id = {doc_id: words(text) for doc_id, text in sorted(rows)}
    longest_repeat, length = dict.fromkeys(tokens_by_id, 0), config.first_words
    while length <= max(map(len, tokens_by_id.values())):
        counts = Counter(
            window
            for tokens in tokens_by_id.values()
            for window in windows(tokens, length)
        )
        ids_with_repeats = (
            k
            for k in tokens_by_id
            if any(counts[w] > 1 for w in windows(tokens_by_id[k], length))
        )
        longest_repeat |= dict.fromkeys(ids_with_repeats, length)
        length = config.after(length)
    seen = set()
    for doc_id, tokens in tokens_by_id.items():
        removed = set()
        for start, window in enumerate(windows(tokens, config.window_words)):
            if window in seen:
                removed.update(range(start, start + config.window_words))
            seen.add(window)
        deduped_text = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        yield doc_id, len(tokens), len(removed), longest_repeat[doc_id], deduped_text


@pytest.mark.parametrize(
    "rule",
    [
        PrefixDoublingConfig(),
        PrefixDoublingConfig(7, first_words=3, bucket_windows=900),
    ],
)
def test_deduplicated_text_matches_brute_force(spark, rule):
    rng = random.Random(3)
    original = generate_text(rng, 170)
    passages = [generate_text(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        *(text and text[:600] for text in EDGE_CASE_TEXTS),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (0, 0, 1, 3, 9)),
        original.upper(),
        *(
            f"{generate_text(rng, 30)}\n{rng.choice(passages)}  {generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(generate_text(rng, 300, vocabulary=3) for _ in range(10)),
    ]
    rows = assign_random_ids(texts)
    actual_df = remove_repeats(
        make_documents_df(spark, rows, "starts", "n_words"), rule
    )
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_substring_dedup(rows, rule)
    )


def test_duplicate_documents_are_not_reshuffled_per_window_length(spark):
    rng = random.Random(7)
    rows = list(enumerate([generate_text(rng, 1300) for _ in range(30)] * 3))
    with stages_of(spark) as stages:
        spans = find_repeated_spans(make_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, spans)) == [
        (doc_id, 1280, None, None) if doc_id < 30 else (doc_id, 1280, [0], [1300])
        for doc_id, _ in rows
    ]
    *other_stage_bytes, initial_window_bytes = sorted(
        stage.shuffleWriteBytes() for stage in stages
    )
    assert sum(other_stage_bytes) < initial_window_bytes


@pytest.mark.parametrize("vocabulary", [3, 2000])
def test_deduplicates_spliced_documents_with_null_and_duplicate_rows(spark, vocabulary):
    rng = random.Random(8)
    config = PrefixDoublingConfig(6, first_words=4, bucket_windows=700)
    texts = [generate_text(rng, 80, vocabulary).split() for _ in range(4)]
    for _ in range(60):
        fragments = (
            rng.choice(texts)[rng.randrange(20) :][: rng.randrange(60)]
            for _ in range(3)
        )
        texts.append([word for fragment in fragments for word in fragment])
    rows = assign_random_ids([None, "", *map(" ".join, texts)])
    docs_df = make_documents_df(
        spark, [*rows, *rows[:9], (None, rows[2][1]), (None, None)]
    )
    null_id_rows = [(None, 80, 0, 0, rows[2][1]), (None, 0, 0, 0, "")]
    actual = Counter(map(tuple, remove_repeats(docs_df, config).collect()))
    assert actual == Counter(
        [*brute_force_substring_dedup(rows, config), *null_id_rows]
    )


def test_deduplicates_by_id_and_passes_through_null_ids(spark):
    text = generate_text(random.Random(4), 25)
    long_word = "x" * 3_000_000
    rows = [(1, text), (1, text), (None, text), (2, f"{long_word} {text}")]
    actual = (
        remove_repeats(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert len(actual) == 3 and dict(actual) == {1: text, None: text, 2: long_word}


def test_spans_use_word_offsets(spark):
    passage = " ".join("abcdefghijklmnopqrstuv")
    spans_df = find_repeated_spans(
        make_documents_df(spark, [(1, passage), (2, f"x {passage} y {passage}")])
    )
    assert sorted(map(tuple, spans_df.collect())) == [
        (1, 20, None, None),
        (2, 20, [1, 24], [23, 46]),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
