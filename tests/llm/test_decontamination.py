"""Test the prefix-filtered decontamination join against a brute-force sliding-window scan."""

import random

import pytest

from hangarcast.llm.decontamination import (
    ContainmentSettings,
    contamination_report,
    drop_contaminated,
)
from hangarcast.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    plain_words,
    generate_text,
    windows,
)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def meets_overlap_threshold(probe, window, rule):
    if rule.verbatim:
        return probe == window
    probe_shingles, window_shingles = (
        set(windows(x, min(rule.shingle_words, len(probe)))) for x in (probe, window)
    )
    return 100 * len(probe_shingles & window_shingles) >= rule.min_percent * len(
        probe_shingles
    )


def brute_force_contamination(rows, items, rule):
    for doc_id, text in sorted(rows):
        doc_words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, plain_words(item_text)) for item_id, item_text in items
        ):
            probe_size = min(len(item_words), rule.probe_words or len(item_words))
            probes = windows(item_words, probe_size) if item_words else []
            for start, window in enumerate(
                windows(doc_words, min(probe_size, len(doc_words)))
            ):
                if any(
                    meets_overlap_threshold(probe, window, rule) for probe in probes
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentSettings(),
        ContainmentSettings(slice_bytes=400),
        ContainmentSettings(probe_words=None, min_percent=70, verbatim=False),
        ContainmentSettings(
            probe_words=8, shingle_words=1, min_percent=100, verbatim=False
        ),
    ],
)
def test_contamination_report_matches_brute_force(spark, rule):
    rng = random.Random(6)
    passages = [generate_text(rng, length) for length in (9, 10, 11, 30, 45)] + [
        generate_text(rng, 14, 3)
    ]
    edge_case_items = [
        (20, None),
        (21, "?!"),
        (22, "One"),
        (23, "or, NOT"),
        (None, "no id at all"),
    ]
    items = [
        *enumerate(passages, 7),
        (100, passages[3]),
        (7, passages[0]),
        *edge_case_items,
    ]
    quotes = [
        " ".join(p.split()[rng.randint(0, 2) :][:n])
        for p in passages
        for n in (9, 10, 99)
    ]
    rows = assign_random_ids(
        [
            *(text and text[:300] for text in EDGE_CASE_TEXTS),
            *quotes,
            *(
                f"{generate_text(rng, 12)}; {q.upper().replace(' ', ', ')}-w7 w8"
                for q in quotes
            ),
            *(
                f"{generate_text(rng, 5)} {apply_random_edits(rng, p, n)} {p}"
                for p in passages
                for n in (1, 3)
            ),
            *(apply_random_edits(rng, passage, 2) for passage in passages),
            *(generate_text(rng, 80, vocabulary=3) for _ in range(8)),
            "there is no id at all",
        ]
    )
    docs_df = make_documents_df(spark, rows, "item_id", "text_key", "n_hit")
    report_df = contamination_report(docs_df, make_benchmark_df(spark, items), rule)
    assert sorted(map(tuple, report_df.collect())) == list(
        brute_force_contamination(rows, items, rule)
    )


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    leaked_text = "what is the capital of peru"
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "fine"),
        (2, "word " * 400_000 + leaked_text),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows * 2, "text_key"),
        make_benchmark_df(spark, [(0, leaked_text)]),
    )
    expected = [("clean", "mine")] * 2 + [("fine", "mine")] * 2
    assert sorted(row[1:] for row in clean_df.collect()) == expected


def test_empty_tables(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, [(0, "a")])
        ).collect()
        == []
    )
    for items in ([], [(0, "...")]):
        report_df = contamination_report(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, items)
        )
        assert list(map(tuple, report_df.collect())) == [(1, 2, 0, [], False)]
