"""Test text statistics against a Python reference and learned rules on held-out rows."""

import random
import re
from collections import Counter

import numpy as np

from hangarcast.llm.decision_list import learn_rules
from hangarcast.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from hangarcast.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    windows,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    starts = [
        start for start, window in enumerate(windows(tokens, 3)) if counts[window] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_labelled_texts(seed):
    """Generate synthetic (text, is_good) pairs, 40% of them corrupted with symbols or uppercase."""
    rng = random.Random(seed)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "## ")]
    return [
        (transforms[n % 5](generate_text(rng, rng.randint(60, 200))), n % 5 < 3)
        for n in range(300)
    ]


def test_statistics_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a|b <c> 5%",
        *(generate_text(rng, n, v) for n in (49, 50, 90) for v in (4, 9, 999)),
    ]
    docs_df = make_documents_df(
        spark, list(enumerate(texts)) * 2, "n_words", "KEPT", "_fields", "a.b"
    )
    evaluated = evaluate_quality(docs_df, []).orderBy("doc_id").collect()
    actual = [tuple(row[name] for name in COUNT_COLUMNS) for row in evaluated[::2]]
    assert actual == list(map(brute_force, texts))
    assert all(
        row.kept != row.base_failed and row["_fields"] == row["a.b"] == "mine"
        for row in evaluated
    )


def test_learned_rules_generalize_to_unseen_documents(spark):
    texts, quality_flags = zip(*generate_labelled_texts(seed=8))
    labels = [
        *enumerate(map(int, quality_flags)),
        (0, None),
        (None, 0),
        (1, 1),
        (10**6, 0),
    ]
    rules = learn_quality_rules(
        make_documents_df(spark, list(enumerate(texts)), "bad", "counts"),
        create_small_dataframe(spark, labels, "doc_id long, quality int"),
        max_labelled=200,
    )
    held_out = generate_labelled_texts(seed=9)
    filtered_df = drop_low_quality(
        make_documents_df(spark, [(None, text) for text, _ in held_out], "kept"), rules
    )
    assert len(rules) == 2 and filtered_df.columns == ["doc_id", "text", "kept"]
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for text, is_good in held_out if is_good
    )


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.04)
    rules = learn_rules(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    predicted = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predicted == true_labels)[4000:].mean() > 0.985 and len(rules) <= 5


def test_empty_inputs_return_no_rules_and_no_rows(spark):
    labels_df = create_small_dataframe(spark, [], "doc_id long, quality int")
    assert learn_quality_rules(make_documents_df(spark, [(1, "text")]), labels_df) == []
    assert evaluate_quality(make_documents_df(spark, []), []).collect() == []
