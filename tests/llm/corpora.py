"""Small synthetic corpora, including edge cases that tend to break text operators."""

import random
import re
import string

from hangarcast.sources.storage import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Ünïcode wörds stay whole 漢字 🙂 \x00 \x1c\x85 ÄB",
    "a " * 3000,
    "x" * 20_000,
    "to be or not\r\nto be or not\r\n\n \nto be or not\r\n \n",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def generate_text(rng, n_words, vocabulary=2000):
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def assign_random_ids(texts, seed=0):
    """Pair the texts with shuffled unique IDs, including negative values and the int64 limits."""
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))][: len(texts)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def make_documents_df(spark, rows, *extra_columns):
    """Build a ``(doc_id, text)`` DataFrame coalesced to three partitions, with extra string columns."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))
