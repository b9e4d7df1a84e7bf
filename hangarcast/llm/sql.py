"""Simple DuckDB SQL reference implementations of what the named queries compute without a model."""

import string

_LOWER_TEXT = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _split_words_sql(text_expr: str, word_pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), {word_pattern})"


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_split_words_sql(_LOWER_TEXT, _WORD)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM split WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_both
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_both >= 75 * (x.n + y.n - n_both)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, {_split_words_sql(_LOWER_TEXT, _PLAIN_WORD)} AS w FROM documents),
items AS (SELECT item_id, {_split_words_sql(_LOWER_TEXT, _PLAIN_WORD)} AS w FROM benchmark),
probes AS (
    SELECT item_id::VARCHAR AS item,
           unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS s
    FROM items WHERE len(w) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first_word,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS s
    FROM split, (SELECT DISTINCT len(s) AS n FROM probes)),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + len(s))) AS word
    FROM runs JOIN probes USING (s))
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(w)
"""

# Returns all columns of ``repeated_passages`` except ``longest_repeat``.
KEPT_WORDS_SQL = f"""
WITH split AS (SELECT doc_id, {_split_words_sql("text", _WORD)} AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS first_word,
           unnest([array_to_string(w[i:i + 19], ' ') FOR i IN range(1, len(w) - 18)]) AS s
    FROM split),
later AS (FROM runs QUALIFY row_number() OVER (PARTITION BY s ORDER BY doc_id, first_word) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 20)) AS place FROM later),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM split),
kept AS (FROM words ANTI JOIN removed USING (doc_id, place))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(w) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""
