"""Detect and redact credentials: a high-recall regex, then a random forest to drop false positives.

Matching, feature extraction, scoring and redaction all use row-level built-in Spark functions, so
a scan needs neither Python on the executors nor a shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.llm.columns import bind, expand_struct
from hangarcast.llm.seeds.dictionary import DICTIONARY
from hangarcast.llm.trees import Tree, fit_forest, forest_probability

PLACEHOLDER = "[SECRET]"
CONTEXT_CHARACTERS = 32

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_CREDENTIAL_NAME = "pass(?:word|wd|phrase)|pwd|secret|token|key"
# Each expensive lookbehind is guarded by a cheap one that fails fast on almost all prose.
_ASSIGNED_VALUE = rf"""(?<=[=:][ "']{{0,2}})(?<=(?i:{_CREDENTIAL_NAME})["']? ?[=:] ?["']?)[^\s"',;]{{6,}}+"""
_URL_PASSWORD = r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/]{4,}+(?=@)"
_PADDING = r"(?:={1,2}+(?![\w/+]))?"
_LONG_TOKEN = rf"{_KEY_CHARACTER}{{16,}}+(?:\.{_KEY_CHARACTER}{{8,}}+){{0,2}}{_PADDING}"
CANDIDATE_PATTERN = (
    f"(?<!{_KEY_CHARACTER})(?:{_ASSIGNED_VALUE}|{_URL_PASSWORD}|{_LONG_TOKEN})"
)
# Candidates have at least four characters, so this many neighbours always fill the context window.
_CONTEXT_NEIGHBOURS = math.ceil(CONTEXT_CHARACTERS / 4)

# Keywords in a candidate's value, context or path that make it more or less likely to be a secret.
_CREDENTIAL_CUE = (
    rf"(?i)({_CREDENTIAL_NAME}|credential|bearer|auth)\w*\W{{0,8}}$|://[\w.-]+:$"
)
_HARMLESS_CUE = (
    r"(?i)commit|sha\d|md5|checksum|hash|digest|etag|uuid|revision|integrity|base64"
)
_DUMMY_CUE = (
    r"(?i)example|sample|dummy|placeholder|your|change|replace|xxxx|\*\*\*|[<{(\[]"
)
_SETTINGS_PATH = r"(?i)\.env|config|settings|credential|secret|deploy|\.pem"
_SAMPLE_PATH = r"(?i)test|fixture|example|sample|docs?/|\.lock|\.sum"


def extract_finding_features(finding: Column) -> dict[str, Column]:
    """Build the model features from a struct of ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    char_class_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "length": length,
        "transition_rate": (char_class_runs - 1) / length,
        "digit_share": match_ratio("[0-9]"),
        "vowel_share": match_ratio("(?i)[aeiou]"),
        "separator_share": match_ratio("[-_./]"),
        "repeat_share": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "dummy_value": value.rlike(_DUMMY_CUE),
        "credential_before": before.rlike(_CREDENTIAL_CUE),
        "harmless_before": before.rlike(_HARMLESS_CUE),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "harmless_after": after.rlike(_HARMLESS_CUE),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "sample_path": path.rlike(_SAMPLE_PATH),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def fit_secret_forest(findings: DataFrame, max_labelled: int = 50_000) -> list[Tree]:
    """Fit the forest on at most ``max_labelled`` rows of ``list_findings`` with ``is_secret`` set.

    Null strings are treated as empty and null labels are skipped. Both classes must be present.
    """
    features = extract_finding_features(F.struct("value", "before", "after", "path"))
    hyperparams = {"numTrees": 12, "maxDepth": 8, "featureSubsetStrategy": "0.5"}
    return fit_forest(
        findings, features, F.col("is_secret"), max_labelled, **hyperparams
    )


def scan_secrets(
    documents: DataFrame,
    forest: list[Tree],
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``n_secrets`` and ``redacted_text`` to every row.

    Candidates scoring at least ``threshold`` count as secrets and are replaced by ``[SECRET]``.
    ``path`` names the nullable column holding each text's source path. A null text has no
    candidates and stays null. Each row is scanned independently and in full, so duplicate rows and
    empty inputs need no special handling. Existing columns with the same names are overwritten.
    """
    return expand_struct(documents, _scan(forest, path, threshold))


def redact_secrets(
    documents: DataFrame,
    forest: list[Tree],
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact ``text`` as in ``scan_secrets``, preserving all rows and the other columns."""
    return documents.withColumn("text", _scan(forest, path, threshold)["redacted_text"])


def list_findings(
    documents: DataFrame, forest: list[Tree], path: str | None = None
) -> DataFrame:
    """List candidates for review and labelling, with ``doc_id``, ``start``, context and ``score``.

    ``start`` is a zero-based character offset. Duplicate rows are listed once. The output contains
    plaintext secrets, so store it securely.
    """
    scored = _apply_to_findings(forest, path, lambda findings, _: findings)
    exploded_df = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(scored)
    )
    doc_window = Window.partitionBy("doc_id", "text_key", "col.path").orderBy("pos")
    length = F.length("col.value")
    start = F.sum(F.col("col.gap_length") + length).over(doc_window) - length
    output_cols = (
        f"col.{name}" for name in ("value", "before", "after", "path", "score")
    )
    return exploded_df.distinct().select("doc_id", start.alias("start"), *output_cols)


def _scan(forest: list[Tree], path: str | None, threshold: float) -> Column:
    def summarise(findings: Column, gaps: Column) -> Column:
        def is_secret(finding: Column) -> Column:
            return finding["score"] >= threshold

        def redact_segment(gap: Column, finding: Column) -> Column:
            replacement = F.when(is_secret(finding), PLACEHOLDER).otherwise(
                finding["value"]
            )
            return F.concat_ws("", gap, replacement)

        redacted = F.array_join(F.zip_with(gaps, findings, redact_segment), "")
        return F.struct(
            F.size(findings).cast("long").alias("n_candidates"),
            F.size(F.filter(findings, is_secret)).cast("long").alias("n_secrets"),
            F.when(F.isnotnull("text"), redacted).alias("redacted_text"),
        )

    return _apply_to_findings(forest, path, summarise)


def _apply_to_findings(
    forest: list[Tree], path: str | None, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to a row's scored candidates and the text segments (gaps) around them."""
    text = F.col("text")
    source_path = (F.col(path) if path else F.lit(None)).cast("string")

    def add_score(finding: Column) -> Column:
        features = extract_finding_features(finding)
        feature_struct = F.struct(
            *(feature.alias(name) for name, feature in features.items())
        )
        score = bind(
            feature_struct,
            lambda row: forest_probability(forest, {f: row[f] for f in features}),
        )
        return finding.withField("score", score)

    def with_values(values: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def build_finding(value: Column, index: Column) -> Column:
                before, after = _get_candidate_context(values, gaps, index)
                return F.struct(
                    value.alias("value"),
                    before.alias("before"),
                    after.alias("after"),
                    source_path.alias("path"),
                    F.length(gaps[index]).alias("gap_length"),
                )

            findings = F.transform(F.transform(values, build_finding), add_score)
            return bind(findings, lambda scored: func(scored, gaps))

        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        return bind(gaps, with_gaps)

    return bind(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0),
        with_values,
    )


def _get_candidate_context(
    values: Column, gaps: Column, index: Column
) -> tuple[Column, Column]:
    """Return the text before and after a candidate.

    Neighbouring candidates are included, because a long identifier is itself a candidate. The
    context is concatenated from adjacent segments, since a substring of the full text would rescan
    it from the start for every candidate.
    """
    before, after = [gaps[index]], [gaps[index + 1]]
    for offset in range(1, _CONTEXT_NEIGHBOURS + 1):
        before = [F.get(gaps, index - offset), F.get(values, index - offset), *before]
        after = [*after, F.get(values, index + offset), F.get(gaps, index + offset + 1)]
    width = F.lit(CONTEXT_CHARACTERS)
    return F.right(F.concat_ws("", *before), width), F.left(
        F.concat_ws("", *after), width
    )
