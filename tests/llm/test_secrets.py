"""Test secret scanning and redaction. All credentials in this file are fake."""

import pytest
from pyspark.sql import functions as F

from hangarcast.llm.secrets import (
    CONTEXT_CHARACTERS,
    extract_finding_features,
    fit_secret_forest,
    list_findings,
    redact_secrets,
    scan_secrets,
)
from hangarcast.llm.seeds.findings import generate_seed_findings
from hangarcast.llm.trees import forest_probability
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

DIGEST = "3f9a1c07be52d48e6a90c1f7b2d35e8417ac6b09"
UUID = "7c1e9b52-04af-4d38-b6e1-92f05ad3c847"
KEY = "q7Zr2LmX9vB4kT0wYp6HdN3sJ8"
SECRETS = {
    f'set token = "{DIGEST}" first': 'set token = "[SECRET]" first',
    f'TOKEN = "{DIGEST.upper()}"!!': 'TOKEN = "[SECRET]"!!',
    f"{KEY} and é {KEY[::-1]}": "[SECRET] and é [SECRET]",
    "password: 'x9!Tq2#vLp'": "password: '[SECRET]'",
    "mysql://root:k3Jd8sLq1z@db.example.com": "mysql://root:[SECRET]@db.example.com",
}
FALSE_POSITIVES = [
    f"fixed in commit {DIGEST}",
    "call getDefaultConnectionManagerFactory now",
    "das Donaudampfschifffahrtskapitaenspatent gilt",
    'api_key = "your_api_key_here"',
    "order 4929173650284416 has left",
    "see /usr/local/share/application/settings",
    'token = "[SECRET]"',
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_seed_findings(spark))


def test_redacts_secrets_and_ignores_false_positives(spark, forest):
    expected = SECRETS | {text: text for text in [*FALSE_POSITIVES, *EDGE_CASE_TEXTS]}
    docs_df = make_documents_df(
        spark, [(None, text) for text in expected] * 2, "n_secrets", "value"
    )
    scanned = scan_secrets(docs_df, forest).collect()
    assert len(scanned) == 2 * len(expected)
    assert {row.text: row.redacted_text for row in scanned} == expected
    assert all(row.n_candidates == 1 for row in scanned if row.text in FALSE_POSITIVES)
    assert all((row.n_secrets > 0) == (row.text in SECRETS) for row in scanned)


def test_redacts_secrets_assigned_to_long_variable_names(spark, forest):
    # The variable names and values are fake.
    templates = [
        'GITHUB_ACCESS_TOKEN = "{}"',
        "TWILIO_AUTH_TOKEN={}",
        'export HEROKU_PLATFORM_API_KEY="{}"',
        '"payment_client_secret": "{}",',
        "TWILIO_AUTH_TOKEN={0}\nGITHUB_ACCESS_TOKEN={0}\n",
        "TWILIO_AUTH_TOKEN={}\nRELEASE_COMMIT_NAME=main",
        "token={}\nRELEASE_COMMIT_NAME=main",
        "RELEASE_COMMIT_NAME=main\ntoken={}",
    ]
    values = [DIGEST, DIGEST[:32], UUID]
    expected = {
        template.format(value): template.format("[SECRET]")
        for template in templates
        for value in values
    }
    non_secrets = [
        f'RELEASE_ARCHIVE_CHECKSUM = "{DIGEST}"',
        f"CUSTOMER_ORDER_UUID={UUID}",
    ]
    expected |= {text: text for text in non_secrets}
    scanned = scan_secrets(
        make_documents_df(spark, list(enumerate(expected))), forest
    ).collect()
    assert {row.text: row.redacted_text for row in scanned} == expected


def test_finding_context_matches_surrounding_text(spark, forest):
    # Synthetic candidates with minimal length and spacing.
    texts = [
        "://a:wxyz@" * 12,
        f"-{KEY}=" * 4,
        f"{KEY} é {DIGEST}," * 3 + "ü" * 40 + UUID,
    ]
    findings = list_findings(
        make_documents_df(spark, list(enumerate(texts))), forest
    ).collect()
    assert len(findings) == 12 + 4 + 7
    for row in findings:
        text = texts[row.doc_id]
        end = row.start + len(row.value)
        assert row.value == text[row.start : end]
        assert row.before == text[: row.start][-CONTEXT_CHARACTERS:]
        assert row.after == text[end:][:CONTEXT_CHARACTERS]


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    features = extract_finding_features(F.struct("value", "before", "after", "path"))
    features_df = generate_seed_findings(spark, count=1000, seed=1).withColumns(
        features
    )
    prediction = (
        forest_probability(forest, {name: F.col(name) for name in features}) >= 0.5
    )
    assert (
        features_df.agg(F.avg((prediction == F.col("is_secret")).cast("int"))).first()[
            0
        ]
        > 0.95
    )


def test_findings_report_start_offsets(spark, forest):
    text = "word é " * 50_000 + f"commit {DIGEST}, then {KEY}"
    docs_df = make_documents_df(spark, [(1, text), (1, text), (2, None)]).withColumn(
        "path", F.lit(None)
    )
    findings = list_findings(docs_df, forest, path="path").orderBy("start").collect()
    assert [(row.start, row.score >= 0.5) for row in findings] == [
        (text.index(DIGEST), False),
        (text.index(KEY), True),
    ]


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, forest):
    redacted_df = redact_secrets(
        spark.range(0).selectExpr("string(id) AS text"), forest
    )
    source_df = spark.range(3).selectExpr("string(id) AS text")
    plan = (
        redact_secrets(source_df, forest)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        redacted_df.collect() == [] and "Python" not in plan and "Exchange" not in plan
    )


def test_rejects_single_class_labels(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_secret_forest(generate_seed_findings(spark, count=50).filter("is_secret"))
