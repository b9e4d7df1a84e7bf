"""Test licence detection on synthetic documents."""

import pytest

from hangarcast.llm.licences import fit_licence_model, scan_licences
from hangarcast.llm.seeds.licences import (
    get_licence_templates,
    generate_seed_paragraphs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["Apache"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "Distributed under the GNU Lesser\nGeneral Public License.": ["LGPL"],
    "A photo. Licensed under CC BY-NC 4.0.\nThe code is RELEASED UNDER THE MIT LICENSE": [
        "CC-BY-NC",
        "MIT",
    ],
    "Some words.\n" * 30_000
    + "Copyright 2021 Example Ltd. All rights reserved.": ["proprietary"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
}
UNLICENSED_TEXTS = [
    "Wir fahren mit der Bahn.",
    "The general public may visit the work at the weekend.",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(generate_seed_paragraphs(spark), get_licence_templates())


def test_detects_licence_notices_and_ignores_plain_text(spark, model):
    docs_df = make_documents_df(
        spark, [(None, text) for text in [*NOTICES, *UNLICENSED_TEXTS]] * 2, "licences"
    )
    rows = scan_licences(docs_df, model).collect()
    assert {row.text: row.licences for row in rows} == NOTICES | dict.fromkeys(
        UNLICENSED_TEXTS, []
    )
    assert all(not row.licence_findings for row in rows if row.text in UNLICENSED_TEXTS)
    assert len(rows) == 2 * (len(NOTICES) + len(UNLICENSED_TEXTS))


def test_unrecognised_licence_family_is_reported_as_unknown(spark, model):
    docs_df = make_documents_df(
        spark,
        [(1, "First.\n\nThis file is licensed under the Frobnicate Public License.")],
    )
    row = scan_licences(docs_df, model).first()
    assert [finding.family for finding in row.licence_findings] == [
        "unknown"
    ] and not row.licences


def test_probabilities_are_calibrated_on_held_out_paragraphs(spark, model):
    rows = scan_licences(
        generate_seed_paragraphs(spark, per_family=40, seed=1), model
    ).collect()
    predictions = [
        (row.family, finding) for row in rows for finding in row.licence_findings
    ]
    accuracy = sum(family == finding.family for family, finding in predictions) / len(
        predictions
    )
    confidence = sum(finding.probability for _, finding in predictions) / len(
        predictions
    )
    assert len(predictions) > 0.97 * sum(row.family != "none" for row in rows)
    assert accuracy > 0.95 and abs(confidence - accuracy) < 0.03


def test_empty_table(spark, model):
    assert scan_licences(make_documents_df(spark, []), model).collect() == []
