"""Test the named queries and the corpus pipeline on the small sample tables."""

import hashlib
import html
import re

import duckdb
import pytest

import corpus_pipeline
from hangarcast.llm import queries, sql
from hangarcast.llm.corpus import TABLES, read_table
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def folder(small_lake):
    return small_lake.folder


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


def run_reference_sql(folder, statement, documents_path=None):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        if documents_path:
            connection.read_parquet(f"{documents_path}/*.parquet").create_view(
                "documents"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, sql.KEPT_WORDS_SQL),
    ],
    ids=["near_duplicates", "benchmark_contamination", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    columns, rows = run_reference_sql(folder, statement)
    assert_rows(query(spark, folder).select(columns), rows)


def test_bpe_round_trip_preserves_text(spark, folder, texts):
    actual_df = queries.bpe_round_trip(spark, folder).select("doc_id", "decoded_sha256")
    assert_rows(
        actual_df,
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in texts.items()
        ],
    )


def test_page_main_text_extracts_article_text(spark, folder):
    pages = dict(read_table(spark, folder, "pages").select("page_id", "html").collect())
    for row in queries.page_main_text(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_each_pipeline_stage_produces_expected_output(spark, folder, texts, tmp_path):
    docs_df, outputs = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}

    labels = dict(
        read_table(spark, folder, "labels").select("doc_id", "quality").collect()
    )
    clean_ids = {
        doc_id
        for doc_id, is_good in labels.items()
        if is_good and len(texts[doc_id].split()) >= 50
    }
    assert all(labels.get(doc_id, 1) for doc_id in outputs["quality_rules"])
    assert len(clean_ids - outputs["quality_rules"].keys()) <= 0.05 * len(clean_ids)
    _, groups = run_reference_sql(
        folder, sql.NEAR_DUPLICATES_SQL, tmp_path / "quality_rules"
    )
    assert outputs["near_duplicates"].keys() == {row[0] for row in groups if row[-1]}
    _, hits = run_reference_sql(
        folder, sql.BENCHMARK_CONTAMINATION_SQL, tmp_path / "near_duplicates"
    )
    assert outputs["decontamination"].keys() == {row[0] for row in hits if not row[-1]}
    for doc_id in outputs["decontamination"]:
        expected = re.sub('(?i)(?<=")[0-9a-f]{40}(?=")', "[SECRET]", texts[doc_id])
        assert outputs["secret_scan"][doc_id][1::3] == (expected, len(expected))
        assert outputs["byte_pair_encoding"][doc_id].round_trip


def test_tokenize_round_trips_edge_case_texts(spark, folder):
    docs_df = make_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS], "lang", "source", "encoded"
    )
    rows = corpus_pipeline.tokenize(spark, docs_df, folder).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(row.round_trip for row in rows)
    assert sum(row.n_tokens == 0 for row in rows) == 2


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_filtering_stages_preserve_input_columns(spark, folder, texts):
    docs_df = make_documents_df(
        spark, [*enumerate(texts)] * 2, "lang", "source", "n_chars", "kept", "counts"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, folder)
        assert filtered_df.columns == docs_df.columns
        assert {row.text for row in filtered_df.collect()} <= set(texts)
