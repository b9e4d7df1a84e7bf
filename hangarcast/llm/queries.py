"""Named queries: each applies one operator, with its default settings, to a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.bpe import BytePairCodec, token_count
from hangarcast.llm.corpus import read_table
from hangarcast.llm.decontamination import contamination_report
from hangarcast.llm.html_text import extract_main_text, fit_block_tree
from hangarcast.llm.katz import fit_and_score
from hangarcast.llm.licences import fit_licence_model, scan_licences
from hangarcast.llm.near_duplicates import near_duplicate_groups
from hangarcast.llm.quality import evaluate_quality, learn_quality_rules
from hangarcast.llm.secrets import fit_secret_forest, scan_secrets
from hangarcast.llm.seeds.findings import generate_seed_findings
from hangarcast.llm.seeds.licences import (
    get_licence_templates,
    generate_seed_paragraphs,
)
from hangarcast.llm.seeds.pages import generate_seed_pages
from hangarcast.llm.substrings import remove_repeats
from hangarcast.sources.workspace import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
FOLDS = 10


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50k byte-level BPE codec from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_rank_file(os.path.join(directory, RANK_FILE))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result under rules learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "rejected_by"]
    return evaluate_quality(documents, rules).select("doc_id", *stat_cols, *result_cols)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the credentials in each document and count its candidates and detected secrets."""
    forest = fit_secret_forest(generate_seed_findings(spark))
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    )
    return scanned.select("doc_id", "n_candidates", "n_secrets", "redacted_text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = default_codec()
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_train = F.crc32(F.col("doc_id").cast("string")) % FOLDS != 0
    model, scores = fit_and_score(
        documents, is_train, new_scratch_path(spark, "katz-model")
    )
    return scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat earlier text, and hash the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus and adverts."""
    tree = fit_block_tree(generate_seed_pages(spark))
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the per-paragraph findings."""
    model = fit_licence_model(generate_seed_paragraphs(spark), get_licence_templates())
    scanned = scan_licences(read_table(spark, data_dir, "documents"), model)
    return scanned.select("doc_id", "licences", "licence_findings")
