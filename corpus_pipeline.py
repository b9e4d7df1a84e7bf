"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.

Stages that send text to Python workers lower the session's Arrow batch size limit. They leave it
set because their results are evaluated lazily; ``run`` restores the previous value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.bpe import REPLAY_BYTES, token_count
from hangarcast.llm.corpus import read_table
from hangarcast.llm.decontamination import drop_contaminated
from hangarcast.llm.near_duplicates import drop_near_duplicates
from hangarcast.llm.quality import drop_low_quality, learn_quality_rules
from hangarcast.llm.queries import default_codec
from hangarcast.llm.secrets import fit_secret_forest, redact_secrets
from hangarcast.llm.seeds.findings import generate_seed_findings
from hangarcast.llm.tables import WorkTables
from hangarcast.session import temporary_setting

# Each task holds several off-heap copies of a batch, in the JVM and in Python, while no operator
# processes more than REPLAY_BYTES of text at a time. Spark includes the row that exceeds the limit
# in the batch, so leave headroom for that row.
_SMALL_BATCHES = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(REPLAY_BYTES * 15 // 16),
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or those learned from ``labels``."""
    spark.conf.set(*_SMALL_BATCHES)
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    spark.conf.set(*_SMALL_BATCHES)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``."""
    spark.conf.set(*_SMALL_BATCHES)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``."""
    redacted = redact_secrets(
        docs, fit_secret_forest(generate_seed_findings(spark)), path="source"
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trip`` is true if decoding restores the text."""
    spark.conf.set(*_SMALL_BATCHES)
    encoded = docs.withColumn("encoded", default_codec().encode_checked("text"))
    n_tokens = token_count("encoded.token_ids").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "encoded.*", n_tokens)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    with temporary_setting(spark, *_SMALL_BATCHES):
        for _, stage in STAGES:
            docs = tables.keep(stage(spark, docs, sf_dir))
            tables.drop_all_but(docs)
    return docs
