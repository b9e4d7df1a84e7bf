"""Test Arrow batch size limits and memory release in Python workers."""

import mmap
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hangarcast.llm.batches import split_batches
from hangarcast.llm.bpe import REPLAY_BYTES


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_memory_is_released_after_last_batch():
    batches = [pa.record_batch({"text": ["some words"]})]
    pa.default_memory_pool().release_unused()
    for _ in split_batches(batches):
        rss_before = resident_bytes()
        allocations = [pa.repeat(1, 1 << 17) for _ in range(100)]
        allocations.clear()
    assert resident_bytes() - rss_before < 30 << 20


def test_tokenize_caps_arrow_batch_size(spark, configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    docs_df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1000) || id AS text",
        "'en' AS lang",
        "'web' AS source",
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, "")

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    assert docs_df.agg(F.max(batch_bytes("text"))).first()[0] <= REPLAY_BYTES
    assert encoded_df.agg(F.count_if("round_trip")).first()[0] == 3000
