"""Read corpus tables stored in a folder as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
