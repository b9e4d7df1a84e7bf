"""Read data lake tables as streams, using their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from hangarcast.sources.lake import Lake
from hangarcast.sources.schemas import LAKE_SCHEMAS
from hangarcast.sources.storage import count_files
from hangarcast.sources.workspace import new_scratch_path

REPLAY_BATCHES = 3

# Use several files per batch so that tasks can read it in parallel.
_FILES_PER_SPLIT_BATCH = 3
# By default Spark skips files over a week older than the newest, and moved files keep their mtime.
_MAX_FILE_AGE = "36500d"


def read_table_stream(lake: Lake, name: str, files_per_batch: int) -> DataFrame:
    """Stream a table as new Parquet files are added to its folder."""
    return _read_parquet_stream(lake.spark, name, lake.path(name), files_per_batch)


def replay_table(lake: Lake, name: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table in several micro-batches, to bootstrap or test a stream.

    A table with enough files is streamed in place. One with fewer files than batches is first
    rewritten into smaller files, since a file cannot be split across batches.
    """
    df, folder = lake.table(name), lake.path(name)
    if count_files(df) < n_batches:
        folder = new_scratch_path(lake.spark, f"replay-{name}")
        rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_SPLIT_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = lake.spark.read.schema(df.schema).parquet(folder)
    return _read_parquet_stream(
        lake.spark, name, folder, math.ceil(count_files(df) / n_batches)
    )


def _read_parquet_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(LAKE_SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)
