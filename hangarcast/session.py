"""Spark configuration helpers and a local session factory. On a cluster, use your own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Reduce Spark's fixed overhead, which dominates on small inputs. Results are unaffected.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and reuse it across all jobs and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow files of a few megabytes to be split and read in parallel.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    # On a local disk the default manager spawns several shell commands for each file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session tuned for small inputs; ``settings`` override its defaults."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hangarcast")
        .config("spark.sql.shuffle.partitions", cores)
        .config(map={**_LOCAL_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark setting within the block and restore the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
