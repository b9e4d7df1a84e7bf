"""Shared streaming helpers for starting a query and multiplexing its inputs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.sources.workspace import Scratch

# State has one entry per flight and never expires, so store it in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int, Scratch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch, its batch ID and a scratch folder.

    After a restart the last batch may be replayed with the same ID, so ``process_batch`` must be
    idempotent. With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one
    it processes all available data and stops.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _apply_default_settings(spark, _STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=f"{output}/checkpoint")


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they share one checkpoint, wrapping each in a struct named after it."""
    wrapped = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
    )


def demultiplex_stream(multiplexed_df: DataFrame, name: str) -> DataFrame:
    """Extract the rows of the named stream from a multiplexed DataFrame."""
    return multiplexed_df.filter(F.col(name).isNotNull()).select(f"{name}.*")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings, so that a query copies them at startup."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
