"""Incrementally ingest new and corrected sensor files into the flights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.jobs.sensor_files import quarantine_table
from hangarcast.operators.deliveries import (
    DELIVERY_KEY,
    NO_LINES_STATUSES,
    delivery_summaries,
    get_latest_deliveries,
    select_deliveries_by_key,
)
from hangarcast.sources.layouts import layout_by_file_name_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.sensor_folder import read_sensor_folder
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import start_foreach_batch

_FLIGHTS_SCHEMA = (
    "file_name string, landed_at timestamp_ntz, aircraftid string, flight_day date, "
    "n_values bigint, flight_mean double"
)


def get_flights_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the flights table, with one row for the latest delivery of each file name."""
    return KeyedTable(
        spark, f"{output}/flights", _FLIGHTS_SCHEMA, **layout_by_file_name_day()
    )


def start_file_ingest(
    deliveries: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``<output>/flights`` by file name, keeping the latest delivery even if it is invalid.

    Deliveries without data lines are also written to ``<output>/quarantine``. The table itself
    tracks the current version, so the query is stateless.
    """

    def process_batch(batch_df: DataFrame, _: int, scratch: Scratch) -> None:
        _ingest_batch(batch_df, output, scratch)

    get_flights_table(deliveries.sparkSession, output).recover()
    return start_foreach_batch(deliveries, output, process_batch, interval)


def start_folder_ingest(
    spark: SparkSession, folder: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Like ``start_file_ingest``, but poll a folder of CSV files.

    Spark's file source reads each path only once and skips empty files. Instead, each trigger
    compares the folder listing with the table and opens only new or updated files. This also
    detects files that were corrected in place or that arrive with an old modification time.
    """
    flights = get_flights_table(spark, output)

    def process_batch(_tick: DataFrame, _: int, scratch: Scratch) -> None:
        files_df = read_sensor_folder(spark, folder, scratch.keep)
        ingested_df = flights.read().select(
            "file_name", F.col("landed_at").alias("known_at")
        )
        listing_df = (
            files_df.select(DELIVERY_KEY)
            .distinct()
            .join(ingested_df, "file_name", "left")
        )
        new_keys_df = scratch.keep(
            listing_df.filter("known_at IS NULL OR landed_at > known_at").drop(
                "known_at"
            )
        )
        if not new_keys_df.isEmpty():
            _ingest_batch(
                select_deliveries_by_key(files_df, new_keys_df), output, scratch
            )

    flights.recover()
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch(ticks, output, process_batch, interval)


def _ingest_batch(deliveries: DataFrame, output: str, scratch: Scratch) -> None:
    summaries_df = scratch.keep(delivery_summaries(deliveries))
    spark = summaries_df.sparkSession
    invalid_df = summaries_df.filter(F.col("status").isin(*NO_LINES_STATUSES)).select(
        *DELIVERY_KEY, "status"
    )
    quarantine_df = (
        select_deliveries_by_key(deliveries, invalid_df)
        .drop("n_bytes")
        .dropDuplicates(DELIVERY_KEY)
    )
    quarantine_table(spark, output).merge(
        quarantine_df, DELIVERY_KEY, outdated=invalid_df
    )

    flights = get_flights_table(spark, output)
    months = flights.partitions_of(summaries_df)
    existing_df = flights.read(months).join(summaries_df, "file_name", "left_semi")
    latest_df = get_latest_deliveries(
        existing_df.union(summaries_df.select(existing_df.columns))
    )
    flights.merge(latest_df, ["file_name"], outdated=summaries_df, partitions=months)
