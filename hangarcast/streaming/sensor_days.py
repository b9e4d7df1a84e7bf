"""Maintain each aircraft's daily sensor average from a stream of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DAY_KEY
from hangarcast.jobs.incremental import FlightLog, collect_distinct_days
from hangarcast.operators.flights import day_span_aggregates, compute_flight_means
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import SENSOR_DAYS_SCHEMA
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import start_foreach_batch


def aggregate_flight_stream(readings: DataFrame) -> DataFrame:
    """Return a stream of running aggregates for the flights that receive new readings.

    State holds a few numbers per file, so a file's readings may arrive in any batch and any order.
    """
    return compute_flight_means(readings, *day_span_aggregates()).drop(
        "n_lines", "n_values"
    )


def get_sensor_days_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of daily sensor averages maintained by the stream."""
    return KeyedTable(
        spark, f"{output}/sensor_days", SENSOR_DAYS_SCHEMA, **layout_by_day()
    )


def start_sensor_days(
    readings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Recompute the aircraft-days in ``<output>/sensor_days`` affected by each batch."""
    log = FlightLog(readings.sparkSession, output)
    table = get_sensor_days_table(readings.sparkSession, output)

    def process_batch(flights: DataFrame, batch_id: int, scratch: Scratch) -> None:
        changes, months = log.record(scratch.keep(flights), batch_id)
        affected_df = changes.select(DAY_KEY).distinct()
        updates_df = log.sensor_days(collect_distinct_days(changes)).join(
            affected_df, DAY_KEY, "left_semi"
        )
        table.merge(updates_df, DAY_KEY, outdated=affected_df, partitions=months)

    return start_foreach_batch(
        aggregate_flight_stream(readings), output, process_batch, interval
    )
