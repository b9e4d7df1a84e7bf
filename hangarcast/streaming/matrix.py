"""Maintain the labelled matrix from streams of usage, sensor readings and events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.jobs.incremental import IncrementalMatrix
from hangarcast.sources.lake import Feeds
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import (
    multiplex_streams,
    start_foreach_batch,
    demultiplex_stream,
)
from hangarcast.streaming.sensor_days import aggregate_flight_stream


def start_matrix(
    streams: Feeds,
    output: str,
    target: Target = DEFAULT_TARGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``<output>/matrix`` after each batch to reflect all rows received so far.

    A row appears once its day has usage and a flight, and is relabelled when an event arrives. A
    stream-stream join cannot do this: it emits an unmatched row only once, and only after a
    watermark has ruled out late events.
    """
    matrix = IncrementalMatrix(streams.usage.sparkSession, output, target)
    multiplexed_df = multiplex_streams(
        usage=streams.usage,
        flights=aggregate_flight_stream(streams.readings),
        events=streams.events,
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        materialized_df = scratch.keep(batch_df)
        matrix.apply(
            demultiplex_stream(materialized_df, "usage"),
            demultiplex_stream(materialized_df, "flights"),
            demultiplex_stream(materialized_df, "events"),
            batch_id,
        )

    return start_foreach_batch(multiplexed_df, output, process_batch, interval)
