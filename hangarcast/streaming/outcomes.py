"""Label served requests with ground truth: whether an unscheduled event followed the target day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DAY_KEY, DEFAULT_TARGET, Target
from hangarcast.functions.classes import class_name
from hangarcast.operators.joins import salted_left_join
from hangarcast.operators.labels import get_days_before_events
from hangarcast.operators.requests import questions
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import BatchLog, KeyedTable
from hangarcast.sources.schemas import AIRCRAFT_DAY_SCHEMA
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import (
    multiplex_streams,
    start_foreach_batch,
    demultiplex_stream,
)

_DAY_OUTCOME_SCHEMA = f"{AIRCRAFT_DAY_SCHEMA}, first_event_day date"
_REQUEST_COLUMNS = ["request_id", *DAY_KEY]


def get_outcomes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return a table of one outcome per request with a valid date, partitioned by its month."""
    schema = f"request_id bigint, {_DAY_OUTCOME_SCHEMA}, label string"
    return KeyedTable(spark, f"{output}/outcomes", schema, **layout_by_day())


def start_outcomes(
    requests: DataFrame,
    events: DataFrame,
    output: str,
    target: Target = DEFAULT_TARGET,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert ``<output>/outcomes`` by request ID. Requests and events may arrive in any order.

    Each batch labels its own requests and relabels stored ones whose target day precedes one of
    its events.
    """
    spark = requests.sparkSession
    outcomes = get_outcomes_table(spark, output)
    event_log = BatchLog(
        spark, f"{output}/days_before_events", _DAY_OUTCOME_SCHEMA, **layout_by_day()
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        materialized_df = scratch.keep(batch_df)
        new_requests_df = (
            questions(demultiplex_stream(materialized_df, "requests"))
            .filter("timeid IS NOT NULL")
            .select(_REQUEST_COLUMNS)
        )
        new_days = event_log.append(
            get_days_before_events(
                demultiplex_stream(materialized_df, "events"), target
            ),
            batch_id,
        )
        months = {*outcomes.partitions_of(new_requests_df), *new_days.partitions}

        existing_df = outcomes.read(new_days.partitions).select(_REQUEST_COLUMNS)
        with_new_events_df = salted_left_join(
            existing_df, new_days.rows, DAY_KEY, "request_id"
        )
        stale_df = with_new_events_df.filter("first_event_day IS NOT NULL").select(
            _REQUEST_COLUMNS
        )
        pending_df = scratch.keep(new_requests_df.union(stale_df).distinct())

        first_event = F.min("first_event_day").alias("first_event_day")
        ground_truth_df = event_log.read(months).groupBy(DAY_KEY).agg(first_event)
        labelled_df = salted_left_join(
            pending_df, ground_truth_df, DAY_KEY, "request_id"
        ).withColumn("label", class_name(F.col("first_event_day").isNotNull()))
        outcomes.merge(
            labelled_df, ["request_id"], outdated=pending_df, partitions=months
        )

    outcomes.recover()
    return start_foreach_batch(
        multiplex_streams(requests=requests, events=events),
        output,
        process_batch,
        interval,
    )
