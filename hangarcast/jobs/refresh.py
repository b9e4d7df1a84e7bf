"""Incrementally refresh a stored matrix with the rows that arrived since the last run.

Each run's new rows form a numbered delivery. Its watermarks are recorded in ``<output>/planned``
before any table changes, and committed to ``<output>/merged`` afterwards. An interrupted run is
therefore replayed with the same rows, and a run with no new data is a no-op.

If a load was only partially visible during a run, more rows can later appear with a timestamp equal
to that run's watermark. ``<output>/at_bounds`` records the row count seen at each watermark. If a
count has grown, the delivery is merged again, replacing its previous version.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_TARGET, Target
from hangarcast.functions.columns import timestamp_ntz_literal
from hangarcast.jobs.incremental import IncrementalMatrix
from hangarcast.jobs.result import JobResult, finish_job
from hangarcast.operators.flights import flight_parts, merge_flight_parts
from hangarcast.sources.lake import ARRIVAL_COLUMNS, Feeds
from hangarcast.sources.layouts import layout_by_file_name_day
from hangarcast.sources.partitioned import BatchLog
from hangarcast.sources.storage import list_names, read_json, write_json
from hangarcast.sources.workspace import Scratch

# Latest arrival timestamp in a delivery, keyed by arrival column. Empty feeds have no entry.
Watermarks = dict[str, str]

_FLIGHT_PARTIALS_SCHEMA = (
    "file_name string, flight_day date, first_line bigint, n_values bigint, value_sum double, "
    "earliest_day date, latest_day date"
)


def refresh_matrix(
    feeds: Feeds,
    output: str,
    until: datetime | None = None,
    target: Target = DEFAULT_TARGET,
) -> JobResult:
    """Merge the rows that arrived since the last run into ``<output>/matrix``.

    The first run builds the table. ``until`` is an optional exclusive cutoff on arrival time.
    Late data of any age is accepted, but each feed's arrival timestamps must be non-decreasing.
    """
    spark = feeds.usage.sparkSession
    delivery_id = len(list_names(spark, f"{output}/merged"))
    first_delivery_id = delivery_id
    if _read_planned_watermarks(spark, output, delivery_id):
        _merge_delivery(feeds, output, delivery_id, target)
        delivery_id += 1

    watermarks = _read_planned_watermarks(spark, output, delivery_id - 1)
    arrival_stats = _collect_arrival_stats(
        feeds.arrived_before(until) if until else feeds, watermarks
    )
    watermark_counts = (
        read_json(spark, f"{output}/at_bounds/{delivery_id - 1}.json") or {}
    )
    if any(
        stats.n_at_bound > watermark_counts.get(stats.column, 0)
        for stats in arrival_stats
    ):
        _merge_delivery(feeds, output, delivery_id - 1, target)
        watermark_counts |= {stats.column: stats.n_at_bound for stats in arrival_stats}
        write_json(
            spark, f"{output}/at_bounds/{delivery_id - 1}.json", watermark_counts
        )
        first_delivery_id = min(first_delivery_id, delivery_id - 1)

    new_arrival_stats = [
        stats for stats in arrival_stats if stats.newest != watermarks.get(stats.column)
    ]
    if new_arrival_stats:
        watermarks |= {stats.column: stats.newest for stats in new_arrival_stats}
        watermark_counts |= {
            stats.column: stats.n_at_newest for stats in new_arrival_stats
        }
        write_json(spark, f"{output}/at_bounds/{delivery_id}.json", watermark_counts)
        write_json(spark, f"{output}/planned/{delivery_id}.json", watermarks)
        _merge_delivery(feeds, output, delivery_id, target)
        delivery_id += 1
    matrix = IncrementalMatrix(spark, output).table.read()
    return finish_job(
        matrix,
        output,
        deliveries_merged=delivery_id - first_delivery_id,
        merged_through=watermarks,
    )


def with_previous_labels(matrix: DataFrame, previous_matrix: DataFrame) -> DataFrame:
    """Add ``previous_label`` from an earlier snapshot of the matrix, or null for new rows."""
    return matrix.join(
        previous_matrix.selectExpr(*DAY_KEY, "label AS previous_label"), DAY_KEY, "left"
    )


def _merge_delivery(
    feeds: Feeds, output: str, delivery_id: int, target: Target
) -> None:
    spark = feeds.usage.sparkSession
    watermarks = _read_planned_watermarks(spark, output, delivery_id)
    usage, readings, events = _filter_up_to_watermarks(
        _filter_after_watermarks(
            feeds, _read_planned_watermarks(spark, output, delivery_id - 1)
        ),
        watermarks,
    )
    with Scratch(spark) as scratch:
        flights = scratch.keep(_accumulate_flights(readings, output, delivery_id))
        IncrementalMatrix(spark, output, target).apply(
            usage, flights, events, delivery_id
        )
    write_json(spark, f"{output}/merged/{delivery_id}.json", watermarks)


def _accumulate_flights(
    new_readings: DataFrame, output: str, delivery_id: int
) -> DataFrame:
    """Append new partial flight aggregates and merge them with earlier ones for the same files."""
    spark = new_readings.sparkSession
    partials_log = BatchLog(
        spark,
        f"{output}/flight_parts",
        _FLIGHT_PARTIALS_SCHEMA,
        **layout_by_file_name_day(),
    )
    batch = partials_log.append(flight_parts(new_readings), delivery_id)
    return merge_flight_parts(
        partials_log.read(batch.partitions).join(batch.rows, "file_name", "left_semi")
    )


def _read_planned_watermarks(
    spark: SparkSession, output: str, delivery_id: int
) -> Watermarks:
    return read_json(spark, f"{output}/planned/{delivery_id}.json") or {}


def _collect_arrival_stats(feeds: Feeds, watermarks: Watermarks) -> list[Row]:
    """Collect each feed's latest arrival time and its row counts at that time and the watermark.

    Feeds with no rows at or after their watermark are omitted.
    """

    def summarise_feed(feed: DataFrame, arrival_col: str) -> DataFrame:
        watermark = timestamp_ntz_literal(watermarks.get(arrival_col))
        latest = F.max(F.struct(arrival_col, "count"))
        recent_df = (
            feed.filter(F.col(arrival_col) >= watermark)
            if arrival_col in watermarks
            else feed
        )
        return (
            recent_df.groupBy(arrival_col)
            .count()
            .agg(
                F.lit(arrival_col).alias("column"),
                F.sum(
                    F.when(F.col(arrival_col) == watermark, F.col("count")).otherwise(0)
                ).alias("n_at_bound"),
                latest[arrival_col].cast("string").alias("newest"),
                latest["count"].alias("n_at_newest"),
            )
        )

    stats_df = reduce(DataFrame.union, map(summarise_feed, feeds, ARRIVAL_COLUMNS))
    return [stats for stats in stats_df.collect() if stats.newest]


def _filter_after_watermarks(feeds: Feeds, watermarks: Watermarks) -> Feeds:
    return feeds.where_arrival(
        lambda arrival_col: (
            F.col(arrival_col) > timestamp_ntz_literal(watermarks[arrival_col])
            if arrival_col in watermarks
            else F.lit(True)
        )
    )


def _filter_up_to_watermarks(feeds: Feeds, watermarks: Watermarks) -> Feeds:
    return feeds.where_arrival(
        lambda arrival_col: F.col(arrival_col)
        <= timestamp_ntz_literal(watermarks.get(arrival_col))
    )
