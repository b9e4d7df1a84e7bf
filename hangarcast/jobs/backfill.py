"""Resumable month-by-month backfill of the feature matrix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_TARGET, MAINTENANCE, Target
from hangarcast.jobs.result import JobResult, finish_job
from hangarcast.operators.flights import compute_flight_means, aggregate_sensor_daily
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import join_daily_features
from hangarcast.operators.usage import measure_sums, aggregate_usage_daily
from hangarcast.sources.lake import Feeds
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import MATRIX_SCHEMA, SENSOR_DAYS_SCHEMA
from hangarcast.sources.storage import (
    list_names,
    read_json,
    create_small_dataframe,
    write_json,
)


def backfill_matrix(
    feeds: Feeds,
    output: str,
    target: Target = DEFAULT_TARGET,
    max_months: int | None = None,
) -> JobResult:
    """Write up to ``max_months`` pending monthly partitions of ``<output>/matrix``, oldest first.

    A completion marker is added to ``<output>/finished`` only after the month is written. Later
    runs skip completed months and overwrite any existing data for the others, using the current
    feeds.
    """
    spark = feeds.usage.sparkSession
    matrix = KeyedTable(spark, f"{output}/matrix", MATRIX_SCHEMA, **layout_by_day())
    completed_months = {
        name.removesuffix(".json") for name in list_names(spark, f"{output}/finished")
    }
    sensor_days = _sensor_days_by_month(spark, feeds, output, completed_months)
    pending = [
        month for month in sensor_days.partitions() if month not in completed_months
    ]
    months_to_write = pending[:max_months]
    for month in months_to_write:
        matrix.write_partition(
            month, _build_month_matrix(feeds, sensor_days.read([month]), month, target)
        )
        write_json(spark, f"{output}/finished/{month}.json", {"month": month})
    return finish_job(
        matrix.read(),
        output,
        written_months=months_to_write,
        pending_months=pending[len(months_to_write) :],
    )


def monthly_totals(matrix: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a backfilled table."""
    return matrix.groupBy(F.trunc("timeid", "month").alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == MAINTENANCE).alias("n_maintenance"),
        *measure_sums(),
        F.avg("sensoravg").alias("mean_sensoravg"),
    )


def _sensor_days_by_month(
    spark: SparkSession, feeds: Feeds, output: str, completed_months: set[str]
) -> KeyedTable:
    """Materialize daily sensor averages for pending months that have usage data.

    A flight's month is known only after its lines are read, so readings cannot be pre-filtered by
    month. Without this staging table, every month would need a full scan. It is recomputed only
    if new readings or months have arrived since it was last written.
    """
    table = KeyedTable(
        spark, f"{output}/sensor_days", SENSOR_DAYS_SCHEMA, **layout_by_day()
    )
    n_lines, max_landed_at = feeds.readings.agg(
        F.count("*"), F.max("landed_at").cast("string")
    ).first()
    fingerprint = {
        "lines": n_lines,
        "newest": max_landed_at,
        "months": table.partitions_of(feeds.usage),
    }
    if fingerprint != read_json(spark, f"{output}/sensor_days_source.json"):
        for month in set(table.partitions()) - completed_months:
            table.write_partition(
                month, create_small_dataframe(spark, [], SENSOR_DAYS_SCHEMA)
            )
        is_pending = table.partition.isin(
            sorted(set(fingerprint["months"]) - completed_months)
        )
        table.write(
            aggregate_sensor_daily(compute_flight_means(feeds.readings)).filter(
                is_pending
            )
        )
        write_json(spark, f"{output}/sensor_days_source.json", fingerprint)
    return table


def _build_month_matrix(
    feeds: Feeds, sensor_days: DataFrame, month: str, target: Target
) -> DataFrame:
    """Build one month of the matrix. Month-end labels look ahead to the next month's events."""
    first_day = F.lit(date.fromisoformat(f"{month}-01"))
    last_day = F.last_day(first_day)
    event_cutoff = F.date_add(last_day, target.horizon_days + 1)
    start = F.col("starttime")
    usage = feeds.usage.filter(F.col("timeid").between(first_day, last_day))
    events = feeds.events.filter(
        (start >= first_day.cast("timestamp_ntz"))
        & (start < event_cutoff.cast("timestamp_ntz"))
    )
    return with_label(
        join_daily_features(aggregate_usage_daily(usage), sensor_days), events, target
    )
