"""Incrementally update daily results without rescanning historical raw data.

Shared by the scheduled refresh and the streaming jobs. Each batch's changes are appended, with
its batch ID, to small logs partitioned by month. The affected aircraft-days are then recomputed
from the log entries for those days. Replaying the last batch therefore overwrites it, and data may
arrive arbitrarily late.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_TARGET, FEATURES, Target
from hangarcast.functions.classes import class_name
from hangarcast.operators.flights import aggregate_sensor_daily
from hangarcast.operators.labels import get_days_before_events
from hangarcast.operators.usage import measure_sums, aggregate_usage_daily
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import AppendResult, BatchLog, KeyedTable
from hangarcast.sources.schemas import (
    AIRCRAFT_DAY_SCHEMA,
    MATRIX_SCHEMA,
    USAGE_SUMS_SCHEMA,
)


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct ``timeid`` values. The result size is bounded by the date range."""
    return df.agg(F.collect_set("timeid")).first()[0]


def read_days(table: BatchLog | KeyedTable, days: Collection[date]) -> DataFrame:
    """Read rows for the given days, using partition pruning by month and data skipping by day."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
    months = {day.isoformat()[: len("yyyy-MM")] for day in days}
    return table.read(months).filter(f"timeid IN ({date_literals})")


class FlightLog:
    """Changelog of all flight versions, organized by flight date.

    A flight's date can change when an earlier line of its file arrives late. A tombstone (a
    version with a null mean) then removes it from the previous date.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{AIRCRAFT_DAY_SCHEMA}, file_name string, flight_mean double"
        self._log = BatchLog(
            spark,
            f"{output}/flight_log",
            schema,
            **layout_by_day(),
            condense=_get_latest_versions,
        )

    def months(self) -> list[str]:
        """List the log's monthly partitions."""
        return self._log.partitions()

    def record(self, flights: DataFrame, batch_id: int) -> AppendResult:
        """Append changed flights to the log.

        Each flight must cover all its lines so far and include the ``day_span_aggregates`` columns.
        """
        valid_flights = flights.dropna(subset=["flight_day", "flight_mean"])
        keyed_flights = valid_flights.withColumnRenamed("flight_day", "timeid")
        versions = keyed_flights.select(*DAY_KEY, "file_name", "flight_mean")
        if self.months():
            tombstones = self._withdrawals(valid_flights, batch_id)
            versions = versions.unionByName(tombstones, allowMissingColumns=True)
        return self._log.append(versions, batch_id)

    def sensor_days(self, days: Collection[date]) -> DataFrame:
        """Return the current daily sensor averages for the given days.

        Filter the result with a semi join. Spark pushes it below the aggregation if it can be
        broadcast, and otherwise aggregates first, which is safe for skewed days with many flights.
        """
        latest_versions = _get_latest_versions(read_days(self._log, days))
        return aggregate_sensor_daily(
            latest_versions.withColumnRenamed("timeid", "flight_day")
        )

    def _withdrawals(self, flights: DataFrame, batch_id: int) -> DataFrame:
        """Return tombstone keys for flights whose date has changed.

        Only a flight with lines on multiple days can change date, and only within that range.
        """
        multi_day_flights = flights.filter("earliest_day < latest_day")
        month_range = F.expr(
            "sequence(trunc(earliest_day, 'month'), latest_day, INTERVAL 1 MONTH)"
        )
        months = self._log.partitions_of(
            multi_day_flights.select(F.explode(month_range).alias("timeid"))
        )
        # Include any previous attempt of this batch, which may have seen fewer lines.
        return (
            self._log.earlier(batch_id + 1, months)
            .join(multi_day_flights.select("file_name", "flight_day"), "file_name")
            .filter("timeid != flight_day")
            .select(*DAY_KEY, "file_name")
            .distinct()
        )


def _get_latest_versions(log_df: DataFrame) -> DataFrame:
    latest_mean = F.max_by("flight_mean", "batch").alias("flight_mean")
    return log_df.groupBy(*DAY_KEY, "file_name").agg(latest_mean)


class IncrementalMatrix:
    """Incrementally maintains the labelled matrix in ``<output>/matrix`` from changelogs."""

    def __init__(
        self, spark: SparkSession, output: str, target: Target = DEFAULT_TARGET
    ):
        day_log_schema = (
            f"{AIRCRAFT_DAY_SCHEMA}, {USAGE_SUMS_SCHEMA}, first_event_day date"
        )
        self.table = KeyedTable(
            spark, f"{output}/matrix", MATRIX_SCHEMA, **layout_by_day()
        )
        self._days = BatchLog(
            spark, f"{output}/day_log", day_log_schema, **layout_by_day()
        )
        self._flights = FlightLog(spark, output)
        self._target = target

    def apply(
        self, usage: DataFrame, flights: DataFrame, events: DataFrame, batch_id: int
    ) -> None:
        """Upsert or delete the aircraft-days affected by new usage, flights and events."""
        labels = get_days_before_events(events, self._target)
        facts = (
            aggregate_usage_daily(usage)
            .drop("n_rows")
            .unionByName(labels, allowMissingColumns=True)
        )
        new_days = self._days.append(facts, batch_id)
        new_flights = self._flights.record(flights, batch_id)
        months = {*new_days.partitions, *new_flights.partitions}
        affected_keys = (
            new_days.rows.select(DAY_KEY)
            .union(new_flights.rows.select(DAY_KEY))
            .distinct()
        )
        days = collect_distinct_days(affected_keys)

        labelled_usage = (
            read_days(self._days, days)
            .groupBy(DAY_KEY)
            .agg(
                *measure_sums(),
                class_name(F.count("first_event_day") > 0).alias("label"),
            )
            .join(affected_keys, DAY_KEY, "left_semi")
            .filter("fh IS NOT NULL")
        )
        sensor_days = self._flights.sensor_days(days).join(
            affected_keys, DAY_KEY, "left_semi"
        )
        updates = labelled_usage.join(sensor_days, DAY_KEY).select(
            *DAY_KEY, *FEATURES, "label"
        )
        self.table.merge(updates, DAY_KEY, outdated=affected_keys, partitions=months)
