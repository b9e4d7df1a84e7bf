"""Aggregate sensor lines into flights, and flights into a daily sensor value per aircraft.

Each file is one flight. Its lines are reduced with fixed-width aggregates, so each task can
hash-aggregate its partition to one row per file before the shuffle, regardless of file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY
from hangarcast.functions.columns import with_pushdown_barrier
from hangarcast.functions.file_names import aircraft_from_file_name, date_from_file_name
from hangarcast.functions.parsing import readable_day, readable_number


def parse_day_and_reading(lines: DataFrame) -> DataFrame:
    """Add each line's ``reading_day`` and ``reading``, null where the text cannot be parsed."""
    return lines.withColumns(
        {
            "reading_day": readable_day(F.col("date_text")),
            "reading": readable_number(F.col("value_text")),
        }
    )


def first_readable_day() -> Column:
    """Aggregate to the day of the first line with a valid time, not necessarily the earliest day."""
    return F.min_by("reading_day", _dated_line_no())


def day_span_aggregates() -> list[Column]:
    """Return aggregates for the ``earliest_day`` and ``latest_day`` across a flight's lines."""
    return [
        F.min("reading_day").alias("earliest_day"),
        F.max("reading_day").alias("latest_day"),
    ]


def compute_flight_means(readings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each file's aircraft, day, counts and mean reading, plus any ``extra_aggregates``."""
    flights = (
        parse_day_and_reading(readings)
        .groupBy("file_name")
        .agg(
            first_readable_day().alias("flight_day"),
            F.count("*").alias("n_lines"),
            F.count("reading").alias("n_values"),
            F.avg("reading").alias("flight_mean"),
            *extra_aggregates,
        )
    )
    return flights.select(
        "file_name", aircraft_from_file_name().alias("aircraftid"), *flights.columns[1:]
    )


def flight_parts(readings: DataFrame, *group_columns: Column) -> DataFrame:
    """Compute partial flight aggregates for jobs that process a file's lines incrementally."""
    return (
        parse_day_and_reading(readings)
        .groupBy("file_name", *group_columns)
        .agg(
            first_readable_day().alias("flight_day"),
            F.min(_dated_line_no()).alias("first_line"),
            F.count("reading").alias("n_values"),
            F.sum("reading").alias("value_sum"),
            *day_span_aggregates(),
        )
    )


def merge_flight_parts(partial_aggregates: DataFrame) -> DataFrame:
    """Merge ``flight_parts`` output into each file's aircraft, day, mean and date range."""
    return (
        partial_aggregates.groupBy("file_name")
        .agg(
            F.min_by("flight_day", "first_line").alias("flight_day"),
            F.try_divide(F.sum("value_sum"), F.sum("n_values")).alias("flight_mean"),
            F.min("earliest_day").alias("earliest_day"),
            F.max("latest_day").alias("latest_day"),
        )
        .withColumn("aircraftid", aircraft_from_file_name())
    )


def aggregate_sensor_daily(flights: DataFrame) -> DataFrame:
    """Compute the daily sensor value for training, taking the date from the file contents."""
    return _average_flight_means(flights.withColumnRenamed("flight_day", "timeid"))


def aggregate_sensor_daily_by_name(flights: DataFrame) -> DataFrame:
    """Compute the daily sensor value for requests, taking the date from the file name only."""
    return _average_flight_means(
        flights.select("*", with_pushdown_barrier(timeid=date_from_file_name()))
    )


def _average_flight_means(flights: DataFrame) -> DataFrame:
    """Average flight means per aircraft-day, unweighted by length: [1, 3] and [10] give 6."""
    return (
        flights.dropna(subset=["timeid", "flight_mean"])
        .groupBy(DAY_KEY)
        .agg(F.count("*").alias("n_flights"), F.avg("flight_mean").alias("sensoravg"))
    )


def _dated_line_no() -> Column:
    return F.when(F.col("reading_day").isNotNull(), F.col("line_no"))
