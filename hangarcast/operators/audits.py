"""Source data quality checks: incorrect file names, feed coverage gaps and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, OK
from hangarcast.functions.columns import aircraft_history_window, cumulative_window
from hangarcast.functions.file_names import date_from_file_name
from hangarcast.functions.parsing import is_registration
from hangarcast.operators.flights import compute_flight_means
from hangarcast.sources.lake import Feeds

MIN_SILENT_DAYS = 2


def audit_file_names(flights: DataFrame) -> DataFrame:
    """Return the dates from each file's name and contents, and the first failed check, if any."""
    status = (
        F.when(~is_registration(F.col("aircraftid")), "bad_aircraft")
        .when(F.col("name_day").isNull(), "bad_name_day")
        .when(F.col("flight_day").isNull(), "no_flight_day")
        .when(F.col("name_day") != F.col("flight_day"), "day_mismatch")
        .otherwise(OK)
    )
    file_dates = flights.select(
        "file_name", "aircraftid", date_from_file_name().alias("name_day"), "flight_day"
    )
    return file_dates.withColumn("status", status)


def find_train_score_skew(flights: DataFrame) -> DataFrame:
    """Find the aircraft-days for which training and scoring average different sets of files.

    The sets differ exactly when one of their files is assigned different dates for training and
    scoring, so there is no need to collect or compare the sets themselves.
    """
    stacked_dates = F.stack(
        F.lit(2), F.lit(True), "flight_day", F.lit(False), "name_day"
    )
    unpivoted = (
        flights.filter("flight_mean IS NOT NULL")
        .withColumn("name_day", date_from_file_name())
        .select("*", stacked_dates.alias("for_training", "timeid"))
        .filter("timeid IS NOT NULL")
    )
    is_training = F.col("for_training")
    flight_mean = F.col("flight_mean")
    return (
        unpivoted.groupBy(DAY_KEY)
        .agg(
            F.count_if(is_training).alias("n_train_files"),
            F.count_if(~is_training).alias("n_score_files"),
            F.avg(F.when(is_training, flight_mean)).alias("train_sensoravg"),
            F.avg(F.when(~is_training, flight_mean)).alias("score_sensoravg"),
            F.bool_and(F.col("flight_day").eqNullSafe(F.col("name_day"))).alias(
                "agrees"
            ),
        )
        .filter("NOT agrees")
        .drop("agrees")
    )


def compute_source_coverage(usage_days: DataFrame, sensor_days: DataFrame) -> DataFrame:
    """Count each aircraft's days with both feeds, and days the matrix drops for a missing feed."""
    has_usage = F.col("fh").isNotNull()
    has_sensor = F.col("n_flights").isNotNull()
    return (
        usage_days.join(sensor_days, DAY_KEY, "full")
        .groupBy("aircraftid")
        .agg(
            F.count_if(has_usage & has_sensor).alias("days_both"),
            F.count_if(~has_sensor).alias("days_usage_only"),
            F.count_if(~has_usage).alias("days_sensor_only"),
            F.sum(F.when(has_sensor, 0.0).otherwise(F.col("fh"))).alias("fh_unmatched"),
            F.max(F.when(has_sensor, F.col("timeid"))).alias("last_sensor_day"),
        )
    )


def find_recorder_outages(
    usage_days: DataFrame, sensor_days: DataFrame, min_days: int = MIN_SILENT_DAYS
) -> DataFrame:
    """Find periods in which an aircraft flew on at least ``min_days`` days without sensor data.

    The model produces no warnings on these days. A day counts as flown if it has flight cycles;
    ground days neither count nor end an outage. An outage is ``ongoing`` if no sensor data follows.

    Only the ``cause`` ``silent_recorder`` requires a repair. ``bad_aircraft`` is a mistyped id in
    the usage feed. ``never_heard`` means the aircraft has no sensor data and may have no recorder.
    """
    is_outage_day = F.col("n_flights").isNull() & (F.col("fc") > 0)
    n_sensor_days = F.count("n_flights")
    cause = (
        F.when(~is_registration(F.col("aircraftid")), "bad_aircraft")
        .when(F.col("ongoing") & (F.col("stretch") == 0), "never_heard")
        .otherwise("silent_recorder")
    )
    return (
        usage_days.join(sensor_days, DAY_KEY, "full")
        .withColumn(
            "stretch", n_sensor_days.over(cumulative_window(aircraft_history_window()))
        )
        .withColumn(
            "ongoing",
            F.col("stretch") == n_sensor_days.over(Window.partitionBy("aircraftid")),
        )
        .filter(is_outage_day)
        .groupBy("aircraftid", "stretch")
        .agg(
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("fh").alias("fh_unwatched"),
            F.bool_or("ongoing").alias("ongoing"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("cause", cause)
        .drop("stretch")
    )


def compute_source_lateness(feeds: Feeds) -> DataFrame:
    """Compute each source's distribution of the lag in days between record date and arrival.

    The records counted are usage rows, distinct events of any kind, and flights.
    """
    events = feeds.events.select("maintenanceid", "starttime", "recorded_at").distinct()
    flights = compute_flight_means(
        feeds.readings, F.max("landed_at").alias("landed_at")
    )
    lags = (
        _compute_arrival_lags("usage", feeds.usage, F.col("timeid"), "loaded_at")
        .union(
            _compute_arrival_lags(
                "maintenance", events, F.to_date("starttime"), "recorded_at"
            )
        )
        .union(
            _compute_arrival_lags("sensor", flights, F.col("flight_day"), "landed_at")
        )
    )
    counts = lags.groupBy("source_name", "lag_days").agg(F.count("*").alias("n_items"))
    source_window = Window.partitionBy("source_name")
    total_items = F.sum("n_items")
    running_total = total_items.over(
        cumulative_window(source_window.orderBy("lag_days"))
    )
    return counts.withColumn(
        "cumulative_share", running_total / total_items.over(source_window)
    )


def _compute_arrival_lags(
    source_name: str, df: DataFrame, record_date: Column, arrival_col: str
) -> DataFrame:
    lag_days = F.datediff(F.to_date(arrival_col), record_date)
    valid_df = df.filter(record_date.isNotNull())
    return valid_df.select(
        F.lit(source_name).alias("source_name"), lag_days.alias("lag_days")
    )
