"""Replay requests against the data that was available at request time.

Data arrivals and requests are unioned into one timeline per aircraft-day, and point-in-time
features are computed as running sums. This avoids joining requests to raw rows. To mitigate skew on
frequently requested days, requests are salted and arrivals are replicated for each salt.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, FEATURES, OK
from hangarcast.functions.file_names import aircraft_from_file_name, date_from_file_name
from hangarcast.models.saved import SavedModels
from hangarcast.operators.flights import flight_parts
from hangarcast.operators.requests import (
    RequestScope,
    get_requested_days,
    questions,
    compute_verdicts,
)
from hangarcast.operators.usage import MEASURES, aggregate_usage_daily
from hangarcast.sources.workspace import pinned


def compute_answer_changes(
    requests: DataFrame, usage: DataFrame, readings: DataFrame, models: SavedModels
) -> DataFrame:
    """Compare each request's point-in-time prediction with its prediction from all data.

    The returned features are point-in-time: they use only rows that arrived strictly before the
    request, which may include partial files. ``outcome`` is ``rejected`` if the request still
    cannot be scored, ``newly_answerable`` if it could not be scored at request time, ``overturned``
    if the prediction changed, and otherwise ``upheld``.
    """
    parsed_requests = models.mark_saved(pinned(questions(requests)))
    scope = RequestScope(get_requested_days(parsed_requests.filter("is_saved")))
    usage_deltas = aggregate_usage_daily(
        scope.usage(usage), F.col("loaded_at").alias("at")
    ).drop("n_rows")
    arrivals = usage_deltas.unionByName(
        _compute_sensor_deltas(scope.files(readings)), allowMissingColumns=True
    )

    enriched = _add_as_of_and_current_features(parsed_requests, arrivals)
    current_scores = compute_verdicts(
        enriched.select("*", "now.*"), models, [*parsed_requests.columns, "then"]
    ).select(
        *parsed_requests.columns,
        "then.*",
        F.col("status").alias("status_now"),
        F.col("prediction").alias("prediction_now"),
    )
    outcome = (
        F.when(F.col("status_now") != OK, "rejected")
        .when(F.col("status") != OK, "newly_answerable")
        .when(F.col("prediction") != F.col("prediction_now"), "overturned")
        .otherwise("upheld")
    )
    return compute_verdicts(
        current_scores, models, ["request_id", "status_now", "prediction_now"]
    ).select(
        "request_id",
        F.col("status").alias("status_then"),
        *FEATURES,
        F.col("prediction").alias("prediction_then"),
        "status_now",
        "prediction_now",
        outcome.alias("outcome"),
    )


def _compute_sensor_deltas(readings: DataFrame) -> DataFrame:
    """Compute the change in daily flight count and sum of flight means per file and arrival."""
    partial_aggs = flight_parts(readings, F.col("landed_at").alias("at")).filter(
        "n_values > 0"
    )
    file_window = Window.partitionBy("file_name").orderBy("at")
    running_mean = F.sum("value_sum").over(file_window) / F.sum("n_values").over(
        file_window
    )
    previous_mean = F.lag("mean").over(file_window)
    return partial_aggs.withColumn("mean", running_mean).select(
        aircraft_from_file_name().alias("aircraftid"),
        date_from_file_name().alias("timeid"),
        "at",
        previous_mean.isNull().cast("int").alias("new_flights"),
        (F.col("mean") - F.zeroifnull(previous_mean)).alias("mean_step"),
    )


def _add_as_of_and_current_features(
    parsed_requests: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Add point-in-time (``then``) and current (``now``) structs; missing features are null."""
    n_salts = int(parsed_requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("request_id"), F.lit(n_salts))
    salted_requests = parsed_requests.withColumns(
        {"_salt": salt, "at": F.col("requested_at")}
    )
    replicated_arrivals = (
        salted_requests.select(*DAY_KEY, "_salt").distinct().join(arrivals, DAY_KEY)
    )
    is_arrival = F.col("request_id").isNull()
    timeline_window = Window.partitionBy(*DAY_KEY, "_salt").orderBy("at", is_arrival)
    as_of_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        salted_requests.unionByName(replicated_arrivals, allowMissingColumns=True)
        .select(
            *parsed_requests.columns,
            _feature_struct(as_of_window).alias("then"),
            _feature_struct(full_window).alias("now"),
        )
        .filter(~is_arrival)
    )


def _feature_struct(window: WindowSpec) -> Column:
    sums = (F.sum(measure).over(window).alias(measure) for measure in MEASURES)
    sensor_mean = F.try_divide(
        F.sum("mean_step").over(window), F.sum("new_flights").over(window)
    )
    return F.struct(*sums, sensor_mean.alias("sensoravg"))
