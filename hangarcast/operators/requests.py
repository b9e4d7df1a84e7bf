"""Score requests to predict whether an aircraft needs maintenance within a week of a given day.

A request that cannot be scored never fails a job. Its row is kept, with the reason in ``status``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_MODEL, FEATURES, OK
from hangarcast.functions.classes import class_name
from hangarcast.functions.columns import with_pushdown_barrier
from hangarcast.functions.file_names import aircraft_from_file_name, date_from_file_name
from hangarcast.functions.parsing import is_registration, request_date
from hangarcast.models.saved import SavedModels
from hangarcast.operators.flights import (
    compute_flight_means,
    aggregate_sensor_daily_by_name,
)
from hangarcast.operators.joins import BROADCAST_ROWS, salted_left_join
from hangarcast.operators.usage import MEASURES, aggregate_usage_daily
from hangarcast.sources.workspace import pinned

# Rejection reasons, in the order they are checked.
REJECT_REASONS = {
    "no_model": "no model of that name is saved",
    "bad_date": "the date is not a real date in the form dd-MM-yy",
    "no_usage": "the warehouse has no usage for that aircraft and day",
    "no_sensor": "no sensor file with readable values is named for that aircraft and day",
}

_RESULT_COLUMNS = [*FEATURES, "prediction", "verdict"]
ANSWER_COLUMNS = ["request_id", "model_name", "status", *_RESULT_COLUMNS]

# Maximum number of requested aircraft-days for which scans also get an IN filter on aircraft.
SMALL_REQUEST_LIMIT = 100
# Maximum number of days for which a file name prefix predicate per day is pushed down to Parquet.
# Too many predicates would make the scan's generated code too large for the JVM to compile.
SMALL_DAY_LIMIT = 10


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's delivery count, parsed date and field validation results."""
    is_valid_aircraft = F.coalesce(is_registration(F.col("aircraft")), F.lit(False))
    return (
        requests.groupBy("request_id", "aircraft", "date_text")
        .agg(F.count("*").alias("n_deliveries"))
        .withColumn("timeid", request_date(F.col("date_text")))
        .select(
            "request_id",
            "n_deliveries",
            "timeid",
            F.when(F.col("timeid").isNull(), "bad_date").otherwise(OK).alias("status"),
            is_valid_aircraft.alias("aircraft_well_formed"),
        )
    )


def questions(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, default the model name and parse ``timeid`` (null if invalid)."""
    request_fields = requests.select(
        "request_id", "model_name", "aircraft", "date_text", "requested_at"
    )
    return request_fields.distinct().select(
        "request_id",
        F.coalesce("model_name", F.lit(DEFAULT_MODEL)).alias("model_name"),
        F.col("aircraft").alias("aircraftid"),
        with_pushdown_barrier(timeid=request_date(F.col("date_text"))),
        "requested_at",
    )


def get_requested_days(parsed_requests: DataFrame) -> DataFrame:
    """Count parsed requests per aircraft-day, skipping null keys."""
    return (
        parsed_requests.dropna(subset=DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(F.count("*").alias("n_requests"))
    )


class RequestScope:
    """Filters usage and sensor readings to the requested aircraft-days before parsing.

    Scans are filtered by a list of dates, which is bounded because ``dd-MM-yy`` covers only one
    century. A broadcast semi join then keeps exactly the requested keys. The join is skipped if
    there are too many keys to broadcast, since raw rows cost more to shuffle than to parse.
    """

    def __init__(self, days: DataFrame):
        self._keys = days.select(DAY_KEY).toDF("_aircraft", "_day")
        n_keys, distinct_days = self._keys.agg(
            F.count("*"), F.collect_set("_day")
        ).first()
        self._days = sorted(distinct_days)
        self.is_exact = n_keys <= BROADCAST_ROWS
        self._aircraft = None
        if n_keys <= SMALL_REQUEST_LIMIT:
            self._aircraft = sorted({aircraft for aircraft, _ in self._keys.collect()})

    def usage(self, usage: DataFrame) -> DataFrame:
        """Filter raw usage rows to this scope."""
        filtered_usage = usage.filter(F.col("timeid").isin(self._days))
        return self._narrowed(
            filtered_usage, F.col("aircraftid"), F.col("timeid") == F.col("_day")
        )

    def files(self, df: DataFrame) -> DataFrame:
        """Filter rows by ``file_name``. With few days, predicate pushdown skips row groups."""
        date_prefixes = [f"{day:%d%m%y}" for day in self._days]
        file_prefix = F.substring("file_name", 1, len("ddMMyy"))
        if len(date_prefixes) <= SMALL_DAY_LIMIT:
            predicates = (
                F.col("file_name").startswith(prefix) for prefix in date_prefixes
            )
            is_requested_day = reduce(or_, predicates, F.lit(False))
        else:
            is_requested_day = file_prefix.isin(date_prefixes)
        day_matches = file_prefix == F.date_format("_day", "ddMMyy")
        return self._narrowed(
            df.filter(is_requested_day), aircraft_from_file_name(), day_matches
        )

    def _narrowed(
        self, df: DataFrame, aircraft: Column, day_matches: Column
    ) -> DataFrame:
        if self._aircraft is not None:
            df = df.filter(aircraft.isin(self._aircraft))
        if not self.is_exact:
            return df
        return df.join(
            F.broadcast(self._keys),
            day_matches & (aircraft == F.col("_aircraft")),
            "semi",
        )


def build_request_features(daily_usage: DataFrame, flights: DataFrame) -> DataFrame:
    """Build scoring features for every usage day; ``sensoravg`` is null without sensor data."""
    features = daily_usage.join(
        aggregate_sensor_daily_by_name(flights), DAY_KEY, "left"
    )
    return features.select(*DAY_KEY, *FEATURES)


def answer(
    parsed_requests: DataFrame, features: DataFrame, models: SavedModels
) -> DataFrame:
    """Score the requests parsed by ``questions`` using the output of ``build_request_features``.

    Features are looked up only for requests with a saved model and a valid date, and only ``ok``
    rows get features and a verdict. The request columns are passed through.
    """
    is_valid = F.col("is_saved") & F.col("timeid").isNotNull()
    enriched = salted_left_join(
        models.mark_saved(parsed_requests),
        features,
        DAY_KEY,
        "request_id",
        only=is_valid,
    )
    return compute_verdicts(enriched, models, parsed_requests.columns)


def compute_verdicts(
    enriched_requests: DataFrame, models: SavedModels, passthrough_cols: list[str]
) -> DataFrame:
    """Score requests that already have the ``is_saved`` and feature columns.

    The output contains ``passthrough_cols``, ``status`` and the result columns.
    """
    status = (
        F.when(~F.col("is_saved"), "no_model")
        .when(F.col("timeid").isNull(), "bad_date")
        .when(F.col("fh").isNull(), "no_usage")
        .when(F.col("sensoravg").isNull(), "no_sensor")
        .otherwise(OK)
    )
    validated = enriched_requests.withColumn("status", status)
    scored = models.predict(validated).withColumn(
        "verdict", class_name(F.col("prediction") == 1)
    )
    is_ok = F.col("status") == OK
    result_cols = (F.when(is_ok, F.col(name)).alias(name) for name in _RESULT_COLUMNS)
    return scored.select(*passthrough_cols, "status", *result_cols)


def answer_from_raw(
    requests: DataFrame, usage: DataFrame, readings: DataFrame, models: SavedModels
) -> DataFrame:
    """Rebuild the required features from raw data and score the deduplicated requests."""
    parsed_requests = pinned(questions(requests))
    scope = RequestScope(
        get_requested_days(models.mark_saved(parsed_requests).filter("is_saved"))
    )
    daily_usage = aggregate_usage_daily(scope.usage(usage))
    flights = compute_flight_means(scope.files(readings))
    return answer(parsed_requests, build_request_features(daily_usage, flights), models)


def score_requests(
    requests: DataFrame, usage: DataFrame, readings: DataFrame, models: SavedModels
) -> DataFrame:
    """Score requests with ``answer_from_raw`` and select the response columns."""
    return answer_from_raw(requests, usage, readings, models).select(ANSWER_COLUMNS)


def count_rejects(answers: DataFrame) -> DataFrame:
    """Summarise rejected requests and their dates by reason and aircraft ID as submitted."""
    return (
        answers.filter(F.col("status") != OK)
        .groupBy("status", "aircraftid")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("timeid").alias("n_days"),
            F.min("timeid").alias("first_day"),
            F.max("timeid").alias("last_day"),
        )
    )


def get_requested_flights(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the flights whose file name matches a requested aircraft and day."""
    requested_days = pinned(get_requested_days(questions(requests)))
    scope = RequestScope(requested_days)
    flights = compute_flight_means(scope.files(readings)).withColumn(
        "timeid", date_from_file_name()
    )
    if scope.is_exact:
        matched = flights.join(F.broadcast(requested_days), DAY_KEY)
    else:
        # The salted join reads its input twice, so materialise it to scan the archive only once.
        matched = salted_left_join(
            pinned(flights), requested_days, DAY_KEY, "file_name"
        )
        matched = matched.filter("n_requests IS NOT NULL")
    return matched.select(
        "file_name", *DAY_KEY, "n_requests", "n_values", "flight_mean"
    )


def get_requested_usage(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Return daily usage for the requested aircraft-days, omitting those without usage."""
    requested_days = pinned(get_requested_days(questions(requests)))
    daily_usage = aggregate_usage_daily(RequestScope(requested_days).usage(usage))
    return daily_usage.join(requested_days, DAY_KEY).select(
        *DAY_KEY, "n_requests", *MEASURES
    )
