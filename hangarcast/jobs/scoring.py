"""Score single requests, request batches or the whole fleet with saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from hangarcast.domain import DAY_KEY, DEFAULT_MODEL, OK
from hangarcast.jobs.result import JobResult, count_by_value, finish_job
from hangarcast.models.saved import load_models
from hangarcast.operators.flights import compute_flight_means
from hangarcast.operators.matrix import build_fleet_features
from hangarcast.operators.requests import (
    REJECT_REASONS,
    build_request_features,
    score_requests,
)
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import (
    AIRCRAFT_DAY_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    LAKE_SCHEMAS,
)
from hangarcast.sources.storage import create_small_dataframe, write_table_with_metrics


class RequestRejectedError(ValueError):
    """Raised when a single request cannot be scored; ``reason`` holds the rejection status."""

    def __init__(self, reason: str):
        super().__init__(f"Cannot answer the request: {REJECT_REASONS[reason]}")
        self.reason = reason


def answer_requests(
    requests: DataFrame,
    usage: DataFrame,
    readings: DataFrame,
    model_nodes: DataFrame,
    output: str,
) -> JobResult:
    """Score a batch of requests with the stored models and write the responses."""
    responses = score_requests(requests, usage, readings, load_models(model_nodes))
    written_df, counts = write_responses(responses, output)
    return finish_job(written_df, output, requests_per_status=counts)


def write_responses(
    responses: DataFrame, output: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write ``<output>/answers`` partitioned by status, grouping rejected requests by reason."""
    status_metrics = count_by_value("status", (OK, *REJECT_REASONS))
    return write_table_with_metrics(
        responses, f"{output}/answers", status_metrics, partition_by=["status"]
    )


def classify(
    aircraft: str,
    date_text: str,
    usage: DataFrame,
    readings: DataFrame,
    model_nodes: DataFrame,
    model_name: str = DEFAULT_MODEL,
) -> Row:
    """Score one request, reading only that day's data, or raise ``RequestRejectedError``."""
    requests = create_single_request(
        usage.sparkSession, aircraft, date_text, model_name
    )
    models = load_models(model_nodes, only=model_name)
    return get_single_response(score_requests(requests, usage, readings, models))


def create_single_request(
    spark: SparkSession, aircraft: str, date_text: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Create a DataFrame containing a single prediction request."""
    request = (0, aircraft, date_text, model_name, datetime.now())
    return create_small_dataframe(spark, [request], LAKE_SCHEMAS["prediction_requests"])


def get_single_response(responses: DataFrame) -> Row:
    """Return the response to a single request, or raise ``RequestRejectedError``."""
    response = responses.drop("request_id").first()
    if response.status != OK:
        raise RequestRejectedError(response.status)
    return response


def scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the fleet scores table, which has one row per aircraft-day."""
    schema = f"{AIRCRAFT_DAY_SCHEMA}, {FEATURE_VALUES_SCHEMA}, leaf bigint, risk double, prediction int"
    return KeyedTable(spark, f"{output}/scores", schema, **layout_by_day())


def score_fleet(
    usage: DataFrame,
    readings: DataFrame,
    model_nodes: DataFrame,
    output: str,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score every input aircraft-day, upsert into ``<output>/scores`` and return the full table.

    To score only some days, pass only their usage. Stored scores for other days are unchanged.
    """
    models = load_models(model_nodes, only=model_name)
    scores = models.predict_with(build_fleet_features(usage, readings), model_name)
    table = scores_table(usage.sparkSession, output)
    table.upsert(scores, DAY_KEY)
    return table.read()


def request_features_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the feature table that streaming jobs use to score requests."""
    schema = f"{AIRCRAFT_DAY_SCHEMA}, {FEATURE_VALUES_SCHEMA}"
    return KeyedTable(spark, f"{output}/request_features", schema, **layout_by_day())


def publish_request_features(
    usage: DataFrame, readings: DataFrame, output: str
) -> KeyedTable:
    """Upsert features for the given usage days, so streaming jobs need not read raw data."""
    return upsert_request_features(
        aggregate_usage_daily(usage), compute_flight_means(readings), output
    )


def upsert_request_features(
    daily_usage: DataFrame, flights: DataFrame, output: str
) -> KeyedTable:
    """Upsert request features from pre-aggregated daily usage and flight means."""
    table = request_features_table(daily_usage.sparkSession, output)
    table.upsert(build_request_features(daily_usage, flights), DAY_KEY)
    return table
