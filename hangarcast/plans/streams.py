"""Queries that replay lake tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.history import FeedHistory
from hangarcast.jobs.incremental import IncrementalMatrix
from hangarcast.jobs.scoring import publish_request_features, upsert_request_features
from hangarcast.models.store import ModelStore
from hangarcast.operators.requests import ANSWER_COLUMNS
from hangarcast.plans.alerts import FLEET_SCORES_SQL
from hangarcast.plans.events import EVENT_DAYS_SQL
from hangarcast.plans.requests import PARSED_REQUESTS_SQL
from hangarcast.plans.sensor_files import LANDED_FLIGHTS_SQL
from hangarcast.sources.lake import Feeds, Lake
from hangarcast.sources.workspace import new_scratch_path
from hangarcast.streaming.answers import (
    get_response_log,
    create_requested_model_selector,
    start_request_scoring,
)
from hangarcast.streaming.fleet_status import get_fleet_status_table, start_fleet_status
from hangarcast.streaming.inputs import replay_table
from hangarcast.streaming.landing import get_flights_table, start_file_ingest
from hangarcast.streaming.matrix import start_matrix
from hangarcast.streaming.outcomes import get_outcomes_table, start_outcomes
from hangarcast.streaming.retraining import MonthlyRetraining
from hangarcast.streaming.sensor_days import get_sensor_days_table, start_sensor_days


def stream_sensor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily sensor averages from streamed readings; converges to ``sensor_daily``."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-sensor-days")
    start_sensor_days(
        replay_table(lake, "sensor_readings"), output_path
    ).awaitTermination()
    return get_sensor_days_table(spark, output_path).read()


def stream_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Update the matrix from all three streams; converges to the batch feature matrix."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-matrix")
    tables = ("aircraft_utilization", "sensor_readings", "maintenance_events")
    start_matrix(
        Feeds(*(replay_table(lake, name) for name in tables)), output_path
    ).awaitTermination()
    return IncrementalMatrix(spark, output_path).table.read()


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Update the flights table as new and corrected sensor files land."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-files")
    start_file_ingest(
        replay_table(lake, "sensor_files"), output_path
    ).awaitTermination()
    return get_flights_table(spark, output_path).read()


LATEST_FLIGHTS_SQL = f"SELECT * EXCLUDE (n_lines) FROM ({LANDED_FLIGHTS_SQL})"


def stream_fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all readings and return the latest risk score for each aircraft."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-board")
    readings = replay_table(lake, "sensor_readings")
    start_fleet_status(
        readings, lake.usage(), lake.model_nodes(), output_path
    ).awaitTermination()
    return get_fleet_status_table(spark, output_path).read()


FLEET_STATUS_SQL = f"""
WITH scores AS ({FLEET_SCORES_SQL})
SELECT aircraftid, timeid, sensoravg, risk, prediction,
       (SELECT count(*) FROM scores w WHERE w.aircraftid = s.aircraftid AND w.prediction = 1
                                        AND s.timeid - w.timeid BETWEEN 0 AND 6) AS n_warning_days
FROM (FROM scores QUALIFY timeid = max(timeid) OVER (PARTITION BY aircraftid)) s
"""


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Join streamed requests to subsequent unscheduled events to produce ground-truth labels."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-outcomes")
    requests = replay_table(lake, "prediction_requests")
    start_outcomes(
        requests, replay_table(lake, "maintenance_events"), output_path
    ).awaitTermination()
    return get_outcomes_table(spark, output_path).read().drop("aircraftid")


REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, timeid, min(event_day) AS first_event_day,
       CASE WHEN count(event_day) > 0 THEN 'Maintenance' ELSE 'NonMaintenance' END AS label
FROM ({PARSED_REQUESTS_SQL}) q LEFT JOIN ({EVENT_DAYS_SQL}) e
  ON q.aircraftid = e.aircraftid AND event_day - timeid BETWEEN 0 AND 7
WHERE timeid IS NOT NULL GROUP BY request_id, timeid
"""


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score each streamed request exactly once; converges to ``score_requests``."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-answers")
    features = publish_request_features(lake.usage(), lake.readings(), output_path)
    requests = replay_table(lake, "prediction_requests")
    start_request_scoring(
        requests,
        features,
        create_requested_model_selector(lake.model_nodes()),
        output_path,
    ).awaitTermination()
    return get_response_log(spark, output_path).read().select(ANSWER_COLUMNS)


def stream_score_with_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed requests while retraining the default model monthly.

    ``model_name`` identifies the model version that scored the request, e.g. ``model@2024-03``.
    """
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "stream-retraining")
    history = FeedHistory.store(lake.feeds(), output_path)
    model_store = ModelStore(spark, output_path)
    features = upsert_request_features(
        history.usage_days(), history.flights(), output_path
    )
    retraining = MonthlyRetraining(
        history.matrix_as_of, lake.model_nodes(), model_store
    )
    requests = replay_table(lake, "prediction_requests")
    start_request_scoring(
        requests, features, retraining, output_path
    ).awaitTermination()
    return get_response_log(spark, output_path).read().drop("batch")
