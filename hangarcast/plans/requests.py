"""Queries that validate and score prediction requests and retrieve their source data."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.scoring import answer_requests
from hangarcast.models.saved import load_models
from hangarcast.operators import evaluation, replay, requests
from hangarcast.plans.labels import LABEL_NEXT7_SQL
from hangarcast.plans.models import CONFUSION_COUNTS_SQL, NODE_VISITS_SQL
from hangarcast.plans.sensors import FLIGHT_MEANS_SQL, TYPED_READINGS_SQL
from hangarcast.plans.usage import REGISTRATION_SQL, USAGE_DAILY_SQL
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path

PARSED_REQUESTS_SQL = """
SELECT request_id, coalesce(model_name, 'model') AS model_name, aircraft AS aircraftid,
       CASE WHEN regexp_full_match(date_text, '[0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
            THEN try_strptime(date_text, '%d-%m-%y')::DATE END AS timeid,
       count(*) AS n_deliveries
FROM prediction_requests GROUP BY ALL
"""

REQUESTED_DAYS_SQL = f"""
SELECT aircraftid, timeid, count(*) AS n_requests FROM ({PARSED_REQUESTS_SQL}) GROUP BY ALL
"""


def request_validation(spark: SparkSession, lake_path: str) -> DataFrame:
    """Parse each request's date and flag malformed dates and aircraft registrations."""
    return requests.validate_requests(Lake(spark, lake_path).requests())


REQUEST_VALIDATION_SQL = f"""
SELECT request_id, n_deliveries, timeid,
       CASE WHEN timeid IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       regexp_full_match(aircraftid, {REGISTRATION_SQL}) IS TRUE AS aircraft_well_formed
FROM ({PARSED_REQUESTS_SQL})
"""


def usage_for_requests(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the daily usage referenced by requests, for auditing predictions."""
    lake = Lake(spark, lake_path)
    return requests.get_requested_usage(lake.requests(), lake.usage())


USAGE_FOR_REQUESTS_SQL = f"""
SELECT * EXCLUDE (n_rows)
FROM ({REQUESTED_DAYS_SQL}) JOIN ({USAGE_DAILY_SQL}) USING (aircraftid, timeid)
"""


def requested_flights(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the archived flights referenced by requests, for auditing predictions."""
    lake = Lake(spark, lake_path)
    return requests.get_requested_flights(lake.requests(), lake.readings())


REQUESTED_FLIGHTS_SQL = f"""
SELECT file_name, asked.aircraftid, timeid, n_requests, n_values, flight_mean
FROM ({REQUESTED_DAYS_SQL}) asked JOIN ({FLIGHT_MEANS_SQL}) flights
  ON asked.aircraftid = flights.aircraftid AND strftime(timeid, '%d%m%y') = left(file_name, 6)
"""


def score_requests(spark: SparkSession, lake_path: str) -> DataFrame:
    """Score each request with the requested model, or return its rejection reason."""
    lake = Lake(spark, lake_path)
    output_path = new_scratch_path(spark, "answers")
    inputs = (lake.requests(), lake.usage(), lake.readings(), lake.model_nodes())
    return answer_requests(*inputs, output_path).rows


CHECKED_REQUESTS_SQL = f"""
SELECT *, CASE WHEN model_name NOT IN (SELECT model_name FROM model_nodes WHERE node_no = 1)
               THEN 'no_model'
               WHEN timeid IS NULL THEN 'bad_date'
               WHEN fh IS NULL THEN 'no_usage'
               WHEN sensoravg IS NULL THEN 'no_sensor'
               ELSE 'ok' END AS status
FROM ({PARSED_REQUESTS_SQL}) LEFT JOIN ({USAGE_DAILY_SQL}) USING (aircraftid, timeid)
LEFT JOIN (SELECT aircraftid, timeid, avg(flight_mean) AS sensoravg
           FROM ({REQUESTED_FLIGHTS_SQL}) GROUP BY ALL) USING (aircraftid, timeid)
"""

SCORE_REQUESTS_SQL = f"""
WITH checked AS MATERIALIZED ({CHECKED_REQUESTS_SQL}),
answerable AS (SELECT request_id, fh, fc, dm, sensoravg FROM checked WHERE status = 'ok'),
leaves AS (FROM ({NODE_VISITS_SQL.format("FROM answerable")}) WHERE NOT is_split)
SELECT request_id, model_name, status, leaves.fh, leaves.fc, leaves.dm, leaves.sensoravg,
       prediction,
       CASE prediction WHEN 1 THEN 'Maintenance' WHEN 0 THEN 'NonMaintenance' END AS verdict
FROM checked LEFT JOIN leaves USING (request_id, model_name)
"""


def _answer_requests(lake: Lake) -> DataFrame:
    models = load_models(lake.model_nodes())
    return requests.answer_from_raw(
        lake.requests(), lake.usage(), lake.readings(), models
    )


def request_rejects(spark: SparkSession, lake_path: str) -> DataFrame:
    """Count rejected requests by reason and aircraft to help prioritise fixes."""
    return requests.count_rejects(_answer_requests(Lake(spark, lake_path)))


REQUEST_REJECTS_SQL = f"""
SELECT status, aircraftid, count(*) AS n_requests, count(DISTINCT timeid) AS n_days,
       min(timeid) AS first_day, max(timeid) AS last_day
FROM ({CHECKED_REQUESTS_SQL}) WHERE status <> 'ok' GROUP BY ALL
"""


def served_accuracy(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics on the aircraft-days it served."""
    lake = Lake(spark, lake_path)
    return evaluation.compute_served_accuracy(_answer_requests(lake), lake.events())


SERVED_ACCURACY_SQL = f"""
SELECT model_name, {CONFUSION_COUNTS_SQL}
FROM (SELECT DISTINCT model_name, aircraftid, timeid, prediction, sign(n_events) AS label_index
      FROM ({SCORE_REQUESTS_SQL}) JOIN ({PARSED_REQUESTS_SQL}) USING (request_id, model_name)
      JOIN ({LABEL_NEXT7_SQL}) USING (aircraftid, timeid) WHERE status = 'ok')
GROUP BY model_name
"""


def late_answer_changes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Replay each request as of its request time and report changes due to late-arriving data."""
    lake = Lake(spark, lake_path)
    models = load_models(lake.model_nodes())
    return replay.compute_answer_changes(
        lake.requests(), lake.usage(), lake.readings(), models
    )


LATE_ANSWER_CHANGES_SQL = f"""
WITH asked AS MATERIALIZED (
    FROM ({PARSED_REQUESTS_SQL})
    JOIN (SELECT DISTINCT request_id, requested_at FROM prediction_requests) USING (request_id)),
usage_then AS (
    SELECT request_id, sum(flighthours) AS fh, sum(trunc(flightcycles))::BIGINT AS fc,
           sum(trunc(delayedminutes))::BIGINT AS dm
    FROM asked JOIN aircraft_utilization USING (aircraftid, timeid)
    WHERE loaded_at < requested_at AND isfinite(flighthours)
      AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL GROUP BY request_id),
flights_then AS (
    SELECT request_id, avg(reading) AS flight_mean FROM asked JOIN ({TYPED_READINGS_SQL}) lines
      ON asked.aircraftid = lines.aircraftid AND strftime(timeid, '%d%m%y') = left(file_name, 6)
    WHERE landed_at < requested_at GROUP BY request_id, file_name),
features_then AS MATERIALIZED (
    FROM usage_then LEFT JOIN (SELECT request_id, avg(flight_mean) AS sensoravg
                               FROM flights_then GROUP BY request_id) USING (request_id)),
leaves_then AS (
    FROM ({NODE_VISITS_SQL.format("FROM features_then WHERE sensoravg IS NOT NULL")}) WHERE NOT is_split)
SELECT request_id,
       CASE WHEN latest.status IN ('no_model', 'bad_date') THEN latest.status
            WHEN features_then.fh IS NULL THEN 'no_usage'
            WHEN features_then.sensoravg IS NULL THEN 'no_sensor' ELSE 'ok' END AS status_then,
       leaves_then.fh, leaves_then.fc, leaves_then.dm, leaves_then.sensoravg,
       leaves_then.prediction AS prediction_then,
       latest.status AS status_now, latest.prediction AS prediction_now,
       CASE WHEN status_now <> 'ok' THEN 'rejected'
            WHEN status_then <> 'ok' THEN 'newly_answerable'
            WHEN prediction_then <> prediction_now THEN 'overturned' ELSE 'upheld' END AS outcome
FROM ({SCORE_REQUESTS_SQL}) latest LEFT JOIN features_then USING (request_id)
LEFT JOIN leaves_then USING (request_id, model_name)
"""
