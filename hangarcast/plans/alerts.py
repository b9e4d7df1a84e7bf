"""Queries over the default model's fleet-wide predictions and alerts."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_MODEL
from hangarcast.jobs.scoring import score_fleet
from hangarcast.models.saved import SavedModels, load_models
from hangarcast.operators import alerts, evaluation
from hangarcast.operators.events import get_event_days
from hangarcast.operators.matrix import as_examples
from hangarcast.plans.events import EVENT_DAYS_SQL
from hangarcast.plans.matrix import (
    USAGE_SENSOR_JOIN_SQL,
    current_matrix,
    usage_sensor_join,
)
from hangarcast.plans.models import (
    CONFUSION_COUNTS_SQL,
    CURRENT_LEAVES_SQL,
    NODE_VISITS_SQL,
)
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path


def _load_default_model(spark: SparkSession, folder: str) -> SavedModels:
    return load_models(Lake(spark, folder).model_nodes(), only=DEFAULT_MODEL)


def _score_fleet(spark: SparkSession, folder: str) -> DataFrame:
    return _load_default_model(spark, folder).predict_with(
        usage_sensor_join(spark, folder)
    )


def _score_labelled_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _load_default_model(spark, folder).predict_with(
        current_matrix(spark, folder)
    )


LABELLED_SCORES_SQL = f"""
SELECT aircraftid, timeid, fh, fc, dm, sensoravg, node_no AS leaf, risk, prediction,
       (label = 'Maintenance')::INTEGER AS label_index
FROM ({CURRENT_LEAVES_SQL}) WHERE model_name = 'model'
"""


def fleet_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every aircraft-day with the default model and write the scores to a table."""
    lake = Lake(spark, folder)
    output_path = new_scratch_path(spark, "scores")
    return score_fleet(lake.usage(), lake.readings(), lake.model_nodes(), output_path)


FLEET_SCORES_SQL = f"SELECT * EXCLUDE (label_index) FROM ({LABELLED_SCORES_SQL})"


def riskiest_aircraft_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk aircraft per day, for inspection planning."""
    return alerts.get_riskiest_per_day(_score_fleet(spark, folder))


RISKIEST_AIRCRAFT_DAILY_SQL = f"""
SELECT timeid,
       (row_number() OVER (PARTITION BY timeid ORDER BY risk DESC, aircraftid))::INTEGER risk_rank,
       aircraftid, risk, prediction, sensoravg
FROM ({FLEET_SCORES_SQL}) QUALIFY risk_rank <= 10
"""


def inspection_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly hit rates for each day's top 1 to 10 aircraft by risk, for crew planning."""
    return alerts.compute_inspection_yield(_score_labelled_matrix(spark, folder))


INSPECTION_YIELD_SQL = f"""
WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY timeid ORDER BY risk DESC, aircraftid) AS place
    FROM ({LABELLED_SCORES_SQL}))
SELECT strftime(timeid, '%Y-%m') AS year_month, capacity::INTEGER AS capacity,
       count(*) AS n_inspections, sum(label_index)::BIGINT AS n_hits, avg(label_index) AS hit_rate,
       avg(label_index) FILTER (place = capacity) AS marginal_hit_rate
FROM (SELECT *, unnest(range(place, 11)) AS capacity FROM listed)
GROUP BY 1, 2 HAVING marginal_hit_rate IS NOT NULL
"""


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return inspection alerts, suppressing repeats during a 7-day cooldown per aircraft."""
    return alerts.apply_alert_cooldown(_score_labelled_matrix(spark, folder))


ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE warnings AS MATERIALIZED (FROM ({LABELLED_SCORES_SQL}) WHERE prediction = 1),
raised AS (
    SELECT aircraftid, min(timeid) AS timeid, 1 AS alert_no FROM warnings GROUP BY aircraftid
    UNION ALL
    SELECT aircraftid, min(w.timeid), alert_no + 1 FROM raised a JOIN warnings w USING (aircraftid)
    WHERE w.timeid - a.timeid > 7 GROUP BY aircraftid, alert_no)
SELECT a.*, count(*) - 1 AS n_suppressed, arg_min(label_index, w.timeid) = 1 AS confirmed
FROM raised a JOIN warnings w USING (aircraftid)
WHERE w.timeid - a.timeid BETWEEN 0 AND 7 GROUP BY ALL
"""


def alert_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature ranges on the default tree's path to each Maintenance prediction."""
    model = _load_default_model(spark, folder)
    return alerts.explain_warnings(
        model.predict_with(usage_sensor_join(spark, folder)), model
    )


ALERT_EXPLANATIONS_SQL = f"""
WITH paths AS (
    SELECT *, CASE feature WHEN 'fh' THEN fh WHEN 'fc' THEN fc WHEN 'dm' THEN dm
                           ELSE sensoravg END AS feature_value
    FROM ({NODE_VISITS_SQL.format(USAGE_SENSOR_JOIN_SQL)}) WHERE model_name = 'model'
    QUALIFY arg_max(prediction, node_no) OVER (PARTITION BY aircraftid, timeid) = 1)
SELECT aircraftid, timeid, feature, feature_value, count(*)::INTEGER AS n_tests,
       max(threshold) FILTER (feature_value > threshold) AS lower_bound,
       min(threshold) FILTER (feature_value <= threshold) AS upper_bound
FROM paths WHERE is_split GROUP BY ALL
"""


def event_warning_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the default model warned of each event day, and the lead time in days."""
    return alerts.compute_warning_lead_time(
        _score_fleet(spark, folder), get_event_days(Lake(spark, folder).events())
    )


EVENT_WARNING_LEAD_SQL = f"""
SELECT e.aircraftid, event_day, count(timeid) AS n_scored_days,
       count(*) FILTER (prediction = 1) AS n_warning_days,
       (event_day - min(timeid) FILTER (prediction = 1))::INTEGER AS lead_days,
       CASE WHEN n_scored_days = 0 THEN 'no_data' WHEN n_warning_days > 0 THEN 'warned'
            ELSE 'missed' END AS outcome
FROM ({EVENT_DAYS_SQL}) e LEFT JOIN ({FLEET_SCORES_SQL}) s
  ON e.aircraftid = s.aircraftid AND event_day - timeid BETWEEN 0 AND 7
GROUP BY e.aircraftid, event_day
"""


def model_backtest_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the default model, returning confusion matrix counts per week."""
    scored = as_examples(_score_labelled_matrix(spark, folder))
    return evaluation.run_weekly_backtest(scored, Lake(spark, folder).events())


MODEL_BACKTEST_WEEKLY_SQL = f"""
SELECT *, (week_start + 13 <= (SELECT max(starttime)::DATE FROM maintenance_events)) IS TRUE mature
FROM (SELECT date_trunc('week', timeid)::DATE AS week_start, {CONFUSION_COUNTS_SQL}
      FROM ({LABELLED_SCORES_SQL}) GROUP BY 1)
"""
