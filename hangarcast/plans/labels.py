"""Queries that derive forward-looking labels for each aircraft usage day."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DAY_KEY
from hangarcast.operators import labels
from hangarcast.plans.events import FAULTS_SQL, WATCHED_FAULTS_SQL
from hangarcast.plans.usage import USAGE_DAILY_SQL, usage_daily
from hangarcast.sources.lake import Lake

EVENTS_AHEAD_SQL = f"""
SELECT d.aircraftid, timeid, min(recorded_at) AS known_at, count(maintenanceid) AS n_events
FROM ({USAGE_DAILY_SQL}) d LEFT JOIN ({WATCHED_FAULTS_SQL}) e
  ON d.aircraftid = e.aircraftid AND event_day - timeid BETWEEN 0 AND 7
GROUP BY ALL
"""


def label_next7(spark: SparkSession, lake_path: str) -> DataFrame:
    """Label each usage day by whether unscheduled maintenance starts within seven days."""
    return labels.label_with_event_counts(
        usage_daily(spark, lake_path), Lake(spark, lake_path).events()
    )


LABEL_NEXT7_SQL = f"""
SELECT aircraftid, timeid, n_events,
       CASE WHEN n_events > 0 THEN 'Maintenance' ELSE 'NonMaintenance' END AS label
FROM ({EVENTS_AHEAD_SQL})
"""


def late_label_flips(spark: SparkSession, lake_path: str) -> DataFrame:
    """Find days labelled positive only by events recorded after the seven-day window closed."""
    return labels.find_late_label_flips(
        usage_daily(spark, lake_path), Lake(spark, lake_path).events()
    )


LATE_LABEL_FLIPS_SQL = f"""
SELECT *, (known_at::DATE - timeid - 7)::INTEGER AS days_late
FROM ({EVENTS_AHEAD_SQL}) WHERE days_late >= 1
"""


def days_to_next_event(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute days from each usage day to the next unscheduled event, for any label horizon."""
    usage_days_df = usage_daily(spark, lake_path).select(DAY_KEY)
    return labels.add_days_to_next_event(usage_days_df, Lake(spark, lake_path).events())


DAYS_TO_NEXT_EVENT_SQL = f"""
SELECT d.aircraftid, timeid, event_day AS next_event_day,
       (event_day - timeid)::INTEGER AS days_to_event, kind AS next_kind
FROM ({USAGE_DAILY_SQL}) d LEFT JOIN ({WATCHED_FAULTS_SQL}) e
  ON d.aircraftid = e.aircraftid AND event_day >= timeid
QUALIFY row_number() OVER (PARTITION BY d.aircraftid, timeid ORDER BY starttime, maintenanceid) = 1
"""


def label_rates_by_subsystem(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute the positive label rate for each subsystem and horizon."""
    return labels.compute_label_rates_by_subsystem(
        usage_daily(spark, lake_path), Lake(spark, lake_path).events()
    )


LABEL_RATES_BY_SUBSYSTEM_SQL = f"""
WITH faults AS ({FAULTS_SQL}), usage_days AS ({USAGE_DAILY_SQL}),
targets AS (SELECT *, unnest([1, 3, 7, 14, 30]) AS horizon_days FROM faults)
SELECT subsystem, horizon_days, n_days, n_positive, n_positive / nullif(n_days, 0) AS positive_share
FROM (SELECT subsystem, horizon_days, (SELECT count(*) FROM usage_days) AS n_days,
             count(DISTINCT (d.aircraftid, timeid)) FILTER (timeid IS NOT NULL) AS n_positive
      FROM targets e LEFT JOIN usage_days d
        ON d.aircraftid = e.aircraftid AND event_day - timeid BETWEEN 0 AND horizon_days
      GROUP BY subsystem, horizon_days)
"""
