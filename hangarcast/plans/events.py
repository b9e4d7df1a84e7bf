"""Queries on maintenance events."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.extracts import extract_events
from hangarcast.operators import events, reliability
from hangarcast.plans.usage import USAGE_DAILY_SQL, usage_daily
from hangarcast.sources.external import FileSource
from hangarcast.sources.lake import Lake


def unscheduled_events(spark: SparkSession, lake_path: str) -> DataFrame:
    """Extract deduplicated unscheduled events for the monitored subsystem."""
    return extract_events(
        spark, FileSource(Lake(spark, lake_path).path("maintenance_events"))
    )


FAULTS_SQL = """
SELECT DISTINCT maintenanceid, aircraftregistration AS aircraftid, starttime::DATE AS event_day,
       kind, subsystem, starttime, recorded_at
FROM maintenance_events
WHERE kind IN ('AircraftOnGround', 'Delay', 'Safety')
  AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL AND subsystem IS NOT NULL
"""

WATCHED_FAULTS_SQL = f"SELECT * FROM ({FAULTS_SQL}) WHERE subsystem = '3453'"

UNSCHEDULED_EVENTS_SQL = f"""
SELECT maintenanceid, aircraftid, event_day, kind FROM ({WATCHED_FAULTS_SQL})
"""

EVENT_DAYS_SQL = f"SELECT DISTINCT aircraftid, event_day FROM ({WATCHED_FAULTS_SQL})"


def repeat_fault_episodes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Sessionize unscheduled events by aircraft and subsystem to identify failed repairs."""
    return reliability.find_repeat_fault_episodes(Lake(spark, lake_path).events())


REPEAT_FAULT_EPISODES_SQL = f"""
WITH faults AS ({FAULTS_SQL}),
beginnings AS (
    SELECT DISTINCT aircraftid, subsystem, event_day AS first_day FROM faults f
    WHERE NOT EXISTS (FROM faults g WHERE g.aircraftid = f.aircraftid AND g.subsystem = f.subsystem
                                      AND f.event_day - g.event_day BETWEEN 1 AND 7)),
placed AS (
    SELECT maintenanceid, aircraftid, subsystem, event_day, kind, max(first_day) AS first_day
    FROM faults JOIN beginnings USING (aircraftid, subsystem)
    WHERE first_day <= event_day GROUP BY ALL)
SELECT aircraftid, subsystem, first_day, max(event_day) AS last_day, count(*) AS n_events,
       count(*) FILTER (kind = 'AircraftOnGround') AS n_groundings
FROM placed GROUP BY ALL
"""


def repair_survival(spark: SparkSession, lake_path: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of repairs for each subsystem."""
    return reliability.estimate_repair_survival(
        Lake(spark, lake_path).events(), usage_daily(spark, lake_path)
    )


REPAIR_SURVIVAL_SQL = f"""
WITH repairs AS (SELECT DISTINCT subsystem, aircraftid, event_day FROM ({FAULTS_SQL})),
last_uses AS (SELECT aircraftid, max(timeid) AS last_use FROM ({USAGE_DAILY_SQL}) GROUP BY 1),
spells AS (
    SELECT *, (coalesce(failed_on, last_use) - event_day)::INTEGER AS days_held
    FROM (SELECT *, (SELECT min(event_day) FROM repairs n WHERE n.aircraftid = r.aircraftid
                     AND n.subsystem = r.subsystem AND n.event_day > r.event_day) AS failed_on
          FROM repairs r) LEFT JOIN last_uses USING (aircraftid)),
lengths AS (
    SELECT subsystem, days_held,
           (SELECT count(*) FROM spells o
            WHERE o.subsystem = s.subsystem AND o.days_held >= s.days_held) AS n_at_risk,
           count(failed_on) AS n_failed, count(*) - count(failed_on) AS n_censored
    FROM spells s WHERE days_held > 0 GROUP BY subsystem, days_held)
SELECT *, product(1 - n_failed / n_at_risk) OVER shorter AS survival
FROM lengths WINDOW shorter AS (PARTITION BY subsystem ORDER BY days_held)
"""


def fleet_kpi_rollup(spark: SparkSession, lake_path: str) -> DataFrame:
    """Aggregate usage and unscheduled events per 1,000 flight hours by aircraft and month.

    Includes subtotals per aircraft and per month, and a fleet-wide total.
    """
    unscheduled_df = events.get_unscheduled_events(Lake(spark, lake_path).events())
    return reliability.compute_kpi_rollup(usage_daily(spark, lake_path), unscheduled_df)


FLEET_KPI_ROLLUP_SQL = f"""
WITH facts AS (
    SELECT aircraftid, timeid, 1 AS n_days, fh, fc, dm, 0 AS n_events FROM ({USAGE_DAILY_SQL})
    UNION ALL SELECT aircraftid, event_day, 0, 0, 0, 0, 1 FROM ({UNSCHEDULED_EVENTS_SQL}))
SELECT grain,
       CASE WHEN grain LIKE 'aircraft%' THEN aircraftid ELSE 'ALL' END AS aircraftid,
       CASE WHEN grain LIKE '%month' THEN strftime(timeid, '%Y-%m') ELSE 'ALL' END AS year_month,
       sum(n_days)::BIGINT AS n_days, sum(fh) AS fh, sum(fc)::BIGINT AS fc, sum(dm)::BIGINT AS dm,
       sum(n_events)::BIGINT AS n_events,
       CASE WHEN sum(fh) > 0 THEN 1000 * sum(n_events) / sum(fh) END AS events_per_1000_fh
FROM (SELECT *, unnest(['aircraft_month', 'aircraft', 'month', 'fleet']) AS grain FROM facts)
GROUP BY 1, 2, 3
"""
