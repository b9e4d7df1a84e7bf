"""Queries on each aircraft's history of usage and sensor values."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators import reliability, trends
from hangarcast.operators.events import get_event_days
from hangarcast.plans.events import EVENT_DAYS_SQL
from hangarcast.plans.sensors import SENSOR_DAILY_SQL, sensor_daily
from hangarcast.plans.usage import USAGE_DAILY_SQL, usage_daily
from hangarcast.sources.lake import Lake


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 7-day usage and sensor features for each aircraft-day in the matrix."""
    return trends.compute_rolling_features(
        usage_daily(spark, folder), sensor_daily(spark, folder)
    )


ROLLING_FEATURES_SQL = f"""
WITH usage AS ({USAGE_DAILY_SQL}), sensor AS ({SENSOR_DAILY_SQL}),
usage_week AS (
    SELECT aircraftid, d.timeid, sum(w.fh) AS fh_7d, sum(w.fc)::BIGINT AS fc_7d,
           sum(w.dm)::BIGINT AS dm_7d
    FROM usage d JOIN usage w USING (aircraftid)
    WHERE d.timeid - w.timeid BETWEEN 0 AND 6 GROUP BY ALL),
sensor_week AS (
    SELECT aircraftid, d.timeid,
           avg(w.sensoravg) FILTER (d.timeid - w.timeid <= 6) AS sensoravg_7d,
           max(w.sensoravg) FILTER (d.timeid - w.timeid <= 6) AS sensormax_7d,
           arg_max(w.sensoravg, w.timeid) FILTER (w.timeid < d.timeid) AS previous_sensoravg
    FROM sensor d JOIN sensor w USING (aircraftid) WHERE w.timeid <= d.timeid GROUP BY ALL)
SELECT * FROM usage_week JOIN sensor_week USING (aircraftid, timeid)
"""


def usage_since_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each aircraft's flight hours and cycles since its last unscheduled maintenance."""
    events = get_event_days(Lake(spark, folder).events())
    return trends.compute_usage_since_last_event(usage_daily(spark, folder), events)


USAGE_SINCE_LAST_EVENT_SQL = f"""
WITH usage AS ({USAGE_DAILY_SQL}),
dated AS (
    SELECT d.aircraftid, timeid, max(event_day) AS last_event_day
    FROM usage d LEFT JOIN ({EVENT_DAYS_SQL}) e
      ON d.aircraftid = e.aircraftid AND event_day < timeid
    GROUP BY ALL)
SELECT d.*, sum(fh) AS fh_since, sum(fc)::BIGINT AS fc_since
FROM dated d JOIN usage u USING (aircraftid)
WHERE u.timeid <= d.timeid AND (last_event_day IS NULL OR u.timeid > last_event_day) GROUP BY ALL
"""


def sensor_baseline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daily sensor averages that are far above the aircraft's rolling baseline."""
    return trends.flag_baseline_alerts(sensor_daily(spark, folder))


SENSOR_BASELINE_ALERTS_SQL = f"""
WITH sensor AS ({SENSOR_DAILY_SQL})
SELECT *, coalesce(sensoravg - (baseline_mean + 3 * baseline_stddev) > 1e-9, false) AS alert
FROM (SELECT d.aircraftid, d.timeid, d.sensoravg, count(b.timeid) AS n_baseline_days,
             CASE WHEN count(b.timeid) >= 5 THEN avg(b.sensoravg) END AS baseline_mean,
             CASE WHEN count(b.timeid) >= 5 THEN stddev_samp(b.sensoravg) END AS baseline_stddev
      FROM sensor d LEFT JOIN sensor b
        ON d.aircraftid = b.aircraftid AND d.timeid - b.timeid BETWEEN 1 AND 30
      GROUP BY 1, 2, 3)
"""


def sensor_health_index(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate aircraft wear as an exponentially smoothed sensor value, reset after each repair."""
    events = get_event_days(Lake(spark, folder).events())
    return trends.compute_health_index(sensor_daily(spark, folder), events)


SENSOR_HEALTH_INDEX_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER history AS day_no, lag(timeid) OVER history AS previous_day
    FROM ({SENSOR_DAILY_SQL}) WINDOW history AS (PARTITION BY aircraftid ORDER BY timeid)),
marked AS MATERIALIZED (
    SELECT *, day_no = 1 OR EXISTS (
        FROM ({EVENT_DAYS_SQL}) e
        WHERE e.aircraftid = d.aircraftid AND event_day >= previous_day AND event_day < timeid
    ) AS starts_run
    FROM numbered d),
smoothed AS (
    SELECT aircraftid, timeid, day_no, 1 AS run_position, sensoravg AS health_index
    FROM marked WHERE starts_run
    UNION ALL
    SELECT d.aircraftid, d.timeid, d.day_no, run_position + 1, 0.3 * sensoravg + 0.7 * health_index
    FROM smoothed s JOIN marked d ON d.aircraftid = s.aircraftid AND d.day_no = s.day_no + 1
    WHERE NOT starts_run)
SELECT * EXCLUDE (day_no) FROM smoothed
"""


def sensor_before_event(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sensor values around events to evaluate the one-week prediction horizon."""
    events = get_event_days(Lake(spark, folder).events())
    return reliability.aggregate_sensor_around_events(
        sensor_daily(spark, folder), events
    )


SENSOR_BEFORE_EVENT_SQL = f"""
SELECT (timeid - event_day)::INTEGER AS day_offset, count(*) AS n_pairs,
       avg(sensoravg) AS mean_sensoravg, stddev_samp(sensoravg) AS stddev_sensoravg
FROM ({SENSOR_DAILY_SQL}) JOIN ({EVENT_DAYS_SQL}) USING (aircraftid)
WHERE timeid - event_day BETWEEN -14 AND 7 GROUP BY 1
"""
