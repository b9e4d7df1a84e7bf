"""Queries on archived sensor readings, including comparisons with the other feeds."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators import audits, flights, signal_faults, sketches
from hangarcast.plans.usage import REGISTRATION_SQL, USAGE_DAILY_SQL, usage_daily
from hangarcast.sources.lake import Lake

# SQL template that parses column {0} as a finite double, or null if it is invalid.
NUMBER_SQL = """
CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END
"""

TYPED_FIELDS_SQL = f"""
substr(file_name, 21, 6) AS aircraftid,
CASE WHEN strftime(try_cast(left(date_text, 19) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
          = left(date_text, 19) AND date_text BETWEEN '0001' AND '9999~'
     THEN try_cast(left(date_text, 19) AS TIMESTAMP) END AS reading_time,
{NUMBER_SQL.format("value_text")} AS reading
"""

TYPED_READINGS_SQL = f"SELECT *, {TYPED_FIELDS_SQL} FROM sensor_readings"


def flight_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aircraft, flight date and mean reading for each sensor file."""
    return flights.compute_flight_means(Lake(spark, folder).readings())


FLIGHT_AGGREGATES_SQL = """
(first(reading_time ORDER BY line_no) FILTER (reading_time IS NOT NULL))::DATE AS flight_day,
count(line_no) AS n_lines, count(reading) AS n_values, avg(reading) AS flight_mean
"""

FLIGHT_MEANS_SQL = f"""
SELECT file_name, aircraftid, {FLIGHT_AGGREGATES_SQL} FROM ({TYPED_READINGS_SQL}) GROUP BY ALL
"""


def sensor_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Average the per-flight sensor means by aircraft and day."""
    return flights.aggregate_sensor_daily(flight_means(spark, folder))


SENSOR_DAILY_SQL = f"""
SELECT aircraftid, flight_day AS timeid, count(*) AS n_flights, avg(flight_mean) AS sensoravg
FROM ({FLIGHT_MEANS_SQL}) WHERE flight_day IS NOT NULL AND flight_mean IS NOT NULL GROUP BY ALL
"""


def sensor_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each file name is malformed or inconsistent with the file's contents."""
    return audits.audit_file_names(flight_means(spark, folder))


NAMED_FLIGHTS_SQL = f"""
SELECT *, CASE WHEN regexp_matches(file_name, '^[0-9]{{6}}')
               THEN try_strptime(left(file_name, 6), '%d%m%y')::DATE END AS name_day
FROM ({FLIGHT_MEANS_SQL})
"""

SENSOR_NAME_AUDIT_SQL = f"""
SELECT file_name, aircraftid, name_day, flight_day,
       CASE WHEN NOT regexp_full_match(aircraftid, {REGISTRATION_SQL}) THEN 'bad_aircraft'
            WHEN name_day IS NULL THEN 'bad_name_day'
            WHEN flight_day IS NULL THEN 'no_flight_day'
            WHEN name_day <> flight_day THEN 'day_mismatch'
            ELSE 'ok' END AS status
FROM ({NAMED_FLIGHTS_SQL})
"""


def train_score_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Find aircraft-days whose sensor average uses different files in training and scoring."""
    return audits.find_train_score_skew(flight_means(spark, folder))


TRAIN_SCORE_SKEW_SQL = f"""
WITH flights AS (SELECT * FROM ({NAMED_FLIGHTS_SQL}) WHERE flight_mean IS NOT NULL),
training AS (
    SELECT aircraftid, flight_day AS timeid, list(file_name ORDER BY file_name) AS train_files,
           avg(flight_mean) AS train_sensoravg
    FROM flights WHERE flight_day IS NOT NULL GROUP BY ALL),
scoring AS (
    SELECT aircraftid, name_day AS timeid, list(file_name ORDER BY file_name) AS score_files,
           avg(flight_mean) AS score_sensoravg
    FROM flights WHERE name_day IS NOT NULL GROUP BY ALL)
SELECT aircraftid, timeid, coalesce(len(train_files), 0) AS n_train_files,
       coalesce(len(score_files), 0) AS n_score_files, train_sensoravg, score_sensoravg
FROM training FULL JOIN scoring USING (aircraftid, timeid)
WHERE train_files IS DISTINCT FROM score_files
"""


def flight_signal_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dropouts, backward clock steps and stuck values that distort each file's mean."""
    return signal_faults.detect_signal_faults(Lake(spark, folder).readings())


FLIGHT_SIGNAL_FAULTS_SQL = f"""
WITH lines AS ({TYPED_READINGS_SQL}),
steps AS (
    SELECT file_name, epoch(reading_time)::BIGINT AS seconds,
           seconds - lag(seconds) OVER (PARTITION BY file_name ORDER BY line_no) AS step
    FROM lines WHERE reading_time IS NOT NULL),
islands AS (
    SELECT file_name, reading,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no)
           - row_number() OVER (PARTITION BY file_name, reading ORDER BY line_no) AS island
    FROM lines WHERE reading IS NOT NULL),
runs AS (SELECT file_name, count(*) AS run FROM islands GROUP BY file_name, reading, island)
SELECT file_name, max(step) AS max_step_seconds, count(*) FILTER (step > 900) AS n_dropouts,
       count(*) FILTER (step < 0) AS n_backward, coalesce(max(run), 0) AS longest_stuck_run
FROM (SELECT file_name FROM lines UNION ALL BY NAME FROM steps UNION ALL BY NAME FROM runs)
GROUP BY file_name
"""


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each aircraft's normal sensor range from all of its raw readings."""
    return sketches.estimate_sensor_bands(Lake(spark, folder).readings())


def approx_active_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly counts of reporting aircraft and flights to detect feed outages."""
    return sketches.estimate_active_fleet(Lake(spark, folder).readings())


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days per aircraft dropped from the matrix due to missing usage or sensor data."""
    return audits.compute_source_coverage(
        usage_daily(spark, folder), sensor_daily(spark, folder)
    )


SOURCE_COVERAGE_SQL = f"""
SELECT aircraftid, count(*) FILTER (n_rows > 0 AND n_flights > 0) AS days_both,
       count(*) FILTER (n_flights IS NULL) AS days_usage_only,
       count(*) FILTER (n_rows IS NULL) AS days_sensor_only,
       coalesce(sum(fh) FILTER (n_flights IS NULL), 0) AS fh_unmatched,
       max(sensor.timeid) AS last_sensor_day
FROM ({USAGE_DAILY_SQL}) usage FULL JOIN ({SENSOR_DAILY_SQL}) sensor USING (aircraftid, timeid)
GROUP BY 1
"""


def recorder_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmonitored periods in which an aircraft flew without reporting sensor data."""
    return audits.find_recorder_outages(
        usage_daily(spark, folder), sensor_daily(spark, folder)
    )


RECORDER_OUTAGES_SQL = f"""
WITH flown AS (
    SELECT u.aircraftid, u.timeid, fh, min(s.timeid) AS next_heard
    FROM ({USAGE_DAILY_SQL}) u LEFT JOIN ({SENSOR_DAILY_SQL}) s
      ON u.aircraftid = s.aircraftid AND s.timeid >= u.timeid
    WHERE fc > 0 GROUP BY ALL)
SELECT aircraftid, min(timeid) AS first_day, max(timeid) AS last_day, count(*) AS n_days,
       sum(fh) AS fh_unwatched, next_heard IS NULL AS ongoing,
       CASE WHEN NOT regexp_full_match(aircraftid, {REGISTRATION_SQL}) THEN 'bad_aircraft'
            WHEN aircraftid IN (SELECT aircraftid FROM ({SENSOR_DAILY_SQL})) THEN 'silent_recorder'
            ELSE 'never_heard' END AS cause
FROM flown WHERE next_heard IS DISTINCT FROM timeid
GROUP BY aircraftid, next_heard HAVING n_days >= 2
"""


def source_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's arrival lag in days, used to size the refresh lookback window."""
    return audits.compute_source_lateness(Lake(spark, folder).feeds())


SOURCE_LATENESS_SQL = f"""
WITH lags AS (
    SELECT 'usage' AS source_name, loaded_at::DATE - timeid AS lag_days FROM aircraft_utilization
    UNION ALL
    SELECT 'maintenance', any_value(recorded_at::DATE - starttime::DATE)
    FROM maintenance_events GROUP BY maintenanceid
    UNION ALL
    SELECT 'sensor', max(landed_at)::DATE - flight_day
    FROM ({FLIGHT_MEANS_SQL}) JOIN sensor_readings USING (file_name) GROUP BY file_name, flight_day)
SELECT source_name, lag_days::INTEGER AS lag_days, count(*) AS n_items, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY source_name ORDER BY lag_days) AS cumulative_share
      FROM lags WHERE lag_days IS NOT NULL)
GROUP BY ALL
"""
