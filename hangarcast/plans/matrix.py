"""Queries that build, maintain, store and load the labelled feature matrix."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DAY_KEY, FEATURES
from hangarcast.jobs.backfill import backfill_matrix, monthly_totals
from hangarcast.jobs.matrix import (
    build_matrix,
    build_matrix_from_deliveries,
    load_text_matrix,
)
from hangarcast.jobs.refresh import refresh_matrix, with_previous_labels
from hangarcast.operators import matrix
from hangarcast.operators.text_matrix import get_usable_rows
from hangarcast.plans.labels import LABEL_NEXT7_SQL
from hangarcast.plans.sensor_files import LANDED_FLIGHTS_SQL
from hangarcast.plans.sensors import NUMBER_SQL, SENSOR_DAILY_SQL
from hangarcast.plans.usage import USAGE_DAILY_SQL
from hangarcast.sources.lake import Lake
from hangarcast.sources.matrix_csv import read_matrix_csv, write_matrix_csv
from hangarcast.sources.workspace import pinned, new_scratch_path

# Default as-of timestamp for point-in-time queries.
DEFAULT_MOMENT = datetime(2024, 3, 1)


def current_matrix(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build the feature matrix from all lake data for downstream queries, without writing it."""
    return matrix.build_feature_matrix(Lake(spark, lake_path).feeds())


def usage_sensor_join(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the four features, unlabelled, for aircraft-days with both usage and sensor data."""
    lake = Lake(spark, lake_path)
    return matrix.build_fleet_features(lake.usage(), lake.readings())


USAGE_SENSOR_JOIN_SQL = f"""
SELECT aircraftid, timeid, fh, fc, dm, sensoravg
FROM ({USAGE_DAILY_SQL}) JOIN ({SENSOR_DAILY_SQL}) USING (aircraftid, timeid)
"""


def feature_matrix(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build and write the training matrix of daily features with a seven-day label horizon."""
    return build_matrix(
        Lake(spark, lake_path).feeds(), new_scratch_path(spark, "matrix")
    ).rows


FEATURE_MATRIX_SQL = f"""
SELECT * EXCLUDE (n_events)
FROM ({USAGE_SENSOR_JOIN_SQL}) JOIN ({LABEL_NEXT7_SQL}) USING (aircraftid, timeid)
"""


def feature_matrix_from_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """Build and write the matrix directly from raw per-flight files with varying schemas."""
    lake = Lake(spark, lake_path)
    output_path = new_scratch_path(spark, "matrix-from-files")
    return build_matrix_from_deliveries(
        lake.usage(), lake.deliveries(), lake.events(), output_path
    ).rows


FEATURE_MATRIX_FROM_FILES_SQL = f"""
WITH sensor AS (
    SELECT aircraftid, flight_day AS timeid, avg(flight_mean) AS sensoravg
    FROM ({LANDED_FLIGHTS_SQL}) WHERE flight_mean IS NOT NULL GROUP BY ALL)
SELECT aircraftid, timeid, fh, fc, dm, sensoravg, label
FROM ({USAGE_DAILY_SQL}) JOIN sensor USING (aircraftid, timeid)
JOIN ({LABEL_NEXT7_SQL}) USING (aircraftid, timeid)
"""


def matrix_preview(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the first ten matrix rows, ordered by aircraft and day."""
    return matrix.preview_matrix(current_matrix(spark, lake_path))


MATRIX_PREVIEW_SQL = (
    f"SELECT * FROM ({FEATURE_MATRIX_SQL}) ORDER BY aircraftid, timeid LIMIT 10"
)


def label_counts(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the class distribution of the matrix and the label index of each class."""
    return matrix.count_labels(current_matrix(spark, lake_path))


LABEL_COUNTS_SQL = f"""
SELECT label, label_index, count(timeid) AS n_rows, count(DISTINCT aircraftid) AS n_aircraft,
       count(timeid) / nullif(sum(count(timeid)) OVER (), 0) AS share
FROM (VALUES ('Maintenance', 1), ('NonMaintenance', 0)) classes (label, label_index)
LEFT JOIN ({FEATURE_MATRIX_SQL}) USING (label) GROUP BY label, label_index
"""


def train_split(spark: SparkSession, lake_path: str) -> DataFrame:
    """Assign rows to a 70/30 train/test split that remains stable as the matrix grows."""
    return matrix.as_examples(current_matrix(spark, lake_path)).select(
        *DAY_KEY, "label", "subset"
    )


def matrix_as_of(
    spark: SparkSession, lake_path: str, as_of: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot of the matrix, limited to days whose label was final."""
    return matrix.matrix_as_of(Lake(spark, lake_path).feeds(), as_of)


KNOWN_MATRIX_SQL = f"""
WITH known_usage AS (FROM aircraft_utilization WHERE loaded_at < '{DEFAULT_MOMENT}'),
known_readings AS (FROM sensor_readings WHERE landed_at < '{DEFAULT_MOMENT}'),
known_events AS (FROM maintenance_events WHERE recorded_at < '{DEFAULT_MOMENT}')
FROM (WITH aircraft_utilization AS (FROM known_usage), sensor_readings AS (FROM known_readings),
           maintenance_events AS (FROM known_events)
      FROM ({FEATURE_MATRIX_SQL}))
"""

MATRIX_AS_OF_SQL = (
    f"SELECT * FROM ({KNOWN_MATRIX_SQL}) WHERE timeid <= DATE '2024-02-22'"
)


def matrix_incremental_refresh(
    spark: SparkSession, lake_path: str, as_of: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Write the matrix up to `as_of`, merge later data, and return current and previous labels."""
    feeds = Lake(spark, lake_path).feeds()
    output_path = new_scratch_path(spark, "refresh")
    initial_matrix_df = refresh_matrix(feeds, output_path, until=as_of).rows
    initial_labels_df = pinned(initial_matrix_df.select(*DAY_KEY, "label"))
    return with_previous_labels(
        refresh_matrix(feeds, output_path).rows, initial_labels_df
    )


MATRIX_INCREMENTAL_REFRESH_SQL = f"""
SELECT now.*, earlier.label AS previous_label
FROM ({FEATURE_MATRIX_SQL}) now LEFT JOIN ({KNOWN_MATRIX_SQL}) earlier USING (aircraftid, timeid)
"""


def matrix_backfill_resume(spark: SparkSession, lake_path: str) -> DataFrame:
    """Backfill the first month, resume for the remaining months, and return monthly totals."""
    feeds = Lake(spark, lake_path).feeds()
    output_path = new_scratch_path(spark, "backfill")
    backfill_matrix(feeds, output_path, max_months=1)
    return monthly_totals(backfill_matrix(feeds, output_path).rows)


MATRIX_MONTHLY_TOTALS_SQL = f"""
SELECT date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (label = 'Maintenance') AS n_maintenance, sum(fh) AS fh,
       sum(fc)::BIGINT AS fc, sum(dm)::BIGINT AS dm, avg(sensoravg) AS mean_sensoravg
FROM ({FEATURE_MATRIX_SQL}) GROUP BY 1
"""


def matrix_csv_load(spark: SparkSession, lake_path: str) -> DataFrame:
    """Parse the stored string-typed matrix into feature vectors with a fixed label index."""
    return load_text_matrix(
        Lake(spark, lake_path).text_matrix(), new_scratch_path(spark, "csv-load")
    ).rows


MATRIX_CSV_LOAD_SQL = f"""
SELECT *, fh + sensoravg + fc + dm + label_index IS NOT NULL AS usable,
       CASE WHEN usable THEN [fh, fc, dm, sensoravg] END AS features
FROM (SELECT row_id, {NUMBER_SQL.format("fh")} AS fh,
             try_cast(trunc({NUMBER_SQL.format("fc")}) AS INTEGER) AS fc,
             try_cast(trunc({NUMBER_SQL.format("dm")}) AS INTEGER) AS dm,
             {NUMBER_SQL.format("sensoravg")} AS sensoravg,
             CASE label WHEN 'Maintenance' THEN 1 WHEN 'NonMaintenance' THEN 0 END AS label_index
      FROM training_matrix)
"""

USABLE_ROWS_SQL = (
    f"SELECT * EXCLUDE (usable, features) FROM ({MATRIX_CSV_LOAD_SQL}) WHERE usable"
)


def matrix_roundtrip(spark: SparkSession, lake_path: str) -> DataFrame:
    """Write the current matrix to CSV and read back the rows usable for training."""
    csv_path = new_scratch_path(spark, "matrix-csv")
    write_matrix_csv(current_matrix(spark, lake_path), csv_path)
    return get_usable_rows(read_matrix_csv(spark, csv_path)).select(
        *FEATURES, "label_index"
    )


MATRIX_ROUNDTRIP_SQL = f"""
SELECT fh, fc::INTEGER AS fc, dm::INTEGER AS dm, sensoravg,
       (label = 'Maintenance')::INTEGER AS label_index
FROM ({FEATURE_MATRIX_SQL})
WHERE try_cast(fc AS INTEGER) IS NOT NULL AND try_cast(dm AS INTEGER) IS NOT NULL
"""
