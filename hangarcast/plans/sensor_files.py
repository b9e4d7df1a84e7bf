"""Queries that ingest, validate and archive landed sensor files."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.sensor_files import (
    validate_deliveries,
    ingest_deliveries,
    merge_into_archive,
)
from hangarcast.plans.sensors import (
    FLIGHT_AGGREGATES_SQL,
    TYPED_FIELDS_SQL,
    TYPED_READINGS_SQL,
)
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path

LATEST_FILES_SQL = r"""
SELECT file_name, landed_at,
       [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines,
       list_position(string_split(lower(lines[1]), ';'), 'date') AS date_at,
       list_position(string_split(lower(lines[1]), ';'), 'value') AS value_at
FROM sensor_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) = 1
"""

LANDED_LINES_SQL = f"""
SELECT file_name, line_no, {TYPED_FIELDS_SQL}, landed_at
FROM (SELECT *, string_split(line, ';')[date_at] AS date_text,
             string_split(line, ';')[value_at] AS value_text
      FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS line_no
            FROM ({LATEST_FILES_SQL}) WHERE date_at > 0 AND value_at > 0)
      WHERE line_no > 0)
"""

LANDED_FLIGHTS_SQL = f"""
SELECT file_name, landed_at, substr(file_name, 21, 6) AS aircraftid, {FLIGHT_AGGREGATES_SQL}
FROM ({LATEST_FILES_SQL}) LEFT JOIN ({LANDED_LINES_SQL}) USING (file_name, landed_at)
GROUP BY file_name, landed_at
"""


def sensor_folder_ingest(spark: SparkSession, lake_path: str) -> DataFrame:
    """Parse each file's latest delivery into typed readings, resolving columns from its header."""
    return ingest_deliveries(
        Lake(spark, lake_path).deliveries(), new_scratch_path(spark, "ingest")
    ).rows


SENSOR_FOLDER_INGEST_SQL = f"SELECT * EXCLUDE (landed_at) FROM ({LANDED_LINES_SQL})"


def sensor_file_quality(spark: SparkSession, lake_path: str) -> DataFrame:
    """Report the validation status and unparseable field counts for each landed file."""
    return validate_deliveries(
        Lake(spark, lake_path).deliveries(), new_scratch_path(spark, "quality")
    ).rows


SENSOR_FILE_QUALITY_SQL = f"""
WITH readable AS (
    SELECT file_name, count(reading_time) AS n_times, count(reading) AS n_values
    FROM ({LANDED_LINES_SQL}) GROUP BY file_name),
versions AS (SELECT file_name, count(DISTINCT landed_at) AS n_versions FROM sensor_files GROUP BY 1)
SELECT file_name, n_versions,
       CASE WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
            WHEN date_at IS NULL OR value_at IS NULL THEN 'bad_header'
            WHEN len(lines) = 1 THEN 'header_only'
            WHEN n_times = 0 THEN 'no_time'
            WHEN n_values = 0 THEN 'no_value'
            ELSE 'ok' END AS status,
       greatest(len(lines) - 1, 0) AS n_lines,
       CASE WHEN date_at + value_at > 0 THEN n_lines - coalesce(n_times, 0) END AS n_bad_times,
       CASE WHEN date_at + value_at > 0 THEN n_lines - coalesce(n_values, 0) END AS n_bad_values
FROM ({LATEST_FILES_SQL}) JOIN versions USING (file_name) LEFT JOIN readable USING (file_name)
"""


def sensor_archive_merge(spark: SparkSession, lake_path: str) -> DataFrame:
    """Upsert the landed files into a copy of the archive and return a per-file merge summary."""
    lake = Lake(spark, lake_path)
    output_path = new_scratch_path(spark, "archive")
    return merge_into_archive(
        lake.deliveries(), output_path, start_from=lake.readings()
    ).rows


SENSOR_ARCHIVE_MERGE_SQL = f"""
WITH versions AS (
    SELECT file_name, is_new, count(*) AS n_lines, avg(reading) AS flight_mean,
           max(landed_at) AS landed_at
    FROM (SELECT *, false AS is_new FROM ({TYPED_READINGS_SQL})
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({LANDED_LINES_SQL}))
    GROUP BY ALL)
SELECT file_name,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY file_name) = 1 THEN 'inserted'
            ELSE 'replaced' END AS merge_action,
       n_lines, flight_mean, landed_at
FROM versions QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, is_new) = 1
"""
