"""Query that updates fleet scores from landed sensor files."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.rescoring import merge_and_rescore
from hangarcast.plans.models import NODE_VISITS_SQL
from hangarcast.plans.sensor_files import LANDED_FLIGHTS_SQL, SENSOR_ARCHIVE_MERGE_SQL
from hangarcast.plans.sensors import FLIGHT_MEANS_SQL
from hangarcast.plans.usage import USAGE_DAILY_SQL
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path


def landing_to_scores(spark: SparkSession, lake_path: str) -> DataFrame:
    """Score a copy of the archive, upsert the landed files, and return the affected scores."""
    lake = Lake(spark, lake_path)
    output_path = new_scratch_path(spark, "rescoring")
    inputs = (lake.deliveries(), lake.usage(), lake.model_nodes())
    return merge_and_rescore(*inputs, output_path, start_from=lake.readings()).rows


SCORE_CHANGES_SQL = f"""
WITH versions AS MATERIALIZED (
    SELECT aircraftid, flight_day AS timeid, flight_mean, is_new, merge_action = 'kept' AS is_kept
    FROM (SELECT *, false AS is_new FROM ({FLIGHT_MEANS_SQL})
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({LANDED_FLIGHTS_SQL}))
    JOIN (SELECT file_name, merge_action FROM ({SENSOR_ARCHIVE_MERGE_SQL})) USING (file_name)
    WHERE flight_mean IS NOT NULL),
day_features AS MATERIALIZED (
    FROM (SELECT aircraftid, timeid, false AS is_merged, avg(flight_mean) AS sensoravg
          FROM versions WHERE NOT is_new GROUP BY aircraftid, timeid
          UNION ALL SELECT aircraftid, timeid, true, avg(flight_mean)
          FROM versions WHERE is_new <> is_kept GROUP BY aircraftid, timeid)
    JOIN ({USAGE_DAILY_SQL}) USING (aircraftid, timeid)
    SEMI JOIN (FROM versions WHERE NOT is_kept) USING (aircraftid, timeid))
SELECT aircraftid, timeid,
       CASE WHEN count(*) = 2 THEN 'rescored' WHEN bool_or(is_merged) THEN 'inserted'
            ELSE 'deleted' END AS score_action,
       max(sensoravg) FILTER (is_merged) AS sensoravg, max(risk) FILTER (is_merged) AS risk,
       max(prediction) FILTER (is_merged) AS prediction,
       max(sensoravg) FILTER (NOT is_merged) AS previous_sensoravg,
       max(prediction) FILTER (NOT is_merged) AS previous_prediction
FROM ({NODE_VISITS_SQL.format("FROM day_features")})
WHERE model_name = 'model' AND NOT is_split GROUP BY aircraftid, timeid
"""
