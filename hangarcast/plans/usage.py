"""Queries on the warehouse's usage fact table."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.jobs.extracts import extract_usage
from hangarcast.operators import usage
from hangarcast.sources.external import FileSource
from hangarcast.sources.lake import Lake
from hangarcast.sources.workspace import new_scratch_path


def usage_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and cast all usage rows, with a status marking which are valid for aggregation."""
    source = FileSource(Lake(spark, folder).path("aircraft_utilization"))
    return extract_usage(spark, source, new_scratch_path(spark, "usage-extract")).rows


USAGE_EXTRACT_SQL = """
SELECT aircraftid, timeid,
       CASE WHEN isfinite(flighthours) THEN flighthours END AS fh,
       trunc(flightcycles)::BIGINT AS fc,
       trunc(delayedminutes)::BIGINT AS dm,
       CASE WHEN aircraftid IS NULL OR timeid IS NULL THEN 'null_key'
            WHEN fh IS NULL OR fc IS NULL OR dm IS NULL THEN 'bad_measure'
            ELSE 'ok' END AS status
FROM aircraft_utilization
"""


def usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sum flight hours, cycles and delayed minutes by aircraft and day."""
    return usage.aggregate_usage_daily(Lake(spark, folder).usage())


USAGE_DAILY_SQL = f"""
SELECT aircraftid, timeid, sum(fh) AS fh, sum(fc)::BIGINT AS fc, sum(dm)::BIGINT AS dm,
       count(*) AS n_rows
FROM ({USAGE_EXTRACT_SQL}) WHERE status = 'ok' GROUP BY aircraftid, timeid
"""


def usage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count skipped, malformed, truncated and duplicate usage rows per warehouse load date."""
    return usage.compute_usage_quality(Lake(spark, folder).usage())


REGISTRATION_SQL = "'[A-Z][A-Z]-[A-Z][A-Z][A-Z]'"

USAGE_QUALITY_SQL = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS n_rows,
       count(*) FILTER (aircraftid IS NULL OR timeid IS NULL) AS n_null_key,
       count(*) FILTER (isfinite(flighthours) IS NOT TRUE OR flightcycles IS NULL
                        OR delayedminutes IS NULL) AS n_bad_measure,
       count(*) FILTER (NOT regexp_full_match(aircraftid, {REGISTRATION_SQL})) AS n_bad_id,
       count(*) FILTER (flightcycles % 1 <> 0 OR delayedminutes % 1 <> 0) AS n_truncated,
       count(*) - count(DISTINCT whole_row) AS n_repeats
FROM aircraft_utilization whole_row GROUP BY load_day
"""
