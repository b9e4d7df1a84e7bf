"""Distribution queries for the four model features."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.operators import distributions, sketches
from hangarcast.operators.text_matrix import get_usable_rows
from hangarcast.plans.matrix import (
    FEATURE_MATRIX_SQL,
    USABLE_ROWS_SQL,
    USAGE_SENSOR_JOIN_SQL,
    current_matrix,
    usage_sensor_join,
)
from hangarcast.sources.lake import Lake

FEATURE_VALUES_SQL = """
unnest(['fh', 'fc', 'dm', 'sensoravg']) AS feature, unnest([fh, fc, dm, sensoravg]) AS value
"""


def feature_profile(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compute summary statistics per feature and class to assess class separation."""
    return distributions.profile_features(current_matrix(spark, lake_path))


FEATURE_PROFILE_SQL = f"""
SELECT feature, label, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value, median(value) AS median_value
FROM (SELECT label, {FEATURE_VALUES_SQL} FROM ({FEATURE_MATRIX_SQL})) GROUP BY ALL
"""


def feature_drift(spark: SparkSession, lake_path: str) -> DataFrame:
    """Measure feature drift (PSI) between the stored training matrix and current fleet data."""
    training_df = get_usable_rows(Lake(spark, lake_path).text_matrix())
    return distributions.compute_feature_drift(
        training_df, usage_sensor_join(spark, lake_path)
    )


FEATURE_DRIFT_SQL = f"""
WITH stored AS (SELECT {FEATURE_VALUES_SQL} FROM ({USABLE_ROWS_SQL})),
live AS (SELECT {FEATURE_VALUES_SQL} FROM ({USAGE_SENSOR_JOIN_SQL})),
deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM stored GROUP BY feature)),
bins AS (
    SELECT feature, len([edge FOR edge IN edges IF value - edge > 1e-9])::INTEGER AS bin_no,
           count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_live
    FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM live)
    JOIN deciles USING (feature) WHERE EXISTS (FROM live) GROUP BY 1, 2),
shares AS (
    SELECT *, greatest(n_stored / sum(n_stored) OVER (PARTITION BY feature), 1e-6) AS s,
           greatest(n_live / sum(n_live) OVER (PARTITION BY feature), 1e-6) AS l
    FROM bins)
SELECT * EXCLUDE (s, l), sum((l - s) * ln(l / s)) OVER (PARTITION BY feature) AS psi FROM shares
"""


def best_single_threshold(spark: SparkSession, lake_path: str) -> DataFrame:
    """Find the most accurate single threshold per feature as a baseline for trained trees."""
    return distributions.find_best_single_thresholds(
        get_usable_rows(Lake(spark, lake_path).text_matrix())
    )


BEST_SINGLE_THRESHOLD_SQL = f"""
WITH cuts AS (
    SELECT DISTINCT feature, value AS threshold, count(*) OVER whole AS n,
           sum(label_index) OVER whole + sum(1 - 2 * label_index) OVER up_to AS right_if_above
    FROM (SELECT label_index, {FEATURE_VALUES_SQL} FROM ({USABLE_ROWS_SQL}))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)),
rules AS (
    SELECT *, unnest(['above', 'at_or_below']) AS direction,
           unnest([right_if_above, n - right_if_above])::BIGINT AS n_correct
    FROM cuts)
SELECT feature, threshold, direction, n_correct, n_correct / n AS accuracy FROM rules
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n_correct DESC, threshold, direction) = 1
"""


def approx_feature_bins(spark: SparkSession, lake_path: str) -> DataFrame:
    """Estimate the boundaries of 32 quantile bins per feature as candidate split thresholds."""
    return sketches.estimate_feature_bins(
        get_usable_rows(Lake(spark, lake_path).text_matrix())
    )
