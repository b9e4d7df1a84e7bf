"""Check that every query with a SQL equivalent matches its reference SQL on any input."""

import pytest

from hangarcast.plans import (
    alerts,
    distributions,
    events,
    labels,
    matrix,
    models,
    requests,
    rescoring,
    sensor_files,
    sensors,
    streams,
    trends,
    usage,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    matrix.usage_sensor_join: matrix.USAGE_SENSOR_JOIN_SQL,
    matrix.feature_matrix: matrix.FEATURE_MATRIX_SQL,
    matrix.feature_matrix_from_files: matrix.FEATURE_MATRIX_FROM_FILES_SQL,
    matrix.matrix_preview: matrix.MATRIX_PREVIEW_SQL,
    matrix.label_counts: matrix.LABEL_COUNTS_SQL,
    matrix.matrix_as_of: matrix.MATRIX_AS_OF_SQL,
    matrix.matrix_incremental_refresh: matrix.MATRIX_INCREMENTAL_REFRESH_SQL,
    matrix.matrix_backfill_resume: matrix.MATRIX_MONTHLY_TOTALS_SQL,
    matrix.matrix_csv_load: matrix.MATRIX_CSV_LOAD_SQL,
    matrix.matrix_roundtrip: matrix.MATRIX_ROUNDTRIP_SQL,
    requests.request_validation: requests.REQUEST_VALIDATION_SQL,
    requests.usage_for_requests: requests.USAGE_FOR_REQUESTS_SQL,
    requests.requested_flights: requests.REQUESTED_FLIGHTS_SQL,
    requests.score_requests: requests.SCORE_REQUESTS_SQL,
    requests.request_rejects: requests.REQUEST_REJECTS_SQL,
    requests.served_accuracy: requests.SERVED_ACCURACY_SQL,
    requests.late_answer_changes: requests.LATE_ANSWER_CHANGES_SQL,
    models.saved_model_predictions: models.SAVED_MODEL_PREDICTIONS_SQL,
    models.eval_metrics: models.EVAL_METRICS_SQL,
    models.risk_threshold_curve: models.RISK_THRESHOLD_CURVE_SQL,
    models.leaf_calibration: models.LEAF_CALIBRATION_SQL,
    models.model_comparison: models.MODEL_COMPARISON_SQL,
    models.model_summary: models.MODEL_SUMMARY_SQL,
    alerts.fleet_scores: alerts.FLEET_SCORES_SQL,
    alerts.riskiest_aircraft_daily: alerts.RISKIEST_AIRCRAFT_DAILY_SQL,
    alerts.inspection_yield: alerts.INSPECTION_YIELD_SQL,
    alerts.alert_cooldown: alerts.ALERT_COOLDOWN_SQL,
    alerts.alert_explanations: alerts.ALERT_EXPLANATIONS_SQL,
    alerts.event_warning_lead: alerts.EVENT_WARNING_LEAD_SQL,
    alerts.model_backtest_weekly: alerts.MODEL_BACKTEST_WEEKLY_SQL,
    usage.usage_extract: usage.USAGE_EXTRACT_SQL,
    usage.usage_daily: usage.USAGE_DAILY_SQL,
    usage.usage_quality: usage.USAGE_QUALITY_SQL,
    events.unscheduled_events: events.UNSCHEDULED_EVENTS_SQL,
    events.repeat_fault_episodes: events.REPEAT_FAULT_EPISODES_SQL,
    events.repair_survival: events.REPAIR_SURVIVAL_SQL,
    events.fleet_kpi_rollup: events.FLEET_KPI_ROLLUP_SQL,
    labels.label_next7: labels.LABEL_NEXT7_SQL,
    labels.late_label_flips: labels.LATE_LABEL_FLIPS_SQL,
    labels.days_to_next_event: labels.DAYS_TO_NEXT_EVENT_SQL,
    labels.label_rates_by_subsystem: labels.LABEL_RATES_BY_SUBSYSTEM_SQL,
    sensors.flight_means: sensors.FLIGHT_MEANS_SQL,
    sensors.sensor_daily: sensors.SENSOR_DAILY_SQL,
    sensors.sensor_name_audit: sensors.SENSOR_NAME_AUDIT_SQL,
    sensors.train_score_skew: sensors.TRAIN_SCORE_SKEW_SQL,
    sensors.flight_signal_faults: sensors.FLIGHT_SIGNAL_FAULTS_SQL,
    sensors.source_coverage: sensors.SOURCE_COVERAGE_SQL,
    sensors.recorder_outages: sensors.RECORDER_OUTAGES_SQL,
    sensors.source_lateness: sensors.SOURCE_LATENESS_SQL,
    sensor_files.sensor_folder_ingest: sensor_files.SENSOR_FOLDER_INGEST_SQL,
    sensor_files.sensor_file_quality: sensor_files.SENSOR_FILE_QUALITY_SQL,
    sensor_files.sensor_archive_merge: sensor_files.SENSOR_ARCHIVE_MERGE_SQL,
    rescoring.landing_to_scores: rescoring.SCORE_CHANGES_SQL,
    trends.rolling_features: trends.ROLLING_FEATURES_SQL,
    trends.usage_since_last_event: trends.USAGE_SINCE_LAST_EVENT_SQL,
    trends.sensor_baseline_alerts: trends.SENSOR_BASELINE_ALERTS_SQL,
    trends.sensor_health_index: trends.SENSOR_HEALTH_INDEX_SQL,
    trends.sensor_before_event: trends.SENSOR_BEFORE_EVENT_SQL,
    distributions.feature_profile: distributions.FEATURE_PROFILE_SQL,
    distributions.feature_drift: distributions.FEATURE_DRIFT_SQL,
    distributions.best_single_threshold: distributions.BEST_SINGLE_THRESHOLD_SQL,
    streams.stream_sensor_daily: sensors.SENSOR_DAILY_SQL,
    streams.stream_feature_matrix: matrix.FEATURE_MATRIX_SQL,
    streams.stream_file_ingest: streams.LATEST_FLIGHTS_SQL,
    streams.stream_fleet_status: streams.FLEET_STATUS_SQL,
    streams.stream_request_outcomes: streams.REQUEST_OUTCOMES_SQL,
    streams.stream_score_requests: requests.SCORE_REQUESTS_SQL,
}

# Queries that parse strings, cast numbers or extract dates from timestamps.
CONFIG_SENSITIVE_QUERIES = [
    matrix.matrix_as_of,
    matrix.matrix_csv_load,
    labels.late_label_flips,
    requests.request_validation,
    sensor_files.sensor_folder_ingest,
    sensors.flight_signal_faults,
    sensors.source_lateness,
    usage.usage_extract,
]


@pytest.mark.parametrize("lake_name", ["small_lake", "awkward_lake", "empty_lake"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(request, query, lake_name):
    lake = request.getfixturevalue(lake_name)
    assert_matches_sql(
        query(lake.spark, lake.folder), lake.folder, REFERENCE_SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize("query", CONFIG_SENSITIVE_QUERIES)
def test_query_is_independent_of_time_zone_and_ansi_mode(
    spark, configure, awkward_lake, query
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(
        query(spark, awkward_lake.folder),
        awkward_lake.folder,
        REFERENCE_SQL_BY_QUERY[query],
    )
