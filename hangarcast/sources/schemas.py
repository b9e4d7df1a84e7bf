"""Schemas for the input tables and for outputs shared by several jobs."""

# Columns the matrix requires from the warehouse and the maintenance system.
USAGE_MEASURES_SCHEMA = (
    "aircraftid string, timeid date, flighthours double, "
    "flightcycles decimal(38,18), delayedminutes decimal(38,18)"
)
EVENT_FACTS_SCHEMA = (
    "maintenanceid bigint, aircraftregistration string, starttime timestamp_ntz, "
    "subsystem string, kind string"
)

# Data lake schemas, keyed by table name.
LAKE_SCHEMAS = {
    "aircraft_utilization": (
        "aircraftid string, timeid date, flighthours double, flightcycles decimal(10,2), "
        "delayedminutes decimal(10,2), cancellations int, loaded_at timestamp_ntz"
    ),
    "maintenance_events": f"{EVENT_FACTS_SCHEMA}, recorded_at timestamp_ntz",
    "sensor_readings": (
        "file_name string, line_no bigint, date_text string, series string, value_text string, "
        "landed_at timestamp_ntz"
    ),
    "sensor_files": "file_name string, landed_at timestamp_ntz, csv_text string",
    "prediction_requests": (
        "request_id bigint, aircraft string, date_text string, model_name string, "
        "requested_at timestamp_ntz"
    ),
    "training_matrix": (
        "row_id bigint, fh string, fc string, dm string, sensoravg string, label string"
    ),
    "model_nodes": (
        "model_name string, node_no bigint, feature string, threshold double, "
        "n_maintenance bigint, n_nonmaintenance bigint"
    ),
}

AIRCRAFT_DAY_SCHEMA = "aircraftid string, timeid date"
USAGE_SUMS_SCHEMA = "fh double, fc bigint, dm bigint"
FEATURE_VALUES_SCHEMA = f"{USAGE_SUMS_SCHEMA}, sensoravg double"
MATRIX_SCHEMA = f"{AIRCRAFT_DAY_SCHEMA}, {FEATURE_VALUES_SCHEMA}, label string"
SENSOR_DAYS_SCHEMA = f"{AIRCRAFT_DAY_SCHEMA}, n_flights bigint, sensoravg double"
