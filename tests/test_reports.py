"""Tests for the planner reports, using synthetic rows whose results can be verified by hand."""

from datetime import datetime, time, timedelta

from hangarcast.plans import alerts, events, requests, sensors
from tests.compare import assert_rows
from tests.lakes import (
    AIRCRAFT,
    DAY,
    event_row,
    flight_rows,
    request,
    decision_stump_rows,
    usage_row,
)

OTHER_AIRCRAFT = "XY-DEF"


def day(offset):
    return DAY + timedelta(days=offset)


def fault_event_row(offset, aircraft=AIRCRAFT):
    return event_row(
        2 * offset + (aircraft == OTHER_AIRCRAFT),
        datetime.combine(day(offset), time(8)),
        aircraft,
    )


def test_suppressed_warnings_do_not_extend_cooldown(spark, make_lake):
    warning_offsets = [0, 3, 7, 8, 30]
    lake = make_lake(
        aircraft_utilization=[usage_row(day(offset)) for offset in warning_offsets],
        sensor_readings=[
            line
            for offset in warning_offsets
            for line in flight_rows([70], day(offset))
        ],
        maintenance_events=[fault_event_row(15)],
        model_nodes=decision_stump_rows(),
    )
    assert_rows(
        alerts.alert_cooldown(spark, lake.folder).drop("aircraftid"),
        [(day(0), 1, 2, False), (day(8), 2, 0, True), (day(30), 3, 0, False)],
    )


def test_second_daily_inspection_has_lower_yield(spark, make_lake):
    lake = make_lake(
        aircraft_utilization=[
            usage_row(),
            usage_row(aircraft=OTHER_AIRCRAFT),
            usage_row(day(1), OTHER_AIRCRAFT),
        ],
        sensor_readings=[
            *flight_rows([50]),
            *flight_rows([70], DAY, OTHER_AIRCRAFT),
            *flight_rows([70], day(1), OTHER_AIRCRAFT),
        ],
        maintenance_events=[fault_event_row(2, OTHER_AIRCRAFT)],
        model_nodes=decision_stump_rows(),
    )
    assert_rows(
        alerts.inspection_yield(spark, lake.folder),
        [("2024-01", 1, 2, 2, 1.0, 1.0), ("2024-01", 2, 3, 2, 2 / 3, 0.0)],
    )


def test_surviving_repair_is_censored_at_last_usage_day(spark, make_lake):
    lake = make_lake(
        aircraft_utilization=[usage_row(day(17))],
        maintenance_events=[
            fault_event_row(0),
            fault_event_row(2),
            fault_event_row(2),
            fault_event_row(12),
            fault_event_row(5, OTHER_AIRCRAFT),
        ],
    )
    assert_rows(
        events.repair_survival(spark, lake.folder).drop("subsystem"),
        [(2, 3, 1, 0, 2 / 3), (5, 2, 0, 1, 2 / 3), (10, 1, 1, 0, 0.0)],
    )


def test_outage_spans_ground_days_and_ends_when_readings_resume(spark, make_lake):
    flight_day_rows = [usage_row(day(offset)) for offset in (0, 4, 6, 8, 9)]
    lake = make_lake(
        aircraft_utilization=[
            *flight_day_rows,
            usage_row(day(2), hours=0.0, cycles="0"),
        ],
        sensor_readings=[
            *flight_rows([60], day(5)),
            *flight_rows([60], day(7)),
            *flight_rows(["ERR"], day(9)),
        ],
    )
    assert_rows(
        sensors.recorder_outages(spark, lake.folder).drop("aircraftid", "cause"),
        [(day(0), day(4), 2, 2.0, False), (day(8), day(9), 2, 2.0, True)],
    )


def test_served_accuracy_deduplicates_requests_for_same_day(spark, make_lake):
    lake = make_lake(
        aircraft_utilization=[usage_row()],
        sensor_readings=flight_rows([70]),
        maintenance_events=[fault_event_row(7)],
        prediction_requests=[
            request(1),
            request(2),
            request(3, model="calm"),
            request(4, "soon"),
        ],
        model_nodes=[
            *decision_stump_rows(),
            *decision_stump_rows("calm", threshold=99.0),
        ],
    )
    assert_rows(
        requests.served_accuracy(spark, lake.folder),
        [("model", 1, 0, 0, 0, 1.0, 1.0, 1.0), ("calm", 0, 0, 1, 0, 0.0, 0.0, 0.0)],
    )


def test_outage_cause_distinguishes_invalid_id_from_silent_recorder(spark, make_lake):
    expected_causes = {
        AIRCRAFT: "silent_recorder",
        AIRCRAFT.lower(): "bad_aircraft",
        "ZZ-NEW": "never_heard",
    }
    usage_rows = [
        usage_row(DAY + timedelta(days=n), aircraft)
        for aircraft in expected_causes
        for n in range(3)
    ]
    lake = make_lake(aircraft_utilization=usage_rows, sensor_readings=flight_rows([60]))
    assert_rows(
        sensors.recorder_outages(spark, lake.folder).select("aircraftid", "cause"),
        expected_causes.items(),
    )
