"""Tests that operators on ordered data give the same results regardless of chunking or partitioning."""

import random
from datetime import timedelta

import pytest

from hangarcast.operators.signal_faults import detect_signal_faults
from hangarcast.operators.trends import compute_health_index
from hangarcast.plans import distributions
from hangarcast.plans.sensors import FLIGHT_SIGNAL_FAULTS_SQL
from hangarcast.sources.schemas import SENSOR_DAYS_SCHEMA
from hangarcast.sources.storage import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import AIRCRAFT, DAY, flight_rows
from tests.stages import stages_of


@pytest.mark.parametrize("chunk_lines", [1, 2, 5])
def test_signal_faults_match_sql_across_chunk_sizes(awkward_lake, chunk_lines):
    faults_df = detect_signal_faults(awkward_lake.readings(), chunk_lines=chunk_lines)
    assert_matches_sql(faults_df, awkward_lake.folder, FLIGHT_SIGNAL_FAULTS_SQL)


def test_stuck_run_spans_constant_and_unparseable_chunks(make_lake):
    lake = make_lake(
        sensor_readings=flight_rows([1, 2, *[7] * 9, *["ERR"] * 9, *["7.0"] * 6, 3, 7])
    )
    assert (
        detect_signal_faults(lake.readings(), chunk_lines=4).first().longest_stuck_run
        == 15
    )


def test_only_long_file_summaries_are_reshuffled(spark):
    n_lines, n_long_file_lines = 1500, 300
    readings_df = spark.range(n_lines, numPartitions=2).selectExpr(
        f"if(id < {n_long_file_lines}, 'long', string(id div 3)) AS file_name",
        f"if(id < {n_long_file_lines}, id, id % 3) + 1 AS line_no",
        "'2024-01-10 10:00:00' AS date_text",
        "'60' AS value_text",
    )
    with stages_of(spark) as stages:
        faults = detect_signal_faults(readings_df, chunk_lines=50).collect()
    assert sorted(row.longest_stuck_run for row in faults) == [3] * 400 + [
        n_long_file_lines
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < n_lines + 20


@pytest.mark.parametrize(("chunk_lines", "few_long_files"), [(2, 9), (2, 1), (100, 9)])
def test_signal_faults_handle_malformed_lines(
    spark, monkeypatch, chunk_lines, few_long_files
):
    monkeypatch.setattr(
        "hangarcast.operators.signal_faults.FEW_LONG_FILES", few_long_files
    )
    early = "2024-01-10 10:00:00"
    late = "2024-01-10 11:00:00"
    lines_by_file = {
        None: [(1, early, "5"), (2, late, "5.0")],
        "twice": [(1, late, "1"), (1, late, "1"), (7, early, "2")],
        "negative": [(-1, early, "3"), (0, late, "3")],
        "unnumbered": [(None, None, "4"), (1, early, "4")],
        "unreadable": [(1, None, None)],
    }
    lines = [
        (name, *line)
        for name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    schema = "file_name string, line_no bigint, date_text string, value_text string"
    faults_df = detect_signal_faults(
        create_small_dataframe(spark, lines, schema), chunk_lines=chunk_lines
    )
    expected = [
        (None, 3600, 1, 0, 2),
        ("twice", 0, 0, 1, 2),
        ("negative", 3600, 1, 0, 2),
        ("unnumbered", None, 0, 0, 2),
        ("unreadable", None, 0, 0, 0),
    ]
    assert_rows(faults_df, expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (distributions.feature_profile, distributions.FEATURE_PROFILE_SQL),
        (distributions.feature_drift, distributions.FEATURE_DRIFT_SQL),
        (distributions.best_single_threshold, distributions.BEST_SINGLE_THRESHOLD_SQL),
    ],
    ids=["profile", "drift", "threshold"],
)
def test_order_statistics_match_sql_across_range_partitions(
    spark, configure, medium_lake, query, sql
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "23")
    assert_matches_sql(query(spark, medium_lake.folder), medium_lake.folder, sql)


@pytest.mark.parametrize("smoothing", [0.01, 0.3, 0.99])
def test_health_index_matches_ewma_over_long_series(spark, smoothing):
    rng = random.Random(3)
    days = [DAY + timedelta(days=2 * step) for step in range(4000)]
    repair_days = {days[2500], days[3000] + timedelta(days=1)}
    sensor_days = []
    expected = []
    health_index = None
    position = 0
    for day in days:
        value = rng.choice([rng.uniform(50, 70)] * 99 + [1e12])
        is_reset = health_index is None or any(
            0 < (day - repair_day).days <= 2 for repair_day in repair_days
        )
        health_index = (
            value if is_reset else smoothing * value + (1 - smoothing) * health_index
        )
        position = 1 if is_reset else position + 1
        sensor_days.append((AIRCRAFT, day, 1, value))
        expected.append((AIRCRAFT, day, position, health_index))

    event_days = [(AIRCRAFT, day) for day in repair_days]
    events_df = create_small_dataframe(
        spark, event_days, "aircraftid string, event_day date"
    )
    actual_df = compute_health_index(
        create_small_dataframe(spark, sensor_days, SENSOR_DAYS_SCHEMA),
        events_df,
        smoothing,
    )
    assert_rows(actual_df, expected)
