"""Test that refreshes and backfills match a full matrix build, wherever they are interrupted."""

from datetime import datetime
from pathlib import Path

import pytest

from hangarcast.jobs.backfill import backfill_matrix
from hangarcast.jobs.history import FeedHistory
from hangarcast.jobs.refresh import refresh_matrix
from hangarcast.plans.matrix import DEFAULT_MOMENT, FEATURE_MATRIX_SQL, MATRIX_AS_OF_SQL
from hangarcast.sources.partitioned import KeyedTable
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import AIRCRAFT, DAY, file_name, flight_rows, reading_row, usage_row


def list_parquet_files(*parts):
    return sorted(Path(*parts).rglob("*.parquet"))


def test_refresh_resumes_after_failure_and_is_idempotent(
    awkward_lake, output, monkeypatch
):
    def fail_merge(*_, **__):
        raise OSError("stopped")

    feeds = awkward_lake.feeds()
    refresh_matrix(feeds, output, until=datetime(2024, 2, 10))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "merge", fail_merge)
        refresh_matrix(feeds, output, until=datetime(2024, 3, 5))
    resumed_run = refresh_matrix(feeds, output)
    assert resumed_run.report["deliveries_merged"] == 2
    assert_matches_sql(resumed_run.rows, awkward_lake.folder, FEATURE_MATRIX_SQL)

    written_files = list_parquet_files(output)
    assert refresh_matrix(feeds, output).report["deliveries_merged"] == 0
    assert list_parquet_files(output) == written_files


def test_late_first_line_changes_flight_date_and_deletes_stale_row(make_lake, output):
    december = DAY.replace(year=2023, month=12)
    lake = make_lake(
        aircraft_utilization=[usage_row(), usage_row(day=december)],
        sensor_readings=[
            reading_row(file_name(), 2, DAY, 10),
            reading_row(file_name(), 1, december, 20, landed_at=datetime(2024, 6, 1)),
        ],
    )
    first_run = refresh_matrix(lake.feeds(), output, until=datetime(2024, 3, 1))
    assert_rows(first_run.rows, [(AIRCRAFT, DAY, 1.0, 1, 0, 10.0, "NonMaintenance")])
    second_run = refresh_matrix(lake.feeds(), output)
    assert_rows(
        second_run.rows, [(AIRCRAFT, december, 1.0, 1, 0, 15.0, "NonMaintenance")]
    )


def test_backfill_skips_completed_partitions_and_overwrites_partial_one(
    small_lake, output
):
    first_run = backfill_matrix(small_lake.feeds(), output, max_months=2)
    assert first_run.report["written_months"] == ["2023-12", "2024-01"]
    completed_files = list_parquet_files(output, "matrix")
    first_run.rows.limit(3).write.parquet(f"{output}/matrix/month=2024-02")

    second_run = backfill_matrix(small_lake.feeds(), output)
    assert second_run.report == {
        "written_months": ["2024-02", "2024-03"],
        "pending_months": [],
    }
    assert set(completed_files) < set(list_parquet_files(output, "matrix"))
    assert_matches_sql(second_run.rows, small_lake.folder, FEATURE_MATRIX_SQL)


def test_history_returns_point_in_time_matrix(awkward_lake, output):
    snapshot_df = FeedHistory.store(awkward_lake.feeds(), output).matrix_as_of(
        DEFAULT_MOMENT.date()
    )
    assert_matches_sql(snapshot_df, awkward_lake.folder, MATRIX_AS_OF_SQL)


def test_rows_at_the_watermark_are_merged_exactly_once(make_lake, output):
    partial_lake = make_lake(
        aircraft_utilization=[usage_row()], sensor_readings=flight_rows([60])
    )
    full_lake = make_lake(
        aircraft_utilization=[usage_row(), usage_row(hours=5.0)],
        sensor_readings=flight_rows([60, 70]),
    )
    runs = [
        refresh_matrix(lake.feeds(), output)
        for lake in (partial_lake, full_lake, full_lake)
    ]
    assert [run.report["deliveries_merged"] for run in runs] == [1, 1, 0]
    assert_rows(runs[-1].rows.select("fh", "sensoravg"), [(6.0, 65.0)])


def test_resumed_backfill_includes_new_data_for_pending_months(make_lake, output):
    def make_feeds(days):
        readings = [row for day in days for row in flight_rows([60], day)]
        usage = [usage_row(day) for day in days]
        return make_lake(aircraft_utilization=usage, sensor_readings=readings).feeds()

    days = [
        DAY,
        DAY.replace(month=2),
        DAY.replace(month=2, day=20),
        DAY.replace(month=3),
    ]
    backfill_matrix(make_feeds(days[:2]), output, max_months=1)
    resumed_run = backfill_matrix(make_feeds(days), output)
    assert resumed_run.report["written_months"] == ["2024-02", "2024-03"]
    assert_rows(resumed_run.rows.select("timeid"), [(day,) for day in days])
