"""Tests for sensor ingestion and archiving, using valid and malformed synthetic CSV files on disk."""

import os
from datetime import datetime

import pytest

from hangarcast.jobs.matrix import build_matrix_from_folder
from hangarcast.jobs.sensor_files import (
    archive_table,
    validate_deliveries,
    ingest_folder,
    merge_into_archive,
    quarantine_table,
)
from hangarcast.operators.deliveries import LONG_FILE_BYTES, latest_lines
from hangarcast.plans.sensor_files import SENSOR_ARCHIVE_MERGE_SQL
from hangarcast.sources.sensor_folder import read_sensor_folder
from hangarcast.streaming.landing import get_flights_table, start_folder_ingest
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import AIRCRAFT, ARRIVAL_TIME, DAY, file_name, usage_row

TIME = "2024-01-10 10:00:00"
FILES = {
    file_name(flight=1): f"date;series;value\n{TIME}.5;s;1\n\n{TIME};s;3\nlater;s\n",
    file_name(flight=2): f"VALUE;status;Date\r\n10;fine;{TIME};surplus\r\n",
    file_name(flight=3): "date;series;value\n",
    file_name(flight=4): f"time;value\n{TIME};99\n",
    file_name(flight=5): f"date;value\n{TIME};ERR",
    "50% of a name+ü.csv": "",
    "100% of a name+ü.csv": "date;value\nsoon;1",
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, (86_400, 86_400))
    return folder


def test_read_sensor_folder_returns_one_delivery_per_file(spark, configure, landing):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    expected = [
        (name, datetime(1970, 1, 2), text, len(text)) for name, text in FILES.items()
    ]
    nested_folder = landing / "a" / "b" / "c" / "d"
    nested_folder.mkdir(parents=True)
    for name in ("deep.csv", ".hidden"):
        (nested_folder / name).touch()
        os.utime(nested_folder / name, (0, 0))
    expected.append(("deep.csv", datetime(1970, 1, 1), "", 0))
    assert_rows(read_sensor_folder(spark, str(landing)), expected)


def test_file_name_filter_skips_reading_other_files(spark, landing):
    target_file = file_name(flight=2)
    lines_df = latest_lines(read_sensor_folder(spark, str(landing)))
    (landing / file_name(flight=1)).unlink()
    assert_rows(
        lines_df.filter(lines_df.file_name.startswith(target_file)).select(
            "value_text"
        ),
        [("10",)],
    )


def test_ingest_resolves_columns_from_each_file_header(spark, landing, output):
    result = ingest_folder(spark, str(landing), output)
    timestamp = datetime.fromisoformat(TIME)
    assert_rows(
        result.rows,
        [
            (file_name(flight=1), 1, AIRCRAFT, timestamp, 1.0),
            (file_name(flight=1), 2, AIRCRAFT, timestamp, 3.0),
            (file_name(flight=1), 3, AIRCRAFT, None, None),
            (file_name(flight=2), 1, AIRCRAFT, timestamp, 10.0),
            (file_name(flight=5), 1, AIRCRAFT, timestamp, None),
            ("100% of a name+ü.csv", 1, "", None, 1.0),
        ],
    )
    assert result.report == {
        "lines": 6,
        "unreadable_times": 2,
        "unreadable_values": 2,
        "quarantined_files": {"empty": 1, "bad_header": 1},
    }


@pytest.mark.parametrize("long_file_bytes", [LONG_FILE_BYTES, 40])
def test_matrix_from_folder_uses_corrected_file(
    make_lake, landing, output, monkeypatch, long_file_bytes
):
    monkeypatch.setattr(
        "hangarcast.operators.deliveries.LONG_FILE_BYTES", long_file_bytes
    )
    (landing / "corrections").mkdir()
    (landing / "corrections" / file_name(flight=2)).write_text(
        f"date;value\n{TIME};20\n"
    )
    lake = make_lake(aircraft_utilization=[usage_row()])
    result = build_matrix_from_folder(lake.usage(), str(landing), lake.events(), output)
    assert_rows(result.rows, [(AIRCRAFT, DAY, 1.0, 1, 0, 11.0, "NonMaintenance")])
    reasons = ("empty", "bad_header", "header_only", "no_time", "no_value")
    assert result.report["files_without_flight"] == dict.fromkeys(reasons, 1)


def test_streaming_ingest_handles_corrected_empty_and_backdated_files(
    spark, landing, output
):
    def ingest_and_read_flights():
        start_folder_ingest(spark, str(landing), output).awaitTermination()
        return (
            get_flights_table(spark, output).read().select("file_name", "flight_mean")
        )

    expected = dict.fromkeys(FILES) | {
        file_name(flight=1): 2.0,
        file_name(flight=2): 10.0,
    }
    expected["100% of a name+ü.csv"] = 1.0
    assert_rows(ingest_and_read_flights(), expected.items())

    changes = {
        file_name(flight=1): 99.0,
        file_name(flight=6): None,
        file_name(flight=7): 7.0,
    }
    for name, value in changes.items():
        (landing / name).write_text(f"date;value\n{TIME};{value}" if value else "")
    os.utime(landing / file_name(flight=7), (0, 0))
    assert_rows(ingest_and_read_flights(), (expected | changes).items())
    assert (
        quarantine_table(spark, output).read().filter("status = 'empty'").count() == 2
    )


def test_quarantined_files_match_validation_failures(spark, awkward_lake, output):
    invalid_df = validate_deliveries(awkward_lake.deliveries(), output).rows.filter(
        "status != 'ok'"
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "status"
    )
    assert_rows(quarantined_df, invalid_df.select("file_name", "status").collect())


def test_in_place_archive_merge_is_idempotent(spark, awkward_lake, output):
    deliveries_df = awkward_lake.deliveries()
    readings_df = awkward_lake.readings()
    merge_into_archive(deliveries_df.limit(0), output, start_from=readings_df)
    result = merge_into_archive(deliveries_df, output)
    assert_matches_sql(result.rows, awkward_lake.folder, SENSOR_ARCHIVE_MERGE_SQL)
    assert result.report["inserted"] and result.report["replaced"]

    archived_rows = archive_table(spark, output).read().collect()
    rerun_result = merge_into_archive(deliveries_df, output, start_from=readings_df)
    assert rerun_result.report["inserted"] == rerun_result.report["replaced"] == 0
    assert_rows(archive_table(spark, output).read(), archived_rows)


def test_archive_quarantine_persists_across_merges(spark, make_lake, output):
    invalid_files = [
        (file_name(flight=flight_no), ARRIVAL_TIME, "date;value")
        for flight_no in (1, 2)
    ]
    for delivery in (invalid_files[0], invalid_files[1], invalid_files[1]):
        merge_into_archive(make_lake(sensor_files=[delivery]).deliveries(), output)
    assert_rows(quarantine_table(spark, output).read().drop("status"), invalid_files)
