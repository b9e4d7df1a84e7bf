"""Test feature matrix logic on synthetic rows whose results can be verified by hand."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from hangarcast.domain import Target
from hangarcast.jobs.matrix import build_matrix, load_text_matrix
from hangarcast.operators.matrix import (
    as_examples,
    build_feature_matrix,
    count_labels,
    matrix_as_of,
)
from hangarcast.sources.lake import Feeds
from hangarcast.sources.matrix_csv import read_matrix_csv
from tests.compare import assert_rows
from tests.lakes import (
    AIRCRAFT,
    DAY,
    event_row,
    file_name,
    flight_rows,
    reading_row,
    usage_row,
)


def start(offset_days, time_of_day=time.min):
    return datetime.combine(DAY + timedelta(days=offset_days), time_of_day)


@pytest.fixture
def label_after(make_lake):
    def compute_label(events, target=Target()):
        lake = make_lake(
            aircraft_utilization=[usage_row()],
            sensor_readings=flight_rows([60]),
            maintenance_events=events,
        )
        [row] = build_feature_matrix(lake.feeds(), target).collect()
        return row.label

    return compute_label


@pytest.mark.parametrize(
    ("events", "label"),
    [
        ([event_row(1, start(0))], "Maintenance"),
        ([event_row(1, start(7, time.max))], "Maintenance"),
        ([event_row(1, start(8))], "NonMaintenance"),
        ([event_row(1, start(-1, time.max))], "NonMaintenance"),
        ([], "NonMaintenance"),
        (
            [event_row(1, start(-3)), event_row(2, start(2)), event_row(2, start(2))],
            "Maintenance",
        ),
        ([event_row(1, start(1), aircraft="XY-DEF")], "NonMaintenance"),
        ([event_row(1, start(1), subsystem="03453")], "NonMaintenance"),
        ([event_row(1, start(1), kind="Revision")], "NonMaintenance"),
    ],
)
def test_label(label_after, events, label):
    assert label_after(events) == label


def test_target_is_configurable(label_after):
    revision_events = [event_row(1, start(10), subsystem="7100", kind="Revision")]
    assert (
        label_after(revision_events, Target("7100", ("Revision",), 10)) == "Maintenance"
    )
    assert (
        label_after(revision_events, Target("7100", ("Revision",), 9))
        == "NonMaintenance"
    )
    with pytest.raises(ValueError, match="horizon_days"):
        Target(horizon_days=-1)


def test_features(make_lake):
    next_day = DAY + timedelta(days=1)
    lake = make_lake(
        aircraft_utilization=[
            usage_row(hours=1.5, cycles="1.9", delay="2.9"),
            usage_row(hours=1.5, cycles="1.9", delay="2.9"),
            usage_row(hours=9.0, delay=None),
            usage_row(day=next_day),
        ],
        sensor_readings=[
            *flight_rows([1, "x", 3]),
            reading_row(file_name(flight=2), 1, "not a time", 10),
            reading_row(file_name(flight=2), 2, DAY, "ERR"),
            reading_row(file_name(flight=2), 3, DAY - timedelta(days=1), ""),
            *flight_rows([99], aircraft="XY-DEF"),
        ],
    )
    assert_rows(
        build_feature_matrix(lake.feeds()),
        [(AIRCRAFT, DAY, 3.0, 2, 4, 6.0, "NonMaintenance")],
    )


def test_label_index_is_stable_when_maintenance_is_the_only_class(make_lake):
    lake = make_lake(
        aircraft_utilization=[usage_row()],
        sensor_readings=flight_rows([60]),
        maintenance_events=[event_row(1, start(0))],
    )
    counts_df = count_labels(build_feature_matrix(lake.feeds()))
    assert_rows(
        counts_df, [("Maintenance", 1, 1, 1, 1.0), ("NonMaintenance", 0, 0, 0, 0.0)]
    )


def test_as_of_label_requires_elapsed_horizon_and_recorded_event(make_lake):
    lake = make_lake(
        aircraft_utilization=[usage_row(loaded_at=start(1))],
        sensor_readings=[reading_row(file_name(), 1, landed_at=start(1))],
        maintenance_events=[event_row(1, start(3), recorded_at=start(9))],
    )

    def get_labels(as_of):
        return [row.label for row in matrix_as_of(lake.feeds(), as_of).collect()]

    assert get_labels(start(7, time.max)) == []
    assert get_labels(start(9)) == ["NonMaintenance"]
    assert get_labels(start(9, time(0, 0, 1))) == ["Maintenance"]


@pytest.mark.parametrize("lake_name", ["medium_lake", "wearing_lake"])
def test_split_is_70_30_and_depends_only_on_the_key(request, lake_name):
    feeds = request.getfixturevalue(lake_name).feeds()
    rows = as_examples(build_feature_matrix(feeds)).collect()
    for label in ("Maintenance", "NonMaintenance"):
        subsets = [row.subset for row in rows if row.label == label]
        assert (
            abs(subsets.count("train") - 0.7 * len(subsets))
            <= 2 * len(subsets) ** 0.5 + 1
        )

    filtered_usage_df = feeds.usage.filter(
        feeds.usage.timeid > date(2024, 1, 15)
    ).repartition(5)
    modified_feeds = Feeds(
        filtered_usage_df, feeds.readings.repartition(3), feeds.events.limit(0)
    )
    subset_by_key = {(row.aircraftid, row.timeid): row.subset for row in rows}
    rebuilt_rows = as_examples(build_feature_matrix(modified_feeds)).collect()
    assert rebuilt_rows and all(
        subset_by_key[row.aircraftid, row.timeid] == row.subset for row in rebuilt_rows
    )


def test_job_overwrites_output_and_writes_report(
    spark, small_lake, awkward_lake, output
):
    build_matrix(awkward_lake.feeds(), output)
    result = build_matrix(small_lake.feeds(), output)

    rows = result.rows.collect()
    for part_file in Path(output, "matrix_csv").glob("*.csv"):
        assert part_file.read_text().startswith("FH,FC,DM,SensorAVG,label\n")
    csv_rows = read_matrix_csv(spark, f"{output}/matrix_csv").collect()
    assert sorted(float(row.sensoravg) for row in csv_rows) == sorted(
        row.sensoravg for row in rows
    )
    assert len({row.row_id for row in csv_rows}) == len(rows)

    report = json.loads(Path(output, "report.json").read_text())
    assert sum(report["rows_per_label"].values()) == len(rows)
    assert len(report["examples"]) == 10


def test_rejects_csv_with_wrong_column_order(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "FC,FH,DM,SensorAVG,label\n1,2.5,0,60,Maintenance\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_matrix_csv(spark, str(tmp_path)).collect()


def test_unusable_rows_are_quarantined_with_raw_values(spark, make_lake, output):
    malformed_row = (2, "3,5", "1", "0", " 60 ", "Maintenance")
    lake = make_lake(
        training_matrix=[
            (1, " 2.5", "1.9", "-2.9", "6e1", "Maintenance"),
            malformed_row,
        ]
    )
    result = load_text_matrix(lake.text_matrix(), output)
    assert result.report == {"unusable_rows": 1}
    assert_rows(spark.read.parquet(f"{output}/quarantine"), [malformed_row])
    assert_rows(
        result.rows,
        [
            (1, 2.5, 1, -2, 60.0, 1, True, [2.5, 1.0, -2.0, 60.0]),
            (2, None, 1, 0, 60.0, 1, False, None),
        ],
    )
