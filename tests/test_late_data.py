"""Test that late and corrected data updates stored scores but never affects earlier responses."""

from datetime import timedelta

import pytest

from hangarcast.jobs.rescoring import merge_and_rescore
from hangarcast.jobs.scoring import scores_table
from hangarcast.jobs.sensor_files import ArchiveMerge, archive_table
from hangarcast.plans.requests import late_answer_changes
from tests.compare import assert_rows
from tests.lakes import (
    ARRIVAL_TIME,
    DAY,
    file_name,
    flight_rows,
    reading_row,
    request,
    decision_stump_rows,
    usage_row,
)

NEXT_DAY = DAY + timedelta(days=1)
THIRD_DAY = DAY + timedelta(days=2)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def corrected_lake(make_lake):
    """Build a lake correcting the value of one of a day's two flights and the date of another day's only flight."""
    return make_lake(
        aircraft_utilization=[usage_row(day) for day in (DAY, NEXT_DAY, THIRD_DAY)],
        sensor_readings=[
            *flight_rows([50]),
            *flight_rows([50], number=2),
            *flight_rows([40], NEXT_DAY),
        ],
        sensor_files=[
            (
                file_name(flight=2),
                ARRIVAL_TIME + HOUR,
                f"date;value\n{DAY} 10:00:00;90",
            ),
            (
                file_name(NEXT_DAY),
                ARRIVAL_TIME + HOUR,
                f"date;value\n{THIRD_DAY} 10:00:00;40",
            ),
        ],
        model_nodes=decision_stump_rows(),
    )


def rescore(lake, output):
    inputs = (lake.deliveries(), lake.usage(), lake.model_nodes())
    return merge_and_rescore(*inputs, output, start_from=lake.readings()).rows


def assert_corrected(spark, output):
    scores_df = (
        scores_table(spark, output).read().select("timeid", "sensoravg", "prediction")
    )
    assert_rows(scores_df, [(DAY, 70.0, 1), (THIRD_DAY, 40.0, 0)])
    values_df = archive_table(spark, output).read().select("value_text")
    assert_rows(values_df, [("50",), ("90",), ("40",)])


def test_corrections_rescore_affected_days_exactly_once(spark, corrected_lake, output):
    assert_rows(
        rescore(corrected_lake, output).drop("aircraftid"),
        [
            (DAY, "rescored", 70.0, 0.9, 1, 50.0, 0),
            (NEXT_DAY, "deleted", None, None, None, 40.0, 0),
            (THIRD_DAY, "inserted", 40.0, 0.1, 0, None, None),
        ],
    )
    assert rescore(corrected_lake, output).isEmpty()
    assert_corrected(spark, output)
    assert spark.read.parquet(f"{output}/score_changes").count() == 3


def test_interrupted_rescoring_completes_on_next_run(
    spark, corrected_lake, output, monkeypatch
):
    def fail_merge(merge):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ArchiveMerge, "apply", fail_merge)
        rescore(corrected_lake, output)
    rescore(corrected_lake, output)
    assert_corrected(spark, output)


def test_request_uses_only_data_landed_strictly_before_request_time(spark, make_lake):
    late_reading = reading_row(
        file_name(), 2, value=90, landed_at=ARRIVAL_TIME + 2 * HOUR
    )
    lake = make_lake(
        aircraft_utilization=[usage_row()],
        sensor_readings=[
            reading_row(file_name(), 1, value=50, landed_at=ARRIVAL_TIME + HOUR),
            late_reading,
        ],
        prediction_requests=[
            *(
                request(hours, asked_at=ARRIVAL_TIME + hours * HOUR)
                for hours in range(4)
            ),
            request(4, "31-02-24"),
        ],
        model_nodes=decision_stump_rows(),
    )
    changes_df = late_answer_changes(spark, lake.folder)
    assert_rows(
        changes_df.select("request_id", "status_then", "sensoravg", "outcome"),
        [
            (0, "no_usage", None, "newly_answerable"),
            (1, "no_sensor", None, "newly_answerable"),
            (2, "ok", 50.0, "overturned"),
            (3, "ok", 70.0, "upheld"),
            (4, "bad_date", None, "rejected"),
        ],
    )
