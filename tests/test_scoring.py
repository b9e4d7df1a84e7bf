"""Tests for scoring prediction requests and persisting fleet scores, using synthetic requests."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hangarcast.jobs.scoring import (
    RequestRejectedError,
    answer_requests,
    classify,
    score_fleet,
)
from hangarcast.models.saved import load_models
from hangarcast.operators.requests import SMALL_REQUEST_LIMIT, score_requests
from hangarcast.plans.alerts import FLEET_SCORES_SQL
from hangarcast.plans.requests import SCORE_REQUESTS_SQL
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import (
    AIRCRAFT,
    DAY,
    file_name,
    reading_row,
    request,
    decision_stump_rows,
    usage_row,
)

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture(scope="module")
def lake(make_lake):
    """Build a lake with one flight whose reading is dated a day after the date in its file name."""
    return make_lake(
        aircraft_utilization=[usage_row(), usage_row(day=NEXT_DAY)],
        sensor_readings=[reading_row(file_name(DAY), 1, NEXT_DAY, 61)],
        model_nodes=[
            *decision_stump_rows(),
            *decision_stump_rows("lenient", threshold=61.0),
        ],
        prediction_requests=[
            request(1),
            request(1),
            request(2, "31-02-24"),
            request(3, model="x"),
        ],
    )


def classify_from_lake(lake, aircraft, day_text, model="model"):
    return classify(
        aircraft, day_text, lake.usage(), lake.readings(), lake.model_nodes(), model
    )


def test_classifies_single_request(lake):
    assert classify_from_lake(lake, AIRCRAFT, "10-01-24").verdict == "Maintenance"
    assert (
        classify_from_lake(lake, AIRCRAFT, "10-01-24", "lenient").verdict
        == "NonMaintenance"
    )


@pytest.mark.parametrize(
    ("aircraft", "day_text", "model", "reason"),
    [
        (AIRCRAFT, "1-2-24", "retired", "no_model"),
        (None, "1-2-24", "model", "bad_date"),
        ("x' OR '1'='1", "10-01-24", "model", "no_usage"),
        (AIRCRAFT, "11-01-24", "model", "no_sensor"),
    ],
)
def test_rejected_request_reports_first_failed_check(
    lake, aircraft, day_text, model, reason
):
    with pytest.raises(RequestRejectedError) as exc_info:
        classify_from_lake(lake, aircraft, day_text, model)
    assert exc_info.value.reason == reason


def test_rejected_requests_are_partitioned_by_status(spark, lake, output):
    inputs = (lake.requests(), lake.usage(), lake.readings(), lake.model_nodes())
    counts = answer_requests(*inputs, output).report["requests_per_status"]
    assert counts == {
        "ok": 1,
        "no_model": 1,
        "bad_date": 1,
        "no_usage": 0,
        "no_sensor": 0,
    }
    bad_date_df = spark.read.parquet(f"{output}/answers/status=bad_date")
    assert_rows(bad_date_df.select("request_id"), [(2,)])


def test_scan_pruning_does_not_change_results(awkward_lake):
    lake, predicate = awkward_lake, "request_id < 60"
    requests_df = lake.requests().filter(predicate)
    assert requests_df.count() <= SMALL_REQUEST_LIMIT
    models = load_models(lake.model_nodes())
    responses_df = score_requests(requests_df, lake.usage(), lake.readings(), models)
    assert_matches_sql(
        responses_df, lake.folder, f"FROM ({SCORE_REQUESTS_SQL}) WHERE {predicate}"
    )


def test_overlapping_scoring_runs_match_full_run(small_lake, output):
    lake, day_col = small_lake, F.col("timeid")
    for date_filter in (day_col < date(2024, 2, 10), day_col > date(2024, 1, 20)):
        scores_df = score_fleet(
            lake.usage().filter(date_filter),
            lake.readings(),
            lake.model_nodes(),
            output,
        )
    assert_matches_sql(scores_df, lake.folder, FLEET_SCORES_SQL)
