"""Check that streaming results match batch results regardless of micro-batching or restarts."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hangarcast.jobs.history import FeedHistory
from hangarcast.jobs.incremental import IncrementalMatrix
from hangarcast.jobs.scoring import publish_request_features
from hangarcast.jobs.sensor_files import quarantine_table
from hangarcast.models.saved import load_models
from hangarcast.models.store import ModelStore
from hangarcast.operators.deliveries import NO_LINES_STATUSES, find_invalid_deliveries
from hangarcast.operators.matrix import matrix_as_of
from hangarcast.operators.requests import ANSWER_COLUMNS, questions
from hangarcast.plans import streams
from hangarcast.plans.matrix import FEATURE_MATRIX_SQL
from hangarcast.plans.requests import SCORE_REQUESTS_SQL
from hangarcast.plans.sensors import SENSOR_DAILY_SQL
from hangarcast.sources.lake import Feeds, Lake
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming import batches
from hangarcast.streaming.answers import (
    get_response_log,
    create_requested_model_selector,
    start_request_scoring,
)
from hangarcast.streaming.fleet_status import get_fleet_status_table, start_fleet_status
from hangarcast.streaming.inputs import replay_table, read_table_stream
from hangarcast.streaming.landing import get_flights_table, start_file_ingest
from hangarcast.streaming.matrix import start_matrix
from hangarcast.streaming.outcomes import get_outcomes_table, start_outcomes
from hangarcast.streaming.retraining import MonthlyRetraining
from hangarcast.streaming.sensor_days import get_sensor_days_table, start_sensor_days
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import (
    AIRCRAFT,
    DAY,
    generate_edge_case_tables,
    file_name,
    flight_rows,
    reading_row,
    request,
    decision_stump_rows,
    usage_row,
    write_rows,
)


class IncrementalLake:
    """A test data lake whose tables are appended to one file at a time."""

    def __init__(self, spark, folder):
        self.lake = Lake(spark, str(folder))

    def deliver(self, table_name, rows):
        folder = Path(self.lake.path(table_name))
        write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", table_name, rows)

    def watch(self, table_name):
        return read_table_stream(self.lake, table_name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return IncrementalLake(spark, tmp_path / "inbox")


@pytest.fixture
def run_with_a_crash(inbox, monkeypatch):
    """Stream shuffled tables in three batches, failing the second between write and commit."""

    class FailingScratch(Scratch):
        def __exit__(self, *_):
            raise OSError("stopped before the commit")

    def run(start_query, *table_names):
        tables = generate_edge_case_tables()
        for batch_index in range(3):
            for table_name in table_names:
                inbox.deliver(table_name, tables[table_name][batch_index::3])
            if batch_index != 1:
                start_query(*map(inbox.watch, table_names)).awaitTermination()
                continue
            with monkeypatch.context() as patch:
                patch.setattr(batches, "Scratch", FailingScratch)
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    start_query(*map(inbox.watch, table_names)).awaitTermination()

    return run


def test_daily_sensor_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    run_with_a_crash(
        lambda readings: start_sensor_days(readings, output), "sensor_readings"
    )
    sensor_daily = get_sensor_days_table(spark, output).read()
    assert_matches_sql(sensor_daily, awkward_lake.folder, SENSOR_DAILY_SQL)


def test_feature_matrix_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    table_names = ("aircraft_utilization", "sensor_readings", "maintenance_events")
    run_with_a_crash(lambda *feeds: start_matrix(Feeds(*feeds), output), *table_names)
    matrix = IncrementalMatrix(spark, output).table.read()
    assert_matches_sql(matrix, awkward_lake.folder, FEATURE_MATRIX_SQL)


def test_file_ingest_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    run_with_a_crash(
        lambda deliveries: start_file_ingest(deliveries, output), "sensor_files"
    )
    flights = get_flights_table(spark, output).read()
    assert_matches_sql(flights, awkward_lake.folder, streams.LATEST_FLIGHTS_SQL)
    invalid_rows = find_invalid_deliveries(
        awkward_lake.deliveries(), NO_LINES_STATUSES
    ).collect()
    assert_rows(quarantine_table(spark, output).read(), invalid_rows)


def test_outcomes_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    table_names = ("prediction_requests", "maintenance_events")
    run_with_a_crash(
        lambda requests, events: start_outcomes(requests, events, output), *table_names
    )
    outcomes = get_outcomes_table(spark, output).read().drop("aircraftid")
    assert_matches_sql(outcomes, awkward_lake.folder, streams.REQUEST_OUTCOMES_SQL)


def test_request_scoring_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    features = publish_request_features(
        awkward_lake.usage(), awkward_lake.readings(), output
    )
    model_selector = create_requested_model_selector(awkward_lake.model_nodes())
    run_with_a_crash(
        lambda requests: start_request_scoring(
            requests, features, model_selector, output
        ),
        "prediction_requests",
    )
    responses = get_response_log(spark, output).read().select(ANSWER_COLUMNS)
    assert_matches_sql(responses, awkward_lake.folder, SCORE_REQUESTS_SQL)


def test_fleet_status_stream_recovers_from_crash(
    spark, run_with_a_crash, awkward_lake, output
):
    static_inputs = (awkward_lake.usage(), awkward_lake.model_nodes())
    run_with_a_crash(
        lambda readings: start_fleet_status(readings, *static_inputs, output),
        "sensor_readings",
    )
    fleet_status = get_fleet_status_table(spark, output).read()
    assert_matches_sql(fleet_status, awkward_lake.folder, streams.FLEET_STATUS_SQL)


def test_fleet_status_updates_per_batch_and_falls_back_when_day_is_retracted(
    spark, make_lake, inbox, output
):
    earlier_day = DAY - timedelta(days=90)
    day_without_usage = DAY + timedelta(days=1)
    lake = make_lake(
        aircraft_utilization=[usage_row(), usage_row(earlier_day)],
        model_nodes=decision_stump_rows(),
    )
    inbox.deliver("sensor_readings", [reading_row(file_name(), 5, DAY, 70)])
    inputs = (inbox.watch("sensor_readings"), lake.usage(), lake.model_nodes())
    query = start_fleet_status(*inputs, output, interval="1 second")

    def ingest_and_get_status(readings):
        inbox.deliver("sensor_readings", readings)
        query.processAllAvailable()
        return [
            tuple(row) for row in get_fleet_status_table(spark, output).read().collect()
        ]

    try:
        late_flight = [reading_row(file_name(earlier_day), 5, earlier_day, 50)]
        assert ingest_and_get_status(late_flight) == [(AIRCRAFT, DAY, 70.0, 0.9, 1, 1)]
        redated_flight = [reading_row(file_name(), 1, day_without_usage)]
        assert ingest_and_get_status(redated_flight) == [
            (AIRCRAFT, earlier_day, 50.0, 0.1, 0, 0)
        ]
        assert (
            ingest_and_get_status(
                [reading_row(file_name(earlier_day), 1, day_without_usage)]
            )
            == []
        )
    finally:
        query.stop()


def test_monthly_retraining_uses_point_in_time_data(
    spark, run_with_a_crash, awkward_lake, output
):
    lake = awkward_lake
    model_store = ModelStore(spark, output)
    features = publish_request_features(lake.usage(), lake.readings(), output)
    get_matrix_as_of = FeedHistory.store(lake.feeds(), output).matrix_as_of
    retraining = MonthlyRetraining(
        get_matrix_as_of, lake.model_nodes(), model_store, min_training_rows=20
    )
    run_with_a_crash(
        lambda requests: start_request_scoring(requests, features, retraining, output),
        "prediction_requests",
    )
    responses = get_response_log(spark, output).read()
    unaffected_columns = "request_id, status, fh, fc, dm, sensoravg"
    expected_sql = f"SELECT {unaffected_columns} FROM ({SCORE_REQUESTS_SQL})"
    assert_matches_sql(
        responses.select(unaffected_columns.split(", ")), lake.folder, expected_sql
    )

    default_model_responses = responses.filter("model_name LIKE 'model%'")
    models_by_month = default_model_responses.select(
        F.month("requested_at"), "model_name"
    ).distinct()
    assert_rows(
        models_by_month,
        [(1, "model"), (2, "model"), (3, "model@2024-03"), (4, "model@2024-04")],
    )
    for month in (3, 4):
        label_counts = (
            matrix_as_of(lake.feeds(), datetime(2024, month, 1))
            .groupBy("label")
            .count()
        )
        root = (
            model_store.load(f"model@2024-0{month}").nodes.filter("node_no = 1").first()
        )
        assert_rows(label_counts, zip(("Maintenance", "NonMaintenance"), root[-2:]))

    scored_requests = responses.filter("status = 'ok'").withColumnRenamed(
        "prediction", "served"
    )
    models = load_models(lake.model_nodes().union(model_store.nodes()))
    assert models.predict(scored_requests).filter("NOT prediction <=> served").isEmpty()


def test_retraining_query_returns_one_response_per_request(
    spark, small_lake, empty_lake
):
    responses = streams.stream_score_with_retraining(spark, small_lake.folder)
    assert (
        responses.count()
        == small_lake.requests().select("request_id").distinct().count()
    )
    assert not responses.filter("model_name LIKE 'model@%' AND status = 'ok'").isEmpty()
    assert streams.stream_score_with_retraining(spark, empty_lake.folder).isEmpty()


def test_replay_uses_multiple_batches_and_preserves_session_config(
    spark, make_lake, output
):
    original_config = spark.conf.getAll
    lake = make_lake(sensor_readings=flight_rows(range(100)))
    query = start_sensor_days(replay_table(lake, "sensor_readings"), output)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 100
    assert spark.conf.getAll == original_config


def test_resumed_stream_reads_file_modified_sixty_days_ago(spark, inbox, output):
    for file_index, age in enumerate([timedelta(0), timedelta(days=60)]):
        inbox.deliver(
            "sensor_readings", flight_rows([10 * file_index], number=file_index)
        )
        mtime = time.time() - age.total_seconds()
        os.utime(
            Path(inbox.lake.path("sensor_readings"), f"{file_index}.parquet"),
            (mtime, mtime),
        )
        start_sensor_days(inbox.watch("sensor_readings"), output).awaitTermination()
    assert_rows(
        get_sensor_days_table(spark, output).read().select("sensoravg"), [(5.0,)]
    )


def test_pinned_model_version_resolves_consistently_across_batches(
    spark, make_lake, output
):
    lake = make_lake(
        aircraft_utilization=[usage_row()], sensor_readings=flight_rows([60])
    )
    get_matrix_as_of = FeedHistory.store(lake.feeds(), output).matrix_as_of
    retraining = MonthlyRetraining(
        get_matrix_as_of, lake.model_nodes(), ModelStore(spark, output)
    )
    april_ts = datetime(2024, 4, 2)
    may_ts = datetime(2024, 5, 2)
    pinned_requests = [
        request(n, model=f"model@2024-0{n}", asked_at=april_ts) for n in (3, 5)
    ]
    for extra_requests, extra_months in (
        ([], []),
        ([request(0, asked_at=may_ts)], ["2024-05"]),
    ):
        batch = questions(
            make_lake(prediction_requests=pinned_requests + extra_requests).requests()
        )
        resolved_requests, models = retraining(batch, ["2024-04", *extra_months])
        actual = models.mark_saved(resolved_requests).select("request_id", "is_saved")
        assert_rows(actual, [(3, True), (5, False), *[(0, True)] * len(extra_requests)])
