"""Scalability tests covering physical plans, data skew and memory usage."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hangarcast.jobs.rescoring import merge_and_rescore
from hangarcast.jobs.sensor_files import ArchiveMerge, archive_table, merge_into_archive
from hangarcast.models.saved import load_models
from hangarcast.operators import deliveries
from hangarcast.operators.joins import salted_left_join
from hangarcast.operators.requests import (
    SMALL_REQUEST_LIMIT,
    RequestScope,
    get_requested_days,
    questions,
    get_requested_flights,
    score_requests,
)
from hangarcast.plans import (
    alerts,
    events,
    labels,
    matrix,
    models,
    sensor_files,
    sensors,
    trends,
)
from hangarcast.plans.requests import REQUESTED_FLIGHTS_SQL
from tests.compare import assert_matches_sql, assert_rows
from tests.lakes import (
    AIRCRAFT,
    ARRIVAL_TIME,
    DAY,
    file_name,
    flight_rows,
    request,
    decision_stump_rows,
)

ARCHIVE_QUERIES = [
    matrix.current_matrix,
    matrix.matrix_as_of,
    matrix.label_counts,
    alerts.alert_cooldown,
    alerts.alert_explanations,
    alerts.event_warning_lead,
    alerts.inspection_yield,
    alerts.model_backtest_weekly,
    models.leaf_calibration,
    models.model_comparison,
    sensors.approx_active_fleet,
    sensors.flight_signal_faults,
    sensors.recorder_outages,
    sensors.source_lateness,
    sensors.train_score_skew,
    trends.rolling_features,
    trends.sensor_before_event,
    trends.sensor_health_index,
]
NON_ARCHIVE_QUERIES = [
    events.repair_survival,
    labels.days_to_next_event,
    labels.label_rates_by_subsystem,
    models.risk_threshold_curve,
    models.tree_pruning,
]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_last_write_memory(spark, n_rows):
    """Return the peak execution memory, in bytes, of the latest stage that wrote `n_rows` rows."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    latest_stages = (stages.apply(index) for index in range(stages.size()))
    return next(
        s.peakExecutionMemory() for s in latest_stages if s.outputRecords() == n_rows
    )


def generate_readings(spark, n_lines):
    """Generate interleaved readings for two flights in different months, in a single partition."""
    file_names = F.array(F.lit(file_name()), F.lit("100224" + file_name()[6:]))
    return spark.range(n_lines, numPartitions=1).select(
        file_names[(F.col("id") % 2).cast("int")].alias("file_name"),
        (F.col("id") + 1).alias("line_no"),
        F.lit("2024-01-10 10:00:00").alias("date_text"),
        F.lit("s" * 1000).alias("series"),
        F.lit("60").alias("value_text"),
        F.lit(str(ARRIVAL_TIME)).cast("timestamp_ntz").alias("landed_at"),
    )


@pytest.mark.parametrize("query", ARCHIVE_QUERIES + NON_ARCHIVE_QUERIES)
def test_plan_avoids_extra_archive_scans_cross_joins_and_python_execution(
    small_lake, plan_of, query
):
    plan = plan_of(query(small_lake.spark, small_lake.folder))
    assert len(find_file_scans(plan, "sensor_readings")) == (query in ARCHIVE_QUERIES)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD", plan
    )


def test_matrix_prunes_scans_and_joins_without_extra_shuffles(small_lake, plan_of):
    plan = plan_of(matrix.current_matrix(small_lake.spark, small_lake.folder))
    [readings_scan], [events_scan] = find_file_scans(
        plan, "sensor_readings"
    ), find_file_scans(plan, "maintenance_events")
    assert "series" not in readings_scan and "landed_at" not in readings_scan
    assert "EqualTo(subsystem,3453)" in events_scan and "In(kind" in events_scan
    # Shuffles: readings by flight, then day (2); usage by day (1); events by day, then lookback day (2).
    assert plan.count("Exchange") == 5
    assert "SortAggregate" not in plan


def test_daily_top_n_limit_is_applied_before_shuffle(small_lake, plan_of):
    plan = plan_of(alerts.riskiest_aircraft_daily(small_lake.spark, small_lake.folder))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_scoring_with_small_model_store_avoids_shuffle(small_lake, plan_of):
    plan = plan_of(models.saved_model_predictions(small_lake.spark, small_lake.folder))
    assert "Exchange" not in plan


@pytest.fixture
def plan_for_requests(make_lake, plan_of):
    def get_scoring_plan(requests):
        lake = make_lake(
            prediction_requests=requests, model_nodes=decision_stump_rows()
        )
        saved_models = load_models(lake.model_nodes())
        return plan_of(
            score_requests(lake.requests(), lake.usage(), lake.readings(), saved_models)
        )

    return get_scoring_plan


def test_many_requests_for_one_day_push_down_date_filter(plan_for_requests):
    plan = plan_for_requests(
        [request(request_id) for request_id in range(3 * SMALL_REQUEST_LIMIT)]
    )
    assert (
        "StringStartsWith(file_name,100124)"
        in find_file_scans(plan, "sensor_readings")[0]
    )
    assert (
        "EqualTo(timeid,2024-01-10)" in find_file_scans(plan, "aircraft_utilization")[0]
    )


def test_requests_for_many_days_use_inset_filter(plan_for_requests):
    plan = plan_for_requests([request(day, f"{day:02}-01-24") for day in range(1, 32)])
    [readings_scan] = find_file_scans(plan, "sensor_readings")
    assert "INSET" in readings_scan and "StartsWith" not in readings_scan


def test_salted_join_distributes_hot_key(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3900, 0, id) AS key")
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(skewed_df, lookup_df, ["key"], "id")
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
    assert largest_task_share(joined_df.where("value IS NOT NULL")) < 0.5


def test_long_file_is_distributed_across_partitions(make_lake):
    csv_text = "date;value\n" + "2024-01-10 10:00:00;60\n" * 100_000
    lake = make_lake(sensor_files=[(file_name(), ARRIVAL_TIME, csv_text)])
    lines_df = deliveries.latest_lines(lake.deliveries())
    assert tuple(lines_df.agg(F.count("*"), F.max("line_no")).first()) == (
        100_000,
        100_000,
    )
    assert largest_task_share(lines_df) < 0.5


def test_archive_write_memory_does_not_grow_with_row_count(spark, empty_lake, tmp_path):
    def measure_write_memory(n_lines):
        output = str(tmp_path / str(n_lines))
        ArchiveMerge(
            empty_lake.deliveries(), output, generate_readings(spark, n_lines)
        ).apply()
        assert archive_table(spark, output).read(["2024-02"]).count() == n_lines // 2
        return get_last_write_memory(spark, n_lines)

    assert measure_write_memory(100_002) <= measure_write_memory(102)


def test_rescoring_does_not_buffer_archive_in_memory(spark, make_lake, output):
    lake = make_lake(model_nodes=decision_stump_rows())
    n_lines = 100_004
    inputs = (lake.deliveries(), lake.usage(), lake.model_nodes())
    merge_and_rescore(*inputs, output, start_from=generate_readings(spark, n_lines))
    assert get_last_write_memory(spark, n_lines) < 1000 * n_lines


def test_non_broadcast_merge_scales_task_count_with_archive_size(
    spark, make_lake, output, monkeypatch
):
    monkeypatch.setattr("hangarcast.operators.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr("hangarcast.operators.joins.SORTED_ROWS", 20, raising=False)
    lines = [
        (file_name(flight=flight_no), 1, None, "s", "1", ARRIVAL_TIME)
        for flight_no in range(400)
    ]
    corrected_file = (
        file_name(flight=7),
        ARRIVAL_TIME + timedelta(hours=1),
        "date;value\n;2\n;4",
    )
    lake = make_lake(sensor_readings=lines, sensor_files=[corrected_file])
    result = merge_into_archive(lake.deliveries(), output, start_from=lake.readings())
    assert_matches_sql(result.rows, lake.folder, sensor_files.SENSOR_ARCHIVE_MERGE_SQL)
    rows_per_task_df = (
        archive_table(spark, output).read().groupBy("_metadata.file_path").count()
    )
    assert rows_per_task_df.agg(F.max("count")).first()[0] <= 40


def test_long_and_short_files_are_parsed_consistently(spark, awkward_lake, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK_LINES", 3)
    for query, sql in (
        (sensor_files.sensor_folder_ingest, sensor_files.SENSOR_FOLDER_INGEST_SQL),
        (sensor_files.sensor_file_quality, sensor_files.SENSOR_FILE_QUALITY_SQL),
    ):
        assert_matches_sql(query(spark, awkward_lake.folder), awkward_lake.folder, sql)


@pytest.mark.parametrize(
    "step", [deliveries.latest_lines, deliveries.delivery_summaries]
)
def test_file_text_is_scanned_once(small_lake, plan_of, step):
    plan = plan_of(step(small_lake.deliveries()))
    assert (
        sum("csv_text" in scan for scan in find_file_scans(plan, "sensor_files")) == 1
    )
    assert "SortAggregate" not in plan


def test_large_request_batch_parses_only_requested_files(make_lake, plan_for_requests):
    days = [DAY + timedelta(days=offset) for offset in range(2 * SMALL_REQUEST_LIMIT)]
    requests = [
        request(request_id, f"{day:%d-%m-%y}") for request_id, day in enumerate(days)
    ]
    unrequested_rows = flight_rows([1, 2], aircraft="ZZ-ZZZ")
    lake = make_lake(
        prediction_requests=requests,
        sensor_readings=flight_rows([3]) + unrequested_rows,
    )
    scope = RequestScope(get_requested_days(questions(lake.requests())))
    assert_rows(scope.files(lake.readings()), flight_rows([3], aircraft=AIRCRAFT))
    assert not find_file_scans(plan_for_requests(requests), "prediction_requests")


def test_requested_flights_match_sql_without_broadcast(
    awkward_lake, monkeypatch, plan_of
):
    monkeypatch.setattr("hangarcast.operators.requests.BROADCAST_ROWS", 0)
    flights_df = get_requested_flights(awkward_lake.requests(), awkward_lake.readings())
    assert "Broadcast" not in plan_of(flights_df)
    assert_matches_sql(flights_df, awkward_lake.folder, REQUESTED_FLIGHTS_SQL)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_large_model_store_avoids_skew_on_single_model(
    spark, make_lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("hangarcast.operators.joins.BROADCAST_ROWS", broadcast_rows)
    saved_models = load_models(
        make_lake(model_nodes=decision_stump_rows()).model_nodes(), inline_limit=0
    )
    feature_exprs = ("1.0 AS fh", "1 AS fc", "0 AS dm", "id AS sensoravg")
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "'model' AS model_name", *feature_exprs
    )
    assert largest_task_share(saved_models.mark_saved(df).where("is_saved")) < 0.5
    assert largest_task_share(saved_models.predict(df).where("prediction = 1")) < 0.5
