"""End-to-end pipeline: build the feature matrix, train a decision tree and score requests."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_MODEL, DEFAULT_TARGET, OK, Target
from hangarcast.jobs.matrix import write_matrix
from hangarcast.jobs.result import JobResult, finish_job
from hangarcast.jobs.scoring import create_single_request, write_responses
from hangarcast.jobs.training import ValidatedTree
from hangarcast.models.fitting import DEFAULT_SETTINGS, TreeSettings
from hangarcast.models.saved import load_models, build_saved_models
from hangarcast.models.store import ModelStore
from hangarcast.operators.deliveries import latest_lines
from hangarcast.operators.flights import compute_flight_means, aggregate_sensor_daily
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import as_examples, join_daily_features
from hangarcast.operators.requests import (
    ANSWER_COLUMNS,
    REJECT_REASONS,
    answer,
    questions,
    build_request_features,
)
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.lake import Feeds
from hangarcast.sources.sensor_folder import read_sensor_folder
from hangarcast.sources.storage import write_table


def run_pipeline(
    feeds: Feeds,
    requests: DataFrame,
    output: str,
    target: Target = DEFAULT_TARGET,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Score every request with a newly trained tree, ignoring the request's ``model_name``.

    Training and scoring share the daily usage and flight tables, so raw data is read once. The
    output directory holds both tables, the matrix and the responses, and serves as a model store.
    If the training set is empty, the previously saved model is retained and used for scoring.
    """
    result = _run_stages(feeds, requests, output, target, settings)
    return finish_job(result.answers, output, **result.report)


def run_pipeline_for_day(
    usage: DataFrame,
    sensors: DataFrame | str,
    events: DataFrame,
    aircraft: str,
    date_text: str,
    output: str,
    target: Target = DEFAULT_TARGET,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Run the pipeline for one request. ``sensors`` is archived readings or a CSV directory.

    Returns a single row with the response, the feature bounds of the matching leaf and the tree's
    validation metrics, or no rows if the train or validation split is empty. If the request is
    rejected, the report includes a human-readable reason.
    """
    spark = usage.sparkSession
    if isinstance(sensors, str):
        sensors = latest_lines(read_sensor_folder(spark, sensors))
    request = create_single_request(spark, aircraft, date_text)
    result = _run_stages(
        Feeds(usage, sensors, events), request, output, target, settings
    )

    responses = result.answers.drop("request_id")
    response = responses.first()
    lower, upper = (
        result.fitted.tree.limits_around(response)
        if response.status == OK
        else (None, None)
    )
    summary_df = result.fitted.summary().select(
        F.lit(aircraft).cast("string").alias("aircraftid"),
        F.lit(date_text).cast("string").alias("date_text"),
        *(
            F.lit(response[name]).cast(dtype).alias(name)
            for name, dtype in responses.dtypes
        ),
        F.lit(lower).cast("array<double>").alias("lower_bounds"),
        F.lit(upper).cast("array<double>").alias("upper_bounds"),
        "*",
    )
    return finish_job(
        summary_df,
        output,
        **result.report,
        rejected_because=REJECT_REASONS.get(response.status),
    )


class _PipelineResult(NamedTuple):
    fitted: ValidatedTree
    answers: DataFrame
    report: dict[str, Any]


def _run_stages(
    feeds: Feeds,
    requests: DataFrame,
    output: str,
    target: Target,
    settings: TreeSettings,
) -> _PipelineResult:
    spark = requests.sparkSession
    usage_days = write_table(aggregate_usage_daily(feeds.usage), f"{output}/usage_days")
    flights = write_table(compute_flight_means(feeds.readings), f"{output}/flights")

    features = join_daily_features(usage_days, aggregate_sensor_daily(flights))
    matrix = write_matrix(with_label(features, feeds.events, target), output)

    fitted = ValidatedTree.fit(as_examples(matrix.rows), settings)
    store = ModelStore(spark, output)
    is_trained = fitted.tree.n_rows > 0
    models = build_saved_models(spark, {DEFAULT_MODEL: fitted.tree})
    if is_trained:
        store.save(fitted.tree)
    elif (
        existing_models := load_models(store.weighted_nodes(), only=DEFAULT_MODEL)
    ).has(DEFAULT_MODEL):
        models = existing_models

    responses = answer(
        questions(requests.withColumn("model_name", F.lit(DEFAULT_MODEL))),
        build_request_features(usage_days, flights),
        models,
    )
    written_df, counts = write_responses(
        responses.select(ANSWER_COLUMNS).drop("model_name"), output
    )
    report = {
        **matrix.report,
        "trained": is_trained,
        **fitted.report(),
        "requests_per_status": counts,
    }
    return _PipelineResult(fitted, written_df, report)
