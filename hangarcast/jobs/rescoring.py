"""Merge landed flight files into the archive and incrementally update the stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_MODEL
from hangarcast.jobs.result import JobResult, count_by_value, finish_job
from hangarcast.jobs.scoring import scores_table
from hangarcast.jobs.sensor_files import ArchiveMerge
from hangarcast.models.saved import load_models
from hangarcast.operators.flights import compute_flight_means, aggregate_sensor_daily
from hangarcast.operators.joins import broadcast_if_small
from hangarcast.operators.matrix import join_daily_features
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.layouts import layout_by_file_name_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.storage import list_names, write_table_with_metrics
from hangarcast.sources.workspace import Scratch

SCORE_ACTIONS = ("inserted", "rescored", "deleted")
_FLIGHT_DAY = ["aircraftid", "flight_day"]


def merge_and_rescore(
    deliveries: DataFrame,
    usage: DataFrame,
    model_nodes: DataFrame,
    output: str,
    start_from: DataFrame | None = None,
    model_name: str = DEFAULT_MODEL,
) -> JobResult:
    """Merge deliveries as in ``merge_into_archive`` and update ``<output>/scores``.

    Rescores the aircraft-days of both the old and new versions of each inserted or replaced file.
    The changes are returned and appended to ``<output>/score_changes`` as a new ``run`` partition.

    The first run scores the whole archive and persists the flight means, so later runs parse only
    newly landed files. From then on, this job must be the archive's only writer. The archive is
    updated last, so retrying an interrupted job picks up the same files and completes the merge.
    """
    spark = deliveries.sparkSession
    models = load_models(model_nodes, only=model_name)
    merge = ArchiveMerge(deliveries, output, start_from)
    flights = _flights_table(spark, output)
    scores = scores_table(spark, output)

    def compute_scores(usage_df: DataFrame, flights_df: DataFrame) -> DataFrame:
        features = join_daily_features(
            aggregate_usage_daily(usage_df), aggregate_sensor_daily(flights_df)
        )
        return models.predict_with(features, model_name)

    flights.recover()
    scores.recover()
    if not flights.is_written():
        flights.write(_flights(merge.lines_before()))
    if not scores.is_written():
        scores.write(compute_scores(usage, flights.read()))

    with Scratch(spark) as scratch:
        new_flights = scratch.keep(_flights(merge.new_lines))
        replaced_flights = flights.read().join(merge.names, "file_name", "semi")
        affected_days = scratch.keep(
            aggregate_sensor_daily(new_flights.unionByName(replaced_flights)).select(
                DAY_KEY
            )
        )
        day_keys = broadcast_if_small(affected_days, affected_days.count())
        affected_partitions = scores.partitions_of(affected_days)

        merged_flights = (
            flights.read()
            .join(merge.names, "file_name", "anti")
            .unionByName(new_flights)
        )
        affected_flights = merged_flights.join(
            day_keys.toDF(*_FLIGHT_DAY), _FLIGHT_DAY, "semi"
        )
        new_scores = scratch.keep(
            compute_scores(usage.join(day_keys, DAY_KEY, "semi"), affected_flights)
        )
        old_scores = scores.read(affected_partitions).join(day_keys, DAY_KEY, "semi")
        changelog_path = f"{output}/score_changes"
        changes, counts = write_table_with_metrics(
            _diff_scores(old_scores, new_scores),
            f"{changelog_path}/run={len(list_names(spark, changelog_path))}",
            count_by_value("score_action", SCORE_ACTIONS),
        )
        scores.merge(
            new_scores, DAY_KEY, outdated=day_keys, partitions=affected_partitions
        )
        flights.merge(new_flights, ["file_name"], outdated=merge.names)
    merge.apply()
    return finish_job(changes, output, files=merge.report, scores=counts)


def _flights_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "file_name string, aircraftid string, flight_day date, flight_mean double"
    return KeyedTable(
        spark, f"{output}/archived_flights", schema, **layout_by_file_name_day()
    )


def _flights(lines: DataFrame) -> DataFrame:
    return compute_flight_means(lines).select("file_name", *_FLIGHT_DAY, "flight_mean")


def _diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    rename_map = {name: f"previous_{name}" for name in ("sensoravg", "prediction")}
    previous_df = old_scores.select(*DAY_KEY, *rename_map).withColumnsRenamed(
        rename_map
    )
    action = (
        F.when(F.isnull("previous_prediction"), "inserted")
        .when(F.isnull("prediction"), "deleted")
        .otherwise("rescored")
        .alias("score_action")
    )
    return new_scores.join(previous_df, DAY_KEY, "full").select(
        *DAY_KEY, action, "sensoravg", "risk", "prediction", *rename_map.values()
    )
