"""Jobs that build, write and load the labelled feature matrix."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import CLASSES, DEFAULT_TARGET, Target
from hangarcast.functions.classes import class_name
from hangarcast.jobs.result import JobResult, count_by_value, finish_job
from hangarcast.operators.deliveries import (
    NO_FLIGHT_STATUSES,
    summarise_latest_deliveries,
)
from hangarcast.operators.flights import aggregate_sensor_daily
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import (
    join_daily_features,
    build_feature_matrix,
    preview_matrix,
)
from hangarcast.operators.text_matrix import (
    parse_text_matrix,
    unusable_rows,
    get_usable_rows,
    with_feature_list,
)
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.lake import Feeds
from hangarcast.sources.matrix_csv import read_matrix_csv, write_matrix_csv
from hangarcast.sources.sensor_folder import read_sensor_folder
from hangarcast.sources.storage import write_table_with_metrics


def build_matrix(
    feeds: Feeds, output: str, target: Target = DEFAULT_TARGET
) -> JobResult:
    """Build and write the matrix from usage, archived sensor readings and events."""
    return write_matrix(build_feature_matrix(feeds, target), output)


def build_matrix_from_deliveries(
    usage: DataFrame,
    deliveries: DataFrame,
    events: DataFrame,
    output: str,
    target: Target = DEFAULT_TARGET,
) -> JobResult:
    """Build and write the matrix from raw sensor files, counting files with no flight by status.

    The outcome for each file is written to ``<output>/flights``.
    """
    flights, no_flight_counts = write_table_with_metrics(
        summarise_latest_deliveries(deliveries),
        f"{output}/flights",
        count_by_value("status", NO_FLIGHT_STATUSES),
    )
    matrix = with_label(
        join_daily_features(
            aggregate_usage_daily(usage), aggregate_sensor_daily(flights)
        ),
        events,
        target,
    )
    return write_matrix(matrix, output, files_without_flight=no_flight_counts)


def build_matrix_from_folder(
    usage: DataFrame,
    folder: str,
    events: DataFrame,
    output: str,
    target: Target = DEFAULT_TARGET,
) -> JobResult:
    """Build and write the matrix from a folder of CSV files, one per flight."""
    deliveries = read_sensor_folder(usage.sparkSession, folder)
    return build_matrix_from_deliveries(usage, deliveries, events, output, target)


def write_matrix(matrix: DataFrame, output: str, **report: Any) -> JobResult:
    """Overwrite the stored matrix, and report ten example rows and the row count per label.

    ``<output>/matrix`` is Parquet and includes the aircraft and day keys. ``<output>/matrix_csv``
    is the exchange format without them, written from the Parquet table so that the sources are
    read only once.
    """
    written_df, counts = write_table_with_metrics(
        matrix, f"{output}/matrix", count_by_value("label", CLASSES)
    )
    write_matrix_csv(written_df, f"{output}/matrix_csv")
    examples = [row.asDict() for row in preview_matrix(written_df).collect()]
    return finish_job(
        written_df, output, rows_per_label=counts, examples=examples, **report
    )


def load_text_matrix(text_matrix: DataFrame, output: str) -> JobResult:
    """Split a string-typed matrix into clean CSV and quarantine tables, then reload and parse both.

    ``<output>/matrix_csv`` preserves row IDs; ``<output>/quarantine`` preserves the original text.
    """
    csv_folder = f"{output}/matrix_csv"
    valid_df = get_usable_rows(text_matrix).withColumn(
        "label", class_name(F.col("label_index") == 1)
    )
    write_matrix_csv(valid_df, csv_folder, row_ids=True)
    quarantined_df, counts = write_table_with_metrics(
        unusable_rows(text_matrix),
        f"{output}/quarantine",
        {"unusable_rows": F.count("*")},
    )
    reloaded_df = read_matrix_csv(text_matrix.sparkSession, csv_folder, row_ids=True)
    parsed_df = parse_text_matrix(
        reloaded_df.union(quarantined_df.select(reloaded_df.columns))
    )
    return finish_job(with_feature_list(parsed_df), output, **counts)
