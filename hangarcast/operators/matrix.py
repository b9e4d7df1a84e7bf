"""Build the labelled feature matrix: one row per aircraft-day with both usage and sensor data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import CLASSES, DAY_KEY, DEFAULT_TARGET, FEATURES, Target
from hangarcast.functions.classes import TRAIN_FRACTION, class_index, assign_split
from hangarcast.operators.flights import compute_flight_means, aggregate_sensor_daily
from hangarcast.operators.labels import with_label
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.lake import Feeds

PREVIEW_ROWS = 10


def join_daily_features(daily_usage: DataFrame, daily_sensor: DataFrame) -> DataFrame:
    """Return the four features for each aircraft-day present in both daily tables.

    Both inputs are already partitioned by aircraft and day, so the join needs no extra shuffle.
    """
    return daily_usage.join(daily_sensor, DAY_KEY).select(*DAY_KEY, *FEATURES)


def build_fleet_features(usage: DataFrame, readings: DataFrame) -> DataFrame:
    """Build the daily features from raw usage rows and sensor readings."""
    return join_daily_features(
        aggregate_usage_daily(usage),
        aggregate_sensor_daily(compute_flight_means(readings)),
    )


def build_feature_matrix(feeds: Feeds, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Build the features and label for each aircraft-day."""
    return with_label(
        build_fleet_features(feeds.usage, feeds.readings), feeds.events, target
    )


def filter_mature_labels(
    matrix: DataFrame, today: date, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Keep rows whose horizon ended before ``today``, so no future event can change their label."""
    return matrix.filter(F.col("timeid") < today - timedelta(days=target.horizon_days))


def matrix_as_of(
    feeds: Feeds, as_of: datetime, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Build the point-in-time matrix at ``as_of``, keeping only rows with mature labels."""
    return filter_mature_labels(
        build_feature_matrix(feeds.arrived_before(as_of), target), as_of.date(), target
    )


def as_examples(matrix: DataFrame, train_share: float = TRAIN_FRACTION) -> DataFrame:
    """Add the ``label_index`` and ``subset`` columns required for training."""
    return matrix.withColumns(
        {
            "label_index": class_index(F.col("label")),
            "subset": assign_split(*DAY_KEY, train_share=train_share),
        }
    )


def preview_matrix(matrix: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by aircraft and day for a deterministic result."""
    return matrix.orderBy(DAY_KEY).limit(n_rows)


def count_labels(matrix: DataFrame) -> DataFrame:
    """Return the row count, aircraft count and row share per class, including empty classes."""
    aircraft_counts = matrix.groupBy("label", "aircraftid").count()
    class_stats = [
        F.struct(
            F.lit(label).alias("label"),
            F.zeroifnull(F.sum(F.when(F.col("label") == label, F.col("count")))).alias(
                "n_rows"
            ),
            F.count_if(F.col("label") == label).alias("n_aircraft"),
        )
        for label in CLASSES
    ]
    totals = aircraft_counts.agg(
        F.array(*class_stats).alias("classes"), F.sum("count").alias("total")
    )
    return totals.select(F.inline("classes"), "total").select(
        "label",
        class_index(F.col("label")).alias("label_index"),
        "n_rows",
        "n_aircraft",
        F.try_divide("n_rows", "total").alias("share"),
    )
