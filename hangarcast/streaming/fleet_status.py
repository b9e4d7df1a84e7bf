"""Maintain a table of each aircraft's latest risk, rescored as its sensor readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DAY_KEY, DEFAULT_MODEL
from hangarcast.functions.columns import aircraft_history_window, month_of
from hangarcast.jobs.incremental import FlightLog, collect_distinct_days, read_days
from hangarcast.models.saved import load_models
from hangarcast.operators.matrix import join_daily_features
from hangarcast.operators.usage import aggregate_usage_daily
from hangarcast.sources.layouts import layout_by_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import AIRCRAFT_DAY_SCHEMA, USAGE_SUMS_SCHEMA
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import start_foreach_batch
from hangarcast.streaming.sensor_days import aggregate_flight_stream

# Warnings are counted over the latest day plus this many preceding days.
TRAILING_DAYS = 6
# Initial lookback for finding an aircraft's latest scored day when the current one is retracted.
_INITIAL_LOOKBACK_DAYS = 14


def get_fleet_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the status table: one row per aircraft, in one partition clustered by aircraft."""
    schema = f"{AIRCRAFT_DAY_SCHEMA}, sensoravg double, risk double, prediction int, n_warning_days bigint"
    return KeyedTable(
        spark, f"{output}/board", schema, F.lit("all"), "fleet", F.col("aircraftid")
    )


def get_latest_status(scores: DataFrame) -> DataFrame:
    """Return each aircraft's latest scored day, with its warning count for the trailing week."""
    window = aircraft_history_window()
    warning_count = F.count_if(F.col("prediction") == 1).over(
        window.rangeBetween(-TRAILING_DAYS, 0)
    )
    return (
        scores.withColumns(
            {"n_warning_days": warning_count, "next_day": F.lead("timeid").over(window)}
        )
        .filter("next_day IS NULL")
        .select(*DAY_KEY, "sensoravg", "risk", "prediction", "n_warning_days")
    )


def start_fleet_status(
    readings: DataFrame,
    usage: DataFrame,
    model_nodes: DataFrame,
    output: str,
    model_name: str = DEFAULT_MODEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``<output>/board`` up to date. Usage and the model are read once, at startup."""
    spark = readings.sparkSession
    models = load_models(model_nodes, only=model_name)
    log = FlightLog(spark, output)
    status_table = get_fleet_status_table(spark, output)
    usage_schema = f"{AIRCRAFT_DAY_SCHEMA}, {USAGE_SUMS_SCHEMA}"
    usage_days = KeyedTable(
        spark, f"{output}/usage_days", usage_schema, **layout_by_day()
    )
    usage_days.write(aggregate_usage_daily(usage).drop("n_rows"))
    status_table.recover()

    def compute_status(ranges_df: DataFrame) -> DataFrame:
        bounds_df = ranges_df.select("since", "until").distinct()
        days = collect_distinct_days(
            bounds_df.select(F.explode(F.sequence("since", "until")).alias("timeid"))
        )
        join_condition = F.expr("aircraftid = affected AND timeid >= since")
        sensor_days = log.sensor_days(days).join(ranges_df, join_condition, "left_semi")
        features = join_daily_features(read_days(usage_days, days), sensor_days)
        return get_latest_status(models.predict_with(features, model_name))

    def process_batch(flights: DataFrame, batch_id: int, scratch: Scratch) -> None:
        changes, months = log.record(scratch.keep(flights), batch_id)
        scorable_df = changes.join(usage_days.read(months), DAY_KEY, "left_semi")
        ranges_df = scratch.keep(_get_rescore_ranges(scorable_df, status_table.read()))
        resolved_df = ranges_df.filter("NOT lost")
        pending_df = ranges_df.filter("lost")
        lookback_days = _INITIAL_LOOKBACK_DAYS
        while not pending_df.isEmpty():
            expanded_df = pending_df.withColumn(
                "since", F.date_sub("until", lookback_days)
            )
            latest_df = compute_status(expanded_df).selectExpr(
                "aircraftid AS affected", "timeid AS latest"
            )
            searched_df = scratch.keep(expanded_df.join(latest_df, "affected", "left"))
            is_resolved = F.isnotnull("latest") | (
                month_of("since") < usage_days.partitions()[0]
            )
            window_start = F.date_sub(F.coalesce("latest", "until"), TRAILING_DAYS)
            resolved_df = resolved_df.union(
                searched_df.filter(is_resolved)
                .withColumn("since", window_start)
                .drop("latest")
            )
            pending_df = searched_df.filter(~is_resolved).drop("latest")
            lookback_days = 4 * lookback_days
        affected_df = ranges_df.select(F.col("affected").alias("aircraftid"))
        status_table.merge(
            compute_status(resolved_df),
            ["aircraftid"],
            affected_df,
            status_table.partitions(),
        )

    return start_foreach_batch(
        aggregate_flight_stream(readings), output, process_batch, interval
    )


def _get_rescore_ranges(changes: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the date range to rescore, ``since`` to ``until``, for each ``affected`` aircraft.

    The range covers the current status's trailing week through the latest change. An aircraft with
    no status has no scored days other than the changed ones. ``lost`` means a flight was retracted
    from the current status day, which may invalidate it and requires a search for the latest day.
    """
    days = changes.groupBy(DAY_KEY).agg(
        F.expr("bool_or(flight_mean IS NULL)").alias("withdrawn")
    )
    return (
        days.join(
            status_df.selectExpr("aircraftid", "timeid AS shown"), "aircraftid", "left"
        )
        .groupBy(F.col("aircraftid").alias("affected"))
        .agg(
            F.min(F.coalesce(F.date_sub("shown", TRAILING_DAYS), "timeid")).alias(
                "since"
            ),
            F.max(F.greatest("shown", "timeid")).alias("until"),
            F.expr("bool_or(withdrawn AND timeid <=> shown)").alias("lost"),
        )
    )
