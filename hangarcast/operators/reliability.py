"""Fleet reliability metrics: failure rates, repair survival and sensor values around failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, GROUNDING, HORIZON_DAYS, UNSCHEDULED_KINDS
from hangarcast.functions.columns import month_of, cumulative_window
from hangarcast.operators.events import explode_event_window, filter_faults
from hangarcast.operators.usage import MEASURES, measure_sums

_ALL = "ALL"


def find_repeat_fault_episodes(
    events: DataFrame,
    max_gap_days: int = HORIZON_DAYS,
    kinds: Sequence[str] = UNSCHEDULED_KINDS,
) -> DataFrame:
    """Sessionise faults per aircraft and subsystem; a gap over ``max_gap_days`` starts an episode.

    Events are pre-aggregated by day, so each window partition has at most one row per day.
    """
    partition_cols = ["aircraftid", "subsystem"]
    daily_counts = (
        filter_faults(events, kinds)
        .select(
            "maintenanceid",
            *partition_cols,
            "event_day",
            (F.col("kind") == GROUNDING).alias("grounds"),
        )
        .distinct()
        .groupBy(*partition_cols, "event_day")
        .agg(
            F.count("*").alias("n_events"), F.count_if("grounds").alias("n_groundings")
        )
    )
    history_window = Window.partitionBy(partition_cols).orderBy("event_day")
    gap_days = F.datediff("event_day", F.lag("event_day").over(history_window))
    return (
        daily_counts.withColumn("after_pause", gap_days > max_gap_days)
        .withColumn(
            "episode", F.count_if("after_pause").over(cumulative_window(history_window))
        )
        .groupBy(*partition_cols, "episode")
        .agg(
            F.min("event_day").alias("first_day"),
            F.max("event_day").alias("last_day"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_groundings").alias("n_groundings"),
        )
        .drop("episode")
    )


def estimate_repair_survival(
    events: DataFrame, daily_usage: DataFrame, kinds: Sequence[str] = UNSCHEDULED_KINDS
) -> DataFrame:
    """Compute the Kaplan-Meier probability that a repair outlasts ``days_held``, per subsystem.

    Each event day starts an interval that ends at the next one for that aircraft and subsystem. The
    last interval has no observed failure; it is right-censored at the aircraft's last usage day, if
    that is later. Dropping censored intervals would underestimate survival.
    """
    fault_days = (
        filter_faults(events, kinds)
        .select("subsystem", "aircraftid", "event_day")
        .distinct()
    )
    last_usage = daily_usage.groupBy("aircraftid").agg(
        F.max("timeid").alias("last_use")
    )
    history_window = Window.partitionBy("aircraftid", "subsystem").orderBy("event_day")
    duration_counts = (
        fault_days.join(last_usage, "aircraftid", "left")
        .withColumn("failed_on", F.lead("event_day").over(history_window))
        .withColumn(
            "days_held", F.datediff(F.coalesce("failed_on", "last_use"), "event_day")
        )
        .filter("days_held > 0")
        .groupBy("subsystem", "days_held")
        .agg(F.count("*").alias("n_ended"), F.count("failed_on").alias("n_failed"))
    )
    subsystem_window = Window.partitionBy("subsystem")
    n_at_risk = F.sum("n_ended").over(
        cumulative_window(subsystem_window.orderBy(F.desc("days_held")))
    )
    conditional_survival = 1 - F.col("n_failed") / F.col("n_at_risk")
    return duration_counts.withColumn("n_at_risk", n_at_risk).select(
        "subsystem",
        "days_held",
        "n_at_risk",
        "n_failed",
        (F.col("n_ended") - F.col("n_failed")).alias("n_censored"),
        F.product(conditional_survival)
        .over(cumulative_window(subsystem_window.orderBy("days_held")))
        .alias("survival"),
    )


def compute_kpi_rollup(
    daily_usage: DataFrame, unscheduled_events: DataFrame
) -> DataFrame:
    """Aggregate usage and events by aircraft and month, with subtotals and a fleet total."""
    facts = daily_usage.select(*DAY_KEY, *MEASURES).unionByName(
        unscheduled_events.select(
            "aircraftid", F.col("event_day").alias("timeid"), "maintenanceid"
        ),
        allowMissingColumns=True,
    )
    monthly = facts.groupBy("aircraftid", month_of("timeid").alias("year_month")).agg(
        F.count("fh").alias("n_days"),
        *measure_sums(),
        F.count("maintenanceid").alias("n_events"),
    )
    sum_cols = ["n_days", *MEASURES, "n_events"]
    totals = monthly.cube("aircraftid", "year_month").agg(
        F.grouping_id().cast("int").alias("level"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
    )
    return totals.select(
        F.get(F.lit(["aircraft_month", "aircraft", "month", "fleet"]), "level").alias(
            "grain"
        ),
        F.coalesce("aircraftid", F.lit(_ALL)).alias("aircraftid"),
        F.coalesce("year_month", F.lit(_ALL)).alias("year_month"),
        *sum_cols,
        F.expr("if(fh > 0, 1000 * n_events / fh, NULL)").alias("events_per_1000_fh"),
    )


def aggregate_sensor_around_events(
    daily_sensor: DataFrame,
    event_days: DataFrame,
    days_before: int = 14,
    days_after: int = 7,
) -> DataFrame:
    """Aggregate daily sensor values by their offset from an event day.

    A day that falls in several event windows is counted once for each.
    """
    return (
        explode_event_window(event_days, -days_before, days_after)
        .join(daily_sensor, DAY_KEY)
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("sensoravg").alias("mean_sensoravg"),
            F.stddev("sensoravg").alias("stddev_sensoravg"),
        )
    )
