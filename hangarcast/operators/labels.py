"""Label each aircraft-day based on the unscheduled events that follow it.

Events are always aggregated to one row per aircraft and day before the join, so an aircraft with
very many events costs no more than one with a single event every day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_TARGET, UNSCHEDULED_KINDS, Target
from hangarcast.functions.classes import class_name
from hangarcast.functions.columns import cumulative_window
from hangarcast.operators.events import (
    explode_event_window,
    get_event_days,
    filter_faults,
    filter_target_faults,
    get_unscheduled_events,
)

COMPARED_HORIZONS = (1, 3, 7, 14, 30)


def get_days_before_events(
    events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return each aircraft-day with an event in its horizon, along with its ``first_event_day``."""
    return (
        explode_event_window(get_event_days(events, target), -target.horizon_days, 0)
        .groupBy(DAY_KEY)
        .agg(F.min("event_day").alias("first_event_day"))
    )


def with_label(
    days: DataFrame, events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Add ``label``: Maintenance if an event starts on the day or within the horizon after it."""
    joined = days.join(get_days_before_events(events, target), DAY_KEY, "left")
    label = class_name(F.col("first_event_day").isNotNull())
    return joined.select(*days.columns, label.alias("label"))


def label_with_event_counts(
    days: DataFrame, events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return each day's label and the number of distinct events in its horizon."""
    return days.join(_count_events_in_horizon(events, target), DAY_KEY, "left").select(
        *DAY_KEY,
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        class_name(F.col("n_events").isNotNull()).alias("label"),
    )


def find_late_label_flips(
    days: DataFrame, events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return the Maintenance days whose events were all recorded after the horizon ended."""
    days_late = F.datediff(F.to_date("known_at"), "timeid") - target.horizon_days
    late_labels = (
        _count_events_in_horizon(events, target)
        .withColumn("days_late", days_late)
        .filter("days_late > 0")
    )
    flipped_labels = late_labels.join(days, DAY_KEY, "left_semi")
    return flipped_labels.select(*DAY_KEY, "known_at", "n_events", "days_late")


def add_days_to_next_event(
    days: DataFrame, events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Add the date and kind of each day's next event and the days until it, ignoring the horizon.

    Days and event days are unioned into one timeline per aircraft, and the next event is backfilled
    with a window in descending date order. The timeline has at most two rows per calendar day.
    """
    first_event_per_day = (
        filter_target_faults(events, target)
        .groupBy("aircraftid", F.col("event_day").alias("timeid"))
        .agg(F.min_by("kind", F.struct("starttime", "maintenanceid")).alias("kind"))
    )
    timeline = days.unionByName(first_event_per_day, allowMissingColumns=True)
    is_event = F.col("kind").isNotNull()
    lookahead_window = cumulative_window(
        Window.partitionBy("aircraftid").orderBy(F.desc("timeid"), is_event.desc())
    )
    next_event_day = F.min(F.when(is_event, F.col("timeid"))).over(lookahead_window)
    next_kind = F.last("kind", ignorenulls=True).over(lookahead_window)
    return (
        timeline.withColumns({"next_event_day": next_event_day, "next_kind": next_kind})
        .filter(~is_event)
        .withColumn("days_to_event", F.datediff("next_event_day", "timeid"))
        .select(*days.columns, "next_event_day", "days_to_event", "next_kind")
    )


def compute_label_rates_by_subsystem(
    days: DataFrame,
    events: DataFrame,
    horizons: Sequence[int] = COMPARED_HORIZONS,
    kinds: Sequence[str] = UNSCHEDULED_KINDS,
) -> DataFrame:
    """Compute the count and rate of positive days for each subsystem and horizon.

    Each event day is expanded only to the days after the previous event day for its aircraft and
    subsystem. Each day is thus counted once, by distance to the next event, for all horizons.
    """
    fault_days = (
        filter_faults(events, kinds)
        .select("subsystem", "aircraftid", "event_day")
        .distinct()
    )
    event_window = Window.partitionBy("subsystem", "aircraftid").orderBy("event_day")
    gap_days = F.datediff("event_day", F.lag("event_day").over(event_window)) - 1
    lookback_days = (
        fault_days.withColumn("reach", F.least(gap_days, F.lit(max(horizons))))
        .withColumn("distance", F.explode(F.sequence(F.lit(0), "reach")))
        .withColumn("timeid", F.date_sub("event_day", "distance"))
    )
    counts_by_distance = (
        lookback_days.join(
            days.select(*DAY_KEY, F.lit(True).alias("in_use")), DAY_KEY, "left"
        )
        .groupBy("subsystem", "distance")
        .agg(F.count("in_use").alias("n"))
    )
    return (
        counts_by_distance.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("subsystem", "horizon_days")
        .agg(F.expr("sum(if(distance <= horizon_days, n, 0))").alias("n_positive"))
        .withColumn("n_days", days.agg(F.count("*")).scalar())
        .withColumn("positive_share", F.try_divide("n_positive", "n_days"))
        .select("subsystem", "horizon_days", "n_days", "n_positive", "positive_share")
    )


def _count_events_in_horizon(events: DataFrame, target: Target) -> DataFrame:
    """Count distinct events in each aircraft-day's horizon and find the earliest recording time."""
    per_event_day = (
        get_unscheduled_events(events, target, also=["recorded_at"])
        .groupBy("aircraftid", "event_day")
        .agg(F.count("*").alias("n_events"), F.min("recorded_at").alias("known_at"))
    )
    return (
        explode_event_window(per_event_day, -target.horizon_days, 0)
        .groupBy(DAY_KEY)
        .agg(F.sum("n_events").alias("n_events"), F.min("known_at").alias("known_at"))
    )
