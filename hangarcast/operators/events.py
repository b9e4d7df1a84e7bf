"""Filter maintenance events and expand them into date windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DEFAULT_TARGET, UNSCHEDULED_KINDS, Target


def filter_faults(
    events: DataFrame, kinds: Sequence[str] = UNSCHEDULED_KINDS
) -> DataFrame:
    """Return events of the given kinds in any subsystem, with ``aircraftid`` and ``event_day``.

    Strings must match exactly. Events with a null aircraft, start time or subsystem are dropped.
    Duplicates are kept because most callers remove them when aggregating.
    """
    return (
        events.filter(F.col("kind").isin(*kinds))
        .filter("aircraftregistration IS NOT NULL AND starttime IS NOT NULL")
        .filter("subsystem IS NOT NULL")
        .withColumnRenamed("aircraftregistration", "aircraftid")
        .withColumn("event_day", F.to_date("starttime"))
    )


def filter_target_faults(
    events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Apply ``filter_faults``, restricted to the target's event kinds and subsystem."""
    return filter_faults(events, target.kinds).filter(
        F.col("subsystem") == target.subsystem
    )


def get_unscheduled_events(
    events: DataFrame, target: Target = DEFAULT_TARGET, also: Sequence[str] = ()
) -> DataFrame:
    """Return distinct target events: id, aircraft, day, kind and the extra columns in ``also``."""
    columns = ["maintenanceid", "aircraftid", "event_day", "kind", *also]
    return filter_target_faults(events, target).select(columns).distinct()


def get_event_days(events: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return the distinct aircraft-days on which at least one target event starts."""
    return (
        filter_target_faults(events, target)
        .select("aircraftid", "event_day")
        .distinct()
    )


def explode_event_window(
    per_event_day: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Repeat each row per ``timeid`` from ``start_offset`` to ``end_offset`` days after its event.

    This turns a date range join into an equi-join on aircraft and day. Joining on the aircraft
    alone would produce the Cartesian product of its days and events.
    """
    offsets = F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
    exploded = per_event_day.withColumn("day_offset", offsets)
    return exploded.withColumn("timeid", F.date_add("event_day", "day_offset"))
