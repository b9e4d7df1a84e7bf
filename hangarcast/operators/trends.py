"""Per-aircraft trends: rolling aggregates, baselines and usage since the last repair.

All windows operate on daily rows, so partition size is bounded by the number of days.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY
from hangarcast.functions.columns import (
    aircraft_history_window,
    before,
    cumulative_window,
)

BASELINE_DAYS = 30
MIN_BASELINE_DAYS = 5
ALERT_DEVIATIONS = 3.0
SMOOTHING = 0.3

# Differences below this are floating-point noise.
_TOLERANCE = 1e-9
# Weights at or above this value preserve full double precision for any plausible reading.
_MIN_WEIGHT = 1e-60


def compute_rolling_features(
    daily_usage: DataFrame, daily_sensor: DataFrame
) -> DataFrame:
    """Compute rolling 7-day features for each aircraft-day present in both tables.

    Days present in only one table still contribute to the window.
    """
    history_window = aircraft_history_window()
    week_window = history_window.rangeBetween(-6, 0)
    features = daily_usage.join(daily_sensor, DAY_KEY, "full").select(
        *DAY_KEY,
        F.sum("fh").over(week_window).alias("fh_7d"),
        F.sum("fc").over(week_window).alias("fc_7d"),
        F.sum("dm").over(week_window).alias("dm_7d"),
        F.avg("sensoravg").over(week_window).alias("sensoravg_7d"),
        F.max("sensoravg").over(week_window).alias("sensormax_7d"),
        F.last("sensoravg", ignorenulls=True)
        .over(before(history_window))
        .alias("previous_sensoravg"),
        F.expr("fh IS NOT NULL AND sensoravg IS NOT NULL").alias("in_both"),
    )
    return features.filter("in_both").drop("in_both")


def compute_usage_since_last_event(
    daily_usage: DataFrame, event_days: DataFrame
) -> DataFrame:
    """Compute cumulative flight hours and cycles since the last event before each usage day.

    Usage on an event day counts toward the interval ending at that event.
    """
    events = event_days.withColumn("timeid", F.col("event_day"))
    last_event_day = F.max("event_day").over(before(aircraft_history_window()))
    since_event_window = cumulative_window(
        Window.partitionBy("aircraftid", "last_event_day").orderBy("timeid")
    )
    return (
        daily_usage.join(events, DAY_KEY, "full")
        .withColumn("last_event_day", last_event_day)
        .filter("fh IS NOT NULL")
        .select(
            *DAY_KEY,
            "last_event_day",
            F.sum("fh").over(since_event_window).alias("fh_since"),
            F.sum("fc").over(since_event_window).alias("fc_since"),
        )
    )


def flag_baseline_alerts(
    daily_sensor: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_days: int = MIN_BASELINE_DAYS,
    n_stddevs: float = ALERT_DEVIATIONS,
) -> DataFrame:
    """Flag sensor values more than ``n_stddevs`` standard deviations above the trailing mean."""
    baseline_window = aircraft_history_window().rangeBetween(-baseline_days, -1)
    n_days = F.count("*").over(baseline_window)
    with_baseline = daily_sensor.select(
        *DAY_KEY,
        "sensoravg",
        n_days.alias("n_baseline_days"),
        F.when(n_days >= min_days, F.avg("sensoravg").over(baseline_window)).alias(
            "baseline_mean"
        ),
        F.when(n_days >= min_days, F.stddev("sensoravg").over(baseline_window)).alias(
            "baseline_stddev"
        ),
    )
    excess = F.col("sensoravg") - (
        F.col("baseline_mean") + n_stddevs * F.col("baseline_stddev")
    )
    return with_baseline.withColumn(
        "alert", F.coalesce(excess > _TOLERANCE, F.lit(False))
    )


def compute_health_index(
    daily_sensor: DataFrame, event_days: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute the sensor's exponential moving average, reset on the first day after each event.

    The recurrence ``h = smoothing * x + (1 - smoothing) * h`` is a running sum of values weighted
    by powers of the decay. Those powers would underflow on a long run, so runs are split into
    blocks and each block's final value is carried into the next.
    """
    if not 0 < smoothing < 1:
        raise ValueError(
            f"smoothing must lie strictly between 0 and 1, got {smoothing}"
        )
    decay = 1 - smoothing
    block_size = int(math.log(_MIN_WEIGHT, decay))

    events = event_days.withColumn("timeid", F.col("event_day"))
    run_window = Window.partitionBy("aircraftid", "run").orderBy("timeid")
    block_window = Window.partitionBy("aircraftid", "run", "block").orderBy("timeid")
    position = F.col("run_position")
    rows_to_block_end = F.col("until_block_end")
    contribution = F.col("sensoravg") * F.when(position == 1, 1.0).otherwise(smoothing)
    weight = F.pow(F.lit(decay), rows_to_block_end)
    block_end_values = F.collect_list(
        F.when(rows_to_block_end == 0, F.col("in_block"))
    ).over(before(run_window))
    carryover = F.aggregate(
        "block_ends", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    health_index = F.col("in_block") + carryover * F.pow(
        F.lit(decay), block_size - rows_to_block_end
    )
    return (
        daily_sensor.join(events, DAY_KEY, "full")
        .withColumn("run", F.count("event_day").over(before(aircraft_history_window())))
        .filter("sensoravg IS NOT NULL")
        .withColumn("run_position", F.row_number().over(run_window))
        .withColumn("block", F.ceil(position / block_size))
        .withColumn("until_block_end", F.col("block") * block_size - position)
        .withColumn(
            "in_block",
            F.sum(contribution * weight).over(cumulative_window(block_window)) / weight,
        )
        .withColumn("block_ends", block_end_values)
        .select(*DAY_KEY, "run_position", health_index.alias("health_index"))
    )
