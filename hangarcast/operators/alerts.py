"""Derive rankings, alerts, explanations and lead times for planners from the daily scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_MODEL, HORIZON_DAYS, MAINTENANCE
from hangarcast.functions.columns import month_of, cumulative_window
from hangarcast.models.saved import SavedModels
from hangarcast.operators.distributions import unpivot_features
from hangarcast.operators.events import explode_event_window
from hangarcast.operators.inspection import compute_leaf_ranges

INSPECTIONS_PER_DAY = 10


def get_riskiest_per_day(
    scores: DataFrame, n_aircraft: int = INSPECTIONS_PER_DAY
) -> DataFrame:
    """Return the highest-risk aircraft for each day, breaking ties by ascending id."""
    top_ranked = _get_top_n_per_day(scores, n_aircraft)
    return top_ranked.select(
        "timeid", "risk_rank", "aircraftid", "risk", "prediction", "sensoravg"
    )


def compute_inspection_yield(
    labelled_scores: DataFrame, max_per_day: int = INSPECTIONS_PER_DAY
) -> DataFrame:
    """Compute the hit rate of inspecting the riskiest aircraft, per month and daily ``capacity``.

    An inspection is a hit if its day is labelled Maintenance. ``marginal_hit_rate`` is the hit rate
    at the last rank alone, which shows whether one more inspection per day is worthwhile.
    """
    counts_by_rank = (
        _get_top_n_per_day(labelled_scores, max_per_day)
        .groupBy(
            month_of("timeid").alias("year_month"), F.col("risk_rank").alias("capacity")
        )
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("label") == MAINTENANCE).alias("hits"),
        )
    )
    window = cumulative_window(Window.partitionBy("year_month").orderBy("capacity"))
    n_inspections = F.sum("listed").over(window)
    n_hits = F.sum("hits").over(window)
    return counts_by_rank.select(
        "year_month",
        "capacity",
        n_inspections.alias("n_inspections"),
        n_hits.alias("n_hits"),
        (n_hits / n_inspections).alias("hit_rate"),
        (F.col("hits") / F.col("listed")).alias("marginal_hit_rate"),
    )


def apply_alert_cooldown(
    labelled_scores: DataFrame, cooldown_days: int = HORIZON_DAYS
) -> DataFrame:
    """Alert on each warning unless it is within ``cooldown_days`` of the aircraft's last alert.

    Each alert depends on the previous one, so an aircraft's warnings are collected and processed
    in date order. There is at most one per day, which limits the array to a few kilobytes per year.
    """

    def append_if_due(alerts: Column, warning: Column) -> Column:
        days_since = F.datediff(
            warning["timeid"], F.try_element_at(alerts, F.lit(-1))["timeid"]
        )
        return F.when(days_since <= cooldown_days, alerts).otherwise(
            F.array_append(alerts, warning)
        )

    warning = F.struct("timeid", (F.col("label") == MAINTENANCE).alias("confirmed"))
    indexed_warnings = F.transform(
        "warnings", lambda x, index: x.withField("position", index)
    )
    empty_alerts = F.array().cast(
        "array<struct<timeid: date, confirmed: boolean, position: int>>"
    )
    per_aircraft = (
        labelled_scores.filter("prediction = 1")
        .groupBy("aircraftid")
        .agg(F.sort_array(F.collect_list(warning)).alias("warnings"))
        .select(
            "aircraftid",
            F.size("warnings").alias("n_warnings"),
            F.aggregate(indexed_warnings, empty_alerts, append_if_due).alias("alerts"),
        )
    )
    next_position = F.expr("coalesce(get(alerts, index + 1).position, n_warnings)")
    return per_aircraft.select(
        "*", F.posexplode("alerts").alias("index", "alert")
    ).select(
        "aircraftid",
        "alert.timeid",
        (F.col("index") + 1).alias("alert_no"),
        (next_position - F.col("alert.position") - 1)
        .cast("bigint")
        .alias("n_suppressed"),
        "alert.confirmed",
    )


def explain_warnings(
    scores: DataFrame, models: SavedModels, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return the value and bounds of each feature tested on each warning's decision path."""
    ranges = compute_leaf_ranges(models.nodes.filter(F.col("model_name") == model_name))
    return (
        unpivot_features(scores.filter("prediction = 1"), *DAY_KEY, "leaf")
        .withColumnRenamed("value", "feature_value")
        .join(models.as_lookup(ranges), ["leaf", "feature"])
        .select(
            *DAY_KEY,
            "feature",
            "feature_value",
            "n_tests",
            "lower_bound",
            "upper_bound"
        )
    )


def compute_warning_lead_time(
    scores: DataFrame, event_days: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Report whether each event day had a warning in the preceding horizon, and the lead time."""
    is_warning = F.col("prediction") == 1
    outcome = (
        F.when(F.col("n_scored_days") == 0, "no_data")
        .when(F.col("n_warning_days") > 0, "warned")
        .otherwise("missed")
    )
    return (
        explode_event_window(event_days, -horizon_days, 0)
        .join(scores, DAY_KEY, "left")
        .groupBy("aircraftid", "event_day")
        .agg(
            F.count("prediction").alias("n_scored_days"),
            F.count_if(is_warning).alias("n_warning_days"),
            F.max(F.when(is_warning, -F.col("day_offset"))).alias("lead_days"),
        )
        .withColumn("outcome", outcome)
    )


def _get_top_n_per_day(scores: DataFrame, n_aircraft: int) -> DataFrame:
    """Return the top ``n_aircraft`` rows per day by risk, with their ``risk_rank``.

    Spark applies the rank limit in each task before the shuffle, so no task sorts an entire day.
    """
    risk_window = Window.partitionBy("timeid").orderBy(F.desc("risk"), "aircraftid")
    ranked = scores.withColumn("risk_rank", F.row_number().over(risk_window))
    return ranked.filter(F.col("risk_rank") <= n_aircraft)
