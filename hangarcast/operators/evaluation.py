"""Evaluate saved models against labelled rows.

Rows are scored and counted in one pass. Later steps operate on counts per leaf, model or week,
whose size does not grow with the number of input rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import (
    DAY_KEY,
    DEFAULT_MODEL,
    DEFAULT_TARGET,
    HORIZON_DAYS,
    OK,
    Target,
)
from hangarcast.functions.metrics import (
    confusion_counts,
    classification_metrics,
    safe_divide,
)
from hangarcast.models.saved import SavedModels, node_risk
from hangarcast.operators.distributions import add_running_totals
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import as_examples

LEAF_KEY = ["model_name", "leaf"]
THRESHOLD_STEP_PCT = 5

_MAINTENANCE_METRICS = ("maintenance_recall", "maintenance_precision")


def compute_model_metrics(examples: DataFrame, models: SavedModels) -> DataFrame:
    """Compute confusion counts, accuracy, and weighted and Maintenance recall/precision per model."""
    counts = (
        models.predict_with_each(examples)
        .groupBy("model_name")
        .agg(*confusion_counts())
    )
    metric_names = (
        "accuracy",
        "weighted_recall",
        "weighted_precision",
        *_MAINTENANCE_METRICS,
    )
    return counts.select("*", *classification_metrics(*metric_names))


def count_rows_per_leaf(examples: DataFrame, models: SavedModels) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each leaf reached by at least one row."""
    is_positive = F.col("label_index") == 1
    return (
        models.predict_with_each(examples)
        .groupBy(LEAF_KEY)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )


def compute_leaf_calibration(examples: DataFrame, models: SavedModels) -> DataFrame:
    """Return each leaf's predicted risk and observed positive rate, including unreached leaves."""
    leaf_counts = _get_leaves(models).join(
        count_rows_per_leaf(examples, models), LEAF_KEY, "left"
    )
    return leaf_counts.select(
        *LEAF_KEY,
        "risk",
        F.zeroifnull(F.col("positives") + F.col("negatives")).alias("n_rows"),
        F.zeroifnull("positives").alias("n_observed"),
    ).withColumn("observed_rate", F.try_divide("n_observed", "n_rows"))


def with_roc_auc(risk_counts: DataFrame) -> DataFrame:
    """Add each model's ``roc_auc`` to its counts of ``positives`` and ``negatives`` by ``risk``.

    AUC is the fraction of positive-negative pairs ranked correctly by risk, with ties counting as
    half. It is null if either class is absent. Pairs are counted without being materialised.
    """
    model_window = Window.partitionBy("model_name")
    negatives = F.sum(F.col("negatives").cast("double"))
    cumulative_negatives = negatives.over(model_window.orderBy("risk"))
    tied_negatives = negatives.over(Window.partitionBy("model_name", "risk"))
    n_pairs = F.sum("positives").over(model_window) * negatives.over(model_window)
    return (
        risk_counts.withColumn(
            "_won", F.col("positives") * (cumulative_negatives - tied_negatives / 2)
        )
        .withColumn("roc_auc", F.try_divide(F.sum("_won").over(model_window), n_pairs))
        .drop("_won")
    )


def compute_risk_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion metrics and the ``roc_auc`` of a continuous ``risk`` per ``model_name``.

    Exact scores are ranked using range partitioning, so this scales to a distinct score per row.
    """
    risk_counts = (
        predictions.groupBy("model_name", F.col("risk").alias("value"))
        .agg(*confusion_counts())
        .withColumns(
            {"positives": F.expr("tp + fn"), "negatives": F.expr("double(fp + tn)")}
        )
    )
    concordant_pairs = F.expr("sum(positives * (negatives_so_far - negatives / 2))")
    roc_auc = F.try_divide(
        concordant_pairs, F.sum("positives") * F.sum("negatives")
    ).alias("roc_auc")
    confusion_totals = (
        F.sum(column).alias(column) for column in ("tp", "fp", "fn", "tn")
    )
    ranked = add_running_totals(risk_counts, ["model_name"], ["negatives"])
    totals = ranked.groupBy("model_name").agg(roc_auc, *confusion_totals)
    return totals.select("*", *classification_metrics())


def compute_threshold_curve(
    examples: DataFrame, models: SavedModels, step_pct: int = THRESHOLD_STEP_PCT
) -> DataFrame:
    """Compute precision, recall and false alarm rate per model and alert threshold."""
    leaves = with_roc_auc(
        count_rows_per_leaf(examples, models).join(_get_leaves(models), LEAF_KEY)
    )
    # Compare whole numbers so that a risk of exactly 35% is flagged at the 35% threshold.
    n_maintenance = F.col("n_maintenance").cast("decimal(20,0)")
    n_train = F.greatest(n_maintenance + F.col("n_nonmaintenance"), F.lit(1))
    is_flagged = n_maintenance * 100 >= n_train * F.col("threshold_pct")
    thresholds = F.sequence(F.lit(0), F.lit(100), F.lit(step_pct))
    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    return (
        leaves.withColumn("threshold_pct", F.explode(thresholds))
        .groupBy("model_name", "threshold_pct")
        .agg(
            F.sum(F.when(is_flagged, positives).otherwise(0)).alias("tp"),
            F.sum(F.when(is_flagged, negatives).otherwise(0)).alias("fp"),
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.max("roc_auc").alias("roc_auc"),
        )
        .select(
            "model_name",
            "threshold_pct",
            tp,
            fp,
            safe_divide(tp, tp + fp).alias("maintenance_precision"),
            safe_divide(tp, positives).alias("maintenance_recall"),
            safe_divide(fp, negatives).alias("false_alarm_rate"),
            "roc_auc",
        )
    )


def compare_with_default(
    examples: DataFrame, models: SavedModels, default_model: str = DEFAULT_MODEL
) -> DataFrame:
    """For each challenger, count the rows where it, the default, both or neither is correct."""
    is_correct = F.col("prediction") == F.col("label_index")
    is_default_correct = F.col("default_right")
    default_scored = models.predict_with(examples, default_model).select(
        *examples.columns, is_correct.alias("default_right")
    )
    return (
        models.predict_with_each(default_scored)
        .filter(F.col("model_name") != default_model)
        .groupBy("model_name")
        .agg(
            F.count_if(is_default_correct & is_correct).alias("both_right"),
            F.count_if(is_default_correct & ~is_correct).alias("only_default_right"),
            F.count_if(~is_default_correct & is_correct).alias("only_challenger_right"),
            F.count_if(~is_default_correct & ~is_correct).alias("both_wrong"),
            F.avg(is_correct.cast("int") - is_default_correct.cast("int")).alias(
                "accuracy_gain"
            ),
        )
    )


def run_weekly_backtest(
    scored_examples: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute confusion counts and metrics per week, with weeks starting on Monday.

    A week is ``mature`` once event data of any kind extends to the end of its Sunday's horizon.
    """
    week_start = F.date_sub("timeid", F.weekday("timeid"))
    latest_event_day = events.agg(F.to_date(F.max("starttime"))).scalar()
    is_mature = F.coalesce(
        F.date_add("week_start", 6 + horizon_days) <= latest_event_day, F.lit(False)
    )
    return (
        scored_examples.groupBy(week_start.alias("week_start"))
        .agg(*confusion_counts())
        .select(
            "*",
            *classification_metrics("accuracy", *_MAINTENANCE_METRICS),
            is_mature.alias("mature"),
        )
    )


def compute_served_accuracy(
    responses: DataFrame, events: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Evaluate each model's served predictions, deduplicating repeats for the same aircraft-day."""
    served = responses.filter(F.col("status") == OK).select(
        "model_name", *DAY_KEY, "prediction"
    )
    return (
        as_examples(with_label(served.distinct(), events, target))
        .groupBy("model_name")
        .agg(*confusion_counts())
        .select("*", *classification_metrics("accuracy", *_MAINTENANCE_METRICS))
    )


def _get_leaves(models: SavedModels) -> DataFrame:
    leaves = models.nodes.filter("feature IS NULL").withColumnRenamed("node_no", "leaf")
    return leaves.withColumn("risk", node_risk())
