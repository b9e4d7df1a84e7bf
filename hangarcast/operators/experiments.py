"""Estimate tree performance without leaking related days into the training set.

Neighbouring days of an aircraft share the same events, so a row-level split overestimates
performance. These experiments split by time or by aircraft instead.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, HORIZON_DAYS
from hangarcast.functions.columns import month_of
from hangarcast.models.fitting import (
    DEFAULT_SETTINGS,
    TreeSettings,
    fit_tree,
    fit_in_parallel,
)
from hangarcast.models.saved import build_saved_models
from hangarcast.models.tree import ROOT, Tree
from hangarcast.operators.matrix import as_examples
from hangarcast.sources.storage import create_small_dataframe
from hangarcast.sources.workspace import pinned

CANDIDATE_DEPTHS = (2, 3, 5, 8)
N_FOLDS = 3

_TUNING_SCHEMA = (
    "max_depth int, fold int, n_total bigint, n_aircraft bigint, n_rows bigint, n_correct bigint, "
    "chosen boolean"
)


def run_walk_forward_validation(
    matrix: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each month with a tree trained on days whose label horizon ended before that month.

    Months with no training data are omitted. ``n_train`` is the month's training row count.
    """
    spark = matrix.sparkSession
    examples = pinned(as_examples(matrix)).withColumn("model_name", month_of("timeid"))

    def fit_for_month(month: str) -> Tree:
        is_mature = F.date_add("timeid", horizon_days) < F.lit(f"{month}-01").cast(
            "date"
        )
        return fit_tree(examples.filter(is_mature), settings)

    months = [
        row.model_name for row in examples.select("model_name").distinct().collect()
    ]
    models = build_saved_models(spark, fit_in_parallel(spark, fit_for_month, months))
    train_counts = (
        models.nodes.filter(F.col("node_no") == ROOT)
        .selectExpr("model_name", "n_maintenance + n_nonmaintenance AS n_train")
        .filter("n_train > 0")
    )
    predictions = models.predict(
        examples.join(models.as_lookup(train_counts), "model_name")
    )
    return predictions.select(*DAY_KEY, "label", "n_train", "prediction")


def tune_depth(
    matrix: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    n_folds: int = N_FOLDS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate tree depths using folds grouped by aircraft.

    The depth with the most correct predictions is marked ``chosen``; ties go to the smaller depth.
    Only the deepest tree is fitted per fold, since truncating it gives the shallower ones. Returns
    no rows if there are fewer aircraft than folds.
    """
    spark = matrix.sparkSession
    examples = pinned(as_examples(matrix))
    fold = _aircraft_fold(examples, n_folds)
    if fold is None:
        return create_small_dataframe(spark, [], _TUNING_SCHEMA)
    examples = examples.withColumn("fold", fold)

    def fit_for_fold(validation_fold: int) -> Tree:
        train_examples = examples.filter(F.col("fold") != validation_fold)
        return fit_tree(train_examples, replace(settings, max_depth=max(depths)))

    deepest_trees = fit_in_parallel(spark, fit_for_fold, range(n_folds))
    trees = {
        f"{depth}/{fold_no}": deepest_trees[fold_no].cut_at(depth)
        for fold_no in deepest_trees
        for depth in depths
    }
    trials = examples.withColumn("max_depth", F.explode(F.lit(list(depths))))
    results = (
        build_saved_models(spark, trees)
        .predict(trials.withColumn("model_name", F.concat_ws("/", "max_depth", "fold")))
        .groupBy("max_depth", "fold")
        .agg(
            F.count_distinct("aircraftid").alias("n_aircraft"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("label_index")).alias("n_correct"),
        )
        .collect()
    )
    n_total = sum(trial.n_rows for trial in results) // len(depths)
    correct_by_depth = {
        d: sum(t.n_correct for t in results if t.max_depth == d) for d in sorted(depths)
    }
    best_depth = max(correct_by_depth, key=correct_by_depth.get)
    rows = (
        (depth, fold_no, n_total, *counts, depth == best_depth)
        for depth, fold_no, *counts in results
    )
    return create_small_dataframe(spark, rows, _TUNING_SCHEMA)


def _aircraft_fold(examples: DataFrame, n_folds: int) -> Column | None:
    """Assign folds by aircraft hash, preassigning one aircraft per fold so that none is empty."""
    aircraft_hash = F.xxhash64("aircraftid")
    preassigned = (
        examples.select("aircraftid")
        .distinct()
        .orderBy(aircraft_hash, "aircraftid")
        .take(n_folds)
    )
    if len(preassigned) < n_folds:
        return None
    position = F.array_position(
        F.lit([row.aircraftid for row in preassigned]), F.col("aircraftid")
    )
    return (
        F.when(position > 0, position - 1)
        .otherwise(F.pmod(aircraft_hash, F.lit(n_folds)))
        .cast("int")
    )
