"""Inspect saved trees (size, feature importance and leaf ranges) and prune them.

``nodes`` is always a DataFrame of reachable nodes, as returned by ``SavedModels.nodes``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import FEATURES
from hangarcast.models.saved import (
    NODE_KEY,
    SavedModels,
    node_depth,
    node_risk,
    explode_ancestors,
)
from hangarcast.operators.evaluation import count_rows_per_leaf

# A total gain below this fraction of the largest impurity is treated as floating-point noise.
_TOLERANCE = 1e-12


def summarise_trees(nodes: DataFrame) -> DataFrame:
    """Return each model's depth, size and feature importances (share of Gini impurity decrease)."""
    node_impurity = nodes.withColumn(
        "mass", 2 * node_risk() * F.col("n_nonmaintenance")
    )
    child_impurity = node_impurity.groupBy(
        "model_name", F.shiftright("node_no", 1).alias("node_no")
    ).agg(F.sum("mass").alias("mass_below"))
    gain = F.col("mass") - F.col("mass_below")
    has_gain = F.abs(F.sum(gain)) > _TOLERANCE * F.max("mass")

    def compute_importance(feature: str) -> Column:
        feature_gain = F.zeroifnull(F.sum(F.when(F.col("feature") == feature, gain)))
        return F.when(has_gain, feature_gain / F.sum(gain)).otherwise(0.0)

    return (
        node_impurity.join(child_impurity, NODE_KEY, "left")
        .groupBy("model_name")
        .agg(
            F.max(node_depth()).alias("depth"),
            F.count("*").alias("n_nodes"),
            F.count_if(F.col("feature").isNull()).alias("n_leaves"),
            *(
                compute_importance(feature).alias(f"importance_{feature}")
                for feature in FEATURES
            ),
        )
    )


def compute_leaf_ranges(nodes: DataFrame) -> DataFrame:
    """Return the split count and value bounds for each feature on each leaf's decision path."""
    paths = explode_ancestors(nodes.filter("feature IS NULL").select(NODE_KEY))
    splits = nodes.filter("feature IS NOT NULL").withColumnRenamed(
        "node_no", "ancestor"
    )
    is_right_branch = F.expr("shiftright(node_no, levels_up - 1) % 2 = 1")
    threshold = F.col("threshold")
    return (
        paths.join(splits, ["model_name", "ancestor"])
        .groupBy("model_name", F.col("node_no").alias("leaf"), "feature")
        .agg(
            F.count("*").cast("int").alias("n_tests"),
            F.max(F.when(is_right_branch, threshold)).alias("lower_bound"),
            F.min(F.when(~is_right_branch, threshold)).alias("upper_bound"),
        )
    )


def prune_trees(validation_examples: DataFrame, models: SavedModels) -> DataFrame:
    """Return the nodes left by reduced-error pruning, with validation row and error counts.

    Working bottom-up, a split becomes a leaf unless its subtree makes fewer errors.
    """
    node_counts = (
        explode_ancestors(
            count_rows_per_leaf(validation_examples, models).withColumnRenamed(
                "leaf", "node_no"
            )
        )
        .groupBy("model_name", F.col("ancestor").alias("node_no"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    errors_as_leaf = F.expr(
        "if(n_maintenance > n_nonmaintenance, negatives, positives)"
    )
    nodes = models.nodes.join(node_counts, NODE_KEY, "left").select(
        *NODE_KEY,
        F.col("feature").isNull().alias("is_leaf"),
        F.zeroifnull(F.expr("positives + negatives")).alias("n_rows"),
        F.zeroifnull(errors_as_leaf).alias("n_errors"),
        node_depth().alias("depth"),
    )
    # Co-locate each tree in one partition to avoid a shuffle at every level.
    nodes = nodes.repartition("model_name")
    for level in reversed(range(models.depth)):
        nodes = _prune_level(nodes, level)
    return nodes.drop("depth")


def _prune_level(nodes: DataFrame, level: int) -> DataFrame:
    """Prune the splits at one depth. On input, their ``n_errors`` is the error count as a leaf."""
    subtree_root = F.expr(f"shiftright(node_no, greatest(depth - {level}, 0))")
    subtree_window = Window.partitionBy("model_name", subtree_root)
    is_subtree_root = F.col("depth") == level
    is_leaf = F.col("is_leaf")
    errors = F.col("n_errors")
    with_subtree_errors = nodes.withColumns(
        {
            "as_leaf": F.max(F.when(is_subtree_root, errors)).over(subtree_window),
            "as_split": F.sum(F.when(is_leaf, errors)).over(subtree_window),
        }
    )
    should_prune = F.expr("as_leaf <= as_split")
    return with_subtree_errors.filter((F.col("depth") <= level) | ~should_prune).select(
        *NODE_KEY,
        F.when(is_subtree_root, should_prune).otherwise(is_leaf).alias("is_leaf"),
        "n_rows",
        F.when(is_subtree_root, F.least("as_leaf", "as_split"))
        .otherwise(errors)
        .alias("n_errors"),
        "depth",
    )
