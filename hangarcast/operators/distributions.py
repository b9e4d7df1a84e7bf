"""Exact statistics over sorted feature values: medians, deciles and optimal thresholds.

Spark's exact percentile processes a whole group in one task, as does a window partitioned by
feature. This module instead counts rows per value, range-partitions the distinct values, and sorts
each partition independently, offsetting its running totals by those of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import FEATURES
from hangarcast.functions.columns import before, cumulative_window
from hangarcast.sources.workspace import pinned

DRIFT_BINS = 10

# A value must exceed a bin edge by more than this, to allow for floating-point error.
_EDGE_TOLERANCE = 1e-9
# Keeps the log in the population stability index (PSI) finite when a bin is empty in one dataset.
_MIN_SHARE = 1e-6


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each row into four rows of ``feature`` and ``value``, keeping ``id_columns``."""
    return df.unpivot(list(id_columns), FEATURES, "feature", "value")


def add_running_totals(
    per_value: DataFrame, group_columns: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` to rows that are unique by group and ``value``.

    These are a column's cumulative sum within the group, ordered by value, and its group total.
    """
    partitioned = per_value.repartitionByRange(*group_columns, "value")
    # Range bounds are sampled. Materialise so that both consumers below see the same partitions.
    partitioned = pinned(partitioned.withColumn("_range", F.spark_partition_id()))
    range_key = [*group_columns, "_range"]
    group_window = Window.partitionBy(*group_columns)
    preceding_ranges = before(group_window.orderBy("_range"))
    offsets = (
        partitioned.groupBy(range_key)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *range_key,
            *(
                F.sum(name).over(preceding_ranges).alias(f"{name}_below")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
        )
    )
    running_window = cumulative_window(Window.partitionBy(range_key).orderBy("value"))
    running_totals = {
        f"{name}_so_far": F.zeroifnull(f"{name}_below")
        + F.sum(name).over(running_window)
        for name in sum_columns
    }
    temp_columns = ["_range", *(f"{name}_below" for name in sum_columns)]
    return (
        partitioned.join(offsets, range_key)
        .withColumns(running_totals)
        .drop(*temp_columns)
    )


def profile_features(matrix: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, sample stddev and exact median per feature and class."""
    group_columns = ["feature", "label"]
    counts = (
        unpivot_features(matrix, "label")
        .groupBy(*group_columns, "value")
        .agg(F.count("*").alias("n"))
    )
    ranked = add_running_totals(
        counts.withColumn("mass", F.expr("n * value")), group_columns, ["n", "mass"]
    )
    median_ranks = (F.expr("(n_total + 1) div 2"), F.expr("n_total div 2 + 1"))
    lower_median, upper_median = (
        F.max(F.when(_contains_rank(rank), F.col("value"))) for rank in median_ranks
    )
    sum_of_squares = F.expr("sum(n * pow(value - mass_total / n_total, 2))")
    return ranked.groupBy(group_columns).agg(
        F.sum("n").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum("mass") / F.sum("n")).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("stddev_value"),
        (lower_median / 2 + upper_median / 2).alias("median_value"),
    )


def find_best_single_thresholds(examples: DataFrame) -> DataFrame:
    """Find each feature's most accurate threshold rule: "above" or "at or below" one of its values.

    Ties are broken by the smaller threshold, then in favour of "above".
    """
    counts = (
        unpivot_features(examples, "label_index")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.sum("label_index").alias("positives"))
    )
    n_correct_above = F.expr(
        "(n_so_far - positives_so_far) + (positives_total - positives_so_far)"
    )
    n_correct_below = F.col("n_total") - n_correct_above
    rules = add_running_totals(counts, ["feature"], ["n", "positives"]).select(
        "feature",
        "n_total",
        F.least(n_correct_above, n_correct_below).alias("n_wrong"),
        F.col("value").alias("threshold"),
        F.when(n_correct_above >= n_correct_below, "above")
        .otherwise("at_or_below")
        .alias("side"),
    )
    best_rule = F.min(F.struct("n_wrong", "threshold", "side"))
    n_correct = F.col("n_total") - F.col("best.n_wrong")
    return (
        rules.groupBy("feature", "n_total")
        .agg(best_rule.alias("best"))
        .select(
            "feature",
            "best.threshold",
            F.col("best.side").alias("direction"),
            n_correct.alias("n_correct"),
            (n_correct / F.col("n_total")).alias("accuracy"),
        )
    )


def compute_feature_drift(
    stored: DataFrame, live: DataFrame, n_bins: int = DRIFT_BINS
) -> DataFrame:
    """Count both datasets in the quantile bins of ``stored`` and compute each feature's PSI.

    Returns no rows if either dataset is empty.
    """
    edges = compute_quantile_edges(stored, n_bins)
    binned_dfs = [
        df.select(
            F.lit(is_stored).alias("is_stored"),
            *(_bin_no(feature, edges[feature]).alias(feature) for feature in FEATURES),
        )
        for df, is_stored in ((stored, True), (live, False))
    ]
    is_stored = F.col("is_stored")
    bin_counts = (
        unpivot_features(binned_dfs[0].union(binned_dfs[1]), "is_stored")
        .groupBy("feature", F.col("value").alias("bin_no"))
        .agg(
            F.count_if(is_stored).alias("n_stored"),
            F.count_if(~is_stored).alias("n_live"),
        )
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        "stored_share": F.try_divide(
            "n_stored", F.sum("n_stored").over(feature_window)
        ),
        "live_share": F.try_divide("n_live", F.sum("n_live").over(feature_window)),
    }
    stored_share, live_share = (F.greatest(name, F.lit(_MIN_SHARE)) for name in shares)
    psi = F.sum((live_share - stored_share) * F.log(live_share / stored_share)).over(
        feature_window
    )
    return (
        bin_counts.withColumns(shares)
        .dropna()
        .select(*bin_counts.columns, psi.alias("psi"))
    )


def compute_quantile_edges(df: DataFrame, n_bins: int) -> dict[str, list[float]]:
    """Return each feature's distinct values at ranks ``ceil(k * n / n_bins)``, 0 < k < n_bins."""
    counts = (
        unpivot_features(df).groupBy("feature", "value").agg(F.count("*").alias("n"))
    )
    # A value is a bin edge if including its rows increases the number of quantiles reached.
    quantiles_reached = F.least(
        F.expr(f"n_so_far * {n_bins} div n_total"), F.lit(n_bins - 1)
    )
    quantiles_before = F.expr(f"(n_so_far - n) * {n_bins} div n_total")
    ranked = add_running_totals(counts, ["feature"], ["n"])
    edge_rows = (
        ranked.filter(quantiles_reached > quantiles_before)
        .select("feature", "value")
        .collect()
    )
    return {
        name: sorted(row.value for row in edge_rows if row.feature == name)
        for name in FEATURES
    }


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.expr("n_so_far - n + 1"), F.col("n_so_far"))


def _bin_no(feature: str, edges: Sequence[float]) -> Column:
    edge_indicators = (
        f"int({feature} - {edge!r}D > {_EDGE_TOLERANCE}D)" for edge in edges
    )
    return F.expr(" + ".join(["0", *edge_indicators]))
