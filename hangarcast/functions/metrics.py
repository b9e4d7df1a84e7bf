"""Classification metrics with Maintenance as the positive class.

All metrics derive from the confusion matrix, so they need only one pass over the predictions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_counts() -> list[Column]:
    """Aggregate ``tp``, ``fp``, ``fn`` and ``tn`` from ``prediction`` and ``label_index``."""
    predicted = F.col("prediction") == 1
    actual = F.col("label_index") == 1
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    ]


def classification_metrics(*names: str) -> list[Column]:
    """Compute the named metrics (all by default) from the ``confusion_counts`` columns.

    Weighted metrics average the two classes by support. For recall the weights cancel out, so
    weighted recall always equals accuracy.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    positives, negatives = tp + fn, tn + fp
    total = positives + negatives
    accuracy = safe_divide(tp + tn, total)
    pos_precision = safe_divide(tp, tp + fp)
    neg_precision = safe_divide(tn, tn + fn)
    metrics = {
        "accuracy": accuracy,
        "weighted_recall": accuracy,
        "weighted_precision": safe_divide(
            positives * pos_precision + negatives * neg_precision, total
        ),
        "maintenance_recall": safe_divide(tp, positives),
        "maintenance_precision": pos_precision,
        "nonmaintenance_recall": safe_divide(tn, negatives),
        "nonmaintenance_precision": neg_precision,
    }
    return [metrics[name].alias(name) for name in names or metrics]
