"""Class labels, label encoding and a deterministic train/validation split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.domain import MAINTENANCE, NON_MAINTENANCE, TRAIN, VALIDATION

TRAIN_FRACTION = 0.7

_SPLIT_RESOLUTION = 1_000_000


def class_name(needs_maintenance: Column) -> Column:
    """Return ``Maintenance`` if the condition is true, or ``NonMaintenance`` if false or null."""
    return F.when(needs_maintenance, MAINTENANCE).otherwise(NON_MAINTENANCE)


def class_index(label: Column) -> Column:
    """Encode ``Maintenance`` as 1, ``NonMaintenance`` as 0 and any other value as null.

    The mapping is fixed rather than fitted, so it stays stable when class frequencies change.
    """
    return F.when(label == MAINTENANCE, 1).when(label == NON_MAINTENANCE, 0)


def assign_split(*key_cols: str, train_share: float = TRAIN_FRACTION) -> Column:
    """Assign each row to ``train`` or ``validation`` by hashing its key columns.

    Unlike a random split, this does not depend on partitioning, task retries or other rows, so a
    row stays in the same split as the data grows.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_SPLIT_RESOLUTION))
    return F.when(bucket < train_share * _SPLIT_RESOLUTION, TRAIN).otherwise(VALIDATION)
