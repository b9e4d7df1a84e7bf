"""Join helpers that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows to broadcast.
BROADCAST_ROWS = 500_000
# Approximate maximum number of narrow rows per task in a sort-merge join.
SORTED_ROWS = 1_000_000
_MAX_REPLICAS = 64


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``n_rows`` is small; otherwise Spark shuffles it."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def anti_join_keys(
    df: DataFrame, keys: DataFrame, join_key: str, n_keys: int
) -> DataFrame:
    """Anti-join the materialised ``df`` on ``join_key`` against the ``n_keys`` rows of ``keys``.

    If ``keys`` is too large to broadcast, use at least one partition per ``SORTED_ROWS`` rows.
    """
    if n_keys <= BROADCAST_ROWS:
        return df.join(F.broadcast(keys), join_key, "left_anti")
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min_partitions, math.ceil(df.count() / SORTED_ROWS))
    return df.repartition(n_partitions, join_key).join(
        keys.repartition(n_partitions, join_key), join_key, "left_anti"
    )


def replicated_left_join(
    df: DataFrame, lookup: DataFrame, join_key: Sequence[str], n_lookup_rows: int
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` that is unique by ``join_key``, scanning ``df`` once.

    If ``n_lookup_rows`` exceeds the broadcast limit, the lookup is replicated for every salt and
    ``df`` is salted by a hash of all its columns.
    """
    if n_lookup_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(join_key), "left")
    n_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_REPLICAS
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(n_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated_lookup, [*join_key, "_salt"], "left").drop("_salt")


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Sequence[str],
    row_id: str,
    only: Column | None = None,
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` that is unique by ``join_key``, salting to reduce skew.

    Rows are salted by ``row_id``. The lookup is replicated only for the (key, salt) pairs that
    occur, so rare keys add no overhead and hot keys are spread across all tasks. If ``only`` is
    given, lookup rows are fetched just for the pairs of rows that satisfy that condition.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(n_salts)))
    salted_key = [*join_key, "_salt"]
    eligible_rows = salted if only is None else salted.filter(only)
    salted_lookup = (
        eligible_rows.select(salted_key).distinct().join(lookup, list(join_key))
    )
    return salted.join(salted_lookup, salted_key, "left").drop("_salt")
