"""Intermediate table and join utilities shared by the corpus-wide operators."""

import math
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hangarcast.operators.joins import broadcast_if_small
from hangarcast.session import temporary_setting
from hangarcast.sources.storage import resolve_hadoop_path
from hangarcast.sources.workspace import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Rows can be megabytes long. Small row groups, size-checked from the first row, bound memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_TASKS_PER_CORE, _TINY_FILE_BYTES = 10, 1 << 20


class WorkTables:
    """Parquet tables in a new folder under ``spark.checkpoint.dir``, which outlive executors.

    A step's shuffle files are released once its table is written, so the disk that a job needs is
    that of its largest step. Tables that are not dropped stay, for a lazy result to read.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` to Parquet and return a DataFrame backed by the written files."""
        return self.keep_measured(rows)[0]

    def keep_measured(
        self, rows: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``keep``, but also return aggregate metrics computed during the write."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        table, metrics = write_compact(rows, path, **metric_exprs)
        self._paths[table] = path
        return table, metrics

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``keep``, but also return the row count."""
        table, metrics = self.keep_measured(rows, n=F.count("*"))
        return table, metrics["n"]

    def keep_bucketed(self, rows: DataFrame, n_buckets: int, key: str) -> DataFrame:
        """Like ``keep``, but bucket rows already partitioned by ``repartition(n_buckets, key)``.

        Downstream steps can group by ``key`` without a shuffle. Spark only writes buckets through
        the catalog, so the files are registered as an external table until they have been loaded.
        """
        spark = self.spark
        name = f"work_{uuid.uuid4().hex}"
        file_system, location = resolve_hadoop_path(spark, f"{self.folder}/{name}")
        path = file_system.makeQualified(location).toString()
        writer = rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).bucketBy(n_buckets, key)
        # Each task writes one bucket. Allowing a second concurrent writer lets Spark skip the sort.
        with (
            temporary_setting(spark, _MAX_FILE_WRITERS_SETTING, "2"),
            temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
        ):
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")
        try:
            table = spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given tables, which must have been written by this instance."""
        for table in tables:
            file_system, location = resolve_hadoop_path(
                self.spark, self._paths.pop(table)
            )
            file_system.delete(location, True)

    def drop_all_but(self, *tables: DataFrame) -> None:
        """Delete every table written by this instance except ``tables``."""
        self.drop(*(self._paths.keys() - set(tables)))


def write_compact(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet table, or ``append`` to one, and clean up the upstream shuffle files.

    Returns the stored table and the observed values of the aggregates in ``metric_exprs``.
    """
    spark = rows.sparkSession
    observation = Observation()
    rows = _avoid_small_files(rows)
    if metric_exprs:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        writer = rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).mode(
            "append" if append else "error"
        )
        writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(rows.schema).parquet(path), (
        observation.get if metric_exprs else {}
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by id and keeping the maximum text.

    All rows with a null id are retained. Texts are shuffled only if there are duplicate ids.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    id_counts_df = texts_df.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids_df = id_counts_df.filter(F.col("count") > 1).select("doc_id")
    n_duplicate_ids = duplicate_ids_df.count()
    if not n_duplicate_ids:
        return texts_df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df, n_duplicate_ids)
    deduped_df = (
        texts_df.join(duplicate_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return texts_df.join(duplicate_ids_df, "doc_id", "anti").union(deduped_df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count, so AQE won't coalesce it."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def compute_shard_count(
    spark: SparkSession, n_records: int, records_per_shard: int
) -> int:
    """Return the number of shards needed for about ``records_per_shard`` records each.

    Shards may shrink to a quarter of that size to keep all tasks busy.
    """
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(4 * n_records / records_per_shard)
    )
    return max(math.ceil(n_records / records_per_shard), parallelism, 1)


def compute_bucket_count(
    spark: SparkSession, n_records: int, records_per_bucket: int
) -> int:
    """Return ``compute_shard_count``, capped at Spark's maximum number of buckets per table."""
    return min(
        compute_shard_count(spark, n_records, records_per_bucket),
        int(spark.conf.get(_MAX_BUCKETS_SETTING)),
    )


def deliver(df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    """Repartition by the ids in ``bucket_col``, assigning buckets to partitions round-robin."""
    n_partitions = min(get_shuffle_partitions(df.sparkSession), n_buckets)
    return df.repartitionById(n_partitions, F.col(bucket_col))


def join_salting_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    row_id: str,
    rows_per_salt: int = 64,
) -> DataFrame:
    """Join ``rows`` to a materialised ``lookup_df``, salting hot keys to avoid skew.

    ``lookup_df`` must be unique by ``key``, with the number of matching rows in ``count_col``.
    Only the most frequent keys are salted, 16 per shuffle partition, which bounds the broadcast
    size. Any other key accounts for less than 1/16 of an average partition's rows.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    # Salts are hash-partitioned, so several per partition are needed to balance the load.
    salt_count = F.least(
        F.ceil(F.col(count_col) / rows_per_salt), F.lit(16 * n_partitions)
    )
    skewed_df = lookup_df.filter(F.col(count_col) > rows_per_salt).orderBy(
        F.desc(count_col), key
    )
    hot_keys_df = F.broadcast(
        skewed_df.limit(16 * n_partitions).select(key, salt_count.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def _avoid_small_files(rows: DataFrame) -> DataFrame:
    """Repartition small inputs to one file per core if shuffle partitions far outnumber cores.

    The session is tuned for the full corpus, but most steps only read small tables of ids.
    """
    spark = rows.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    n_cores = spark.sparkContext.defaultParallelism
    if n_partitions <= _TASKS_PER_CORE * n_cores:
        return rows
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    return (
        rows.repartition(n_cores) if n_bytes < n_partitions * _TINY_FILE_BYTES else rows
    )
