"""Partitioned Parquet tables that support incremental updates.

Both table types use plain ``name=value`` folders that any Parquet reader can open, and both assume
a single writer. Partition values are low-cardinality, such as calendar months, so partition and
file lists are handled on the driver; rows are never collected.

An update writes its new files once, to a staging folder, and then commits them by renaming.
Replaced files are moved to ``_retired``, which readers ignore.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.session import temporary_setting
from hangarcast.sources.storage import (
    exists,
    list_names,
    move,
    read_json,
    create_small_dataframe,
    write_json,
)
from hangarcast.sources.workspace import Scratch

# Maximum open partition writers per task. Beyond this, Spark sorts the task's remaining rows.
_MAX_OPEN_FILES = 64


@dataclass(frozen=True, eq=False)
class _PartitionedTable:
    """Base table. Rows with the same ``cluster`` value, such as a day, go to the same files."""

    spark: SparkSession
    path: str
    schema: str
    partition: Column
    partition_name: str = "month"
    cluster: Column | None = None

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted."""
        prefix = f"{self.partition_name}="
        names = list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, sorted."""
        return sorted(
            row[0] for row in df.select(self.partition).distinct().collect() if row[0]
        )

    def recover(self) -> None:
        """Complete an interrupted commit. Only the writer may call this."""
        pending = read_json(self.spark, self._pending)
        if pending:
            self._publish(pending["staged"], pending["replaced"])

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_name}={partition}"

    def _scan(self, schema: str, partitions: Collection[str] | None) -> DataFrame:
        selected = [
            p for p in self.partitions() if partitions is None or p in partitions
        ]
        if not selected:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, {self.partition_name} string")
        df = reader.option("basePath", self.path).parquet(*map(self._folder, selected))
        return df.drop(self.partition_name)

    def _placed(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column. Rebalancing coalesces small clusters and splits large ones."""
        partitioned_df = df.withColumn(self.partition_name, self.partition)
        if not rebalance:
            return partitioned_df
        cluster_key = self.partition if self.cluster is None else self.cluster
        clustered_df = partitioned_df.withColumn("_cluster", cluster_key)
        return clustered_df.hint("rebalance", "_cluster").drop("_cluster")

    def _overwrite(self, df: DataFrame, *subpartition_cols: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        with _disable_write_sort(df):
            writer.mode("overwrite").parquet(
                self.path, partitionBy=[self.partition_name, *subpartition_cols]
            )

    def _replace(
        self, old_paths: list[str], df: DataFrame, *subpartition_cols: str
    ) -> None:
        """Replace files or folders with ``df``. ``old_paths`` are relative to the table root."""
        with Scratch(self.spark, f"{self.path}/_merge") as staging:
            with _disable_write_sort(df):
                df.write.parquet(
                    staging.folder,
                    partitionBy=[self.partition_name, *subpartition_cols],
                )
            write_json(
                self.spark,
                self._pending,
                {"staged": staging.name, "replaced": old_paths},
            )
            self._publish(staging.name, old_paths)

    def _publish(self, commit_id: str, old_paths: list[str]) -> None:
        """Commit staged files, skipping any renames that have already completed."""
        spark = self.spark
        staging_dir = f"{self.path}/_merge/{commit_id}"
        for name in old_paths:
            retired_path = f"{self.path}/_retired/{commit_id}/{name}"
            if not exists(spark, retired_path):
                move(spark, f"{self.path}/{name}", retired_path)
        for folder in list_names(spark, staging_dir):
            if folder.startswith(f"{self.partition_name}="):
                for name in list_names(spark, f"{staging_dir}/{folder}"):
                    move(
                        spark,
                        f"{staging_dir}/{folder}/{name}",
                        f"{self.path}/{folder}/{name}",
                    )
        write_json(spark, self._pending, None)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_merge/pending.json"


class AppendResult(NamedTuple):
    """The rows of an appended batch and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


@dataclass(frozen=True, eq=False)
class BatchLog(_PartitionedTable):
    """An append-only table of numbered batches. Retrying the last batch overwrites it.

    Once a partition holds more than ``max_batches`` earlier batches, they are compacted into the
    latest of them. ``condense`` reduces rows during compaction; it is required if order matters.
    """

    condense: Callable[[DataFrame], DataFrame] | None = None
    max_batches: int = 24

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the ``batch`` column."""
        return self._scan(f"{self.schema}, batch bigint", partitions)

    def append(self, df: DataFrame, batch_id: int) -> AppendResult:
        """Write one batch and return its stored rows and partitions."""
        self.recover()
        self._overwrite(self._placed(df).withColumn("batch", F.lit(batch_id)), "batch")
        folders = {p: f"{self._folder(p)}/batch={batch_id}" for p in self.partitions()}
        written = {
            p: folder for p, folder in folders.items() if exists(self.spark, folder)
        }
        if not written:
            return AppendResult(create_small_dataframe(self.spark, [], self.schema), [])
        for partition in written:
            self._compact(partition, batch_id)
        return AppendResult(
            self.spark.read.schema(self.schema).parquet(*written.values()), [*written]
        )

    def earlier(self, batch_id: int, partitions: Collection[str]) -> DataFrame:
        """Read the batches before ``batch_id``, excluding any failed attempt at it. Writer only."""
        self.recover()
        return self.read(partitions).filter(F.col("batch") < batch_id)

    def _compact(self, partition: str, batch_id: int) -> None:
        names = list_names(self.spark, self._folder(partition))
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        earlier_ids = [i for i in batch_ids if i < batch_id]
        if len(earlier_ids) > self.max_batches:
            df = self.earlier(batch_id, [partition])
            compacted_df = self._placed(self.condense(df) if self.condense else df)
            old_paths = [
                f"{self.partition_name}={partition}/batch={i}" for i in earlier_ids
            ]
            self._replace(
                old_paths,
                compacted_df.withColumn("batch", F.lit(max(earlier_ids))),
                "batch",
            )


class KeyedTable(_PartitionedTable):
    """A table that supports upserts by key. A merge rewrites only files with matching keys."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self._scan(self.schema, partitions)

    def write(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite every partition present in ``df``."""
        self.recover()
        self._overwrite(self._placed(df, rebalance))
        write_json(self.spark, self._pending, None)

    def is_written(self) -> bool:
        """Return whether any write has completed. A failed first write may leave partial data."""
        return exists(self.spark, self._pending)

    def write_partition(self, partition: str, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty."""
        df.write.parquet(self._folder(partition), mode="overwrite")

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing ones with the same key. ``df`` is evaluated once."""
        self.recover()
        if not self.partitions():
            self.write(df)
            return
        with Scratch(self.spark) as scratch:
            materialized_df = scratch.keep(df)
            self.merge(materialized_df, key_cols, outdated=materialized_df)

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        outdated: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the existing rows whose key is in ``outdated``, and insert ``df``.

        ``outdated`` must include every key in ``df``; its other keys are deleted. Pass the
        ``partitions`` containing those keys, if known, to avoid an extra scan. For files with no
        matching keys, only the key columns are read.

        An interrupted merge never loses data: ``recover`` completes it.
        """
        self.recover()
        existing_partitions = self.partitions()
        if existing_partitions and partitions is None:
            partitions = self.partitions_of(outdated)
        affected = [p for p in existing_partitions if p in partitions]
        if not affected:
            self.write(df)
            return
        keys_df = outdated.select(*key_cols)
        merged_df = self._placed(df)
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias("_file")
        matched_df = (
            self.read(affected)
            .select(*key_cols, file_col)
            .join(keys_df, list(key_cols), "left_semi")
        )
        files = [row[0] for row in matched_df.select("_file").distinct().collect()]
        if files:
            existing_df = self.spark.read.schema(self.schema).parquet(
                *(f"{self.path}/{f}" for f in files)
            )
            # Unchanged rows are already clustered, so copy them without rebalancing.
            unchanged_df = self._placed(
                existing_df.join(keys_df, list(key_cols), "left_anti"), rebalance=False
            )
            merged_df = merged_df.unionByName(unchanged_df)
        self._replace(files, merged_df)

    def compact(self, partition: str) -> None:
        """Rewrite a partition to compact the small files left by repeated merges."""
        self.recover()
        names = list_names(self.spark, self._folder(partition))
        files = [f"{self.partition_name}={partition}/{name}" for name in names]
        self._replace(files, self._placed(self.read([partition])))


def _disable_write_sort(df: DataFrame) -> AbstractContextManager[None]:
    """Enable concurrent output writers so tasks need not sort rows by partition before writing."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    return temporary_setting(df.sparkSession, setting, str(_MAX_OPEN_FILES))
