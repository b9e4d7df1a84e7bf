"""I/O helpers for Parquet tables, small JSON files and listings on any Hadoop file system."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_with_metrics(
    df: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return write_table(observed_df, path, partition_by), observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so Spark knows their exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within one file system, creating the target's parent if needed."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names out of the JVM."""
    return len(df._jdf.inputFiles())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. Dates and times are serialized as strings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return ``None`` if missing, or left empty by an interrupted write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        content = stream.readAllBytes()
    finally:
        stream.close()
    return json.loads(content) if content else None
