"""External data sources: database tables and exported files.

Locations and credentials always come from the caller. External schemas are not guaranteed, so
they are validated before use; otherwise a missing Parquet column would be read as nulls.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class Source(Protocol):
    """A data source that can be loaded as a DataFrame."""

    def load(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class FileSource:
    """A file source in any format Spark supports. CSV files are expected to have a header."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        # Without enforceSchema=false, a CSV file with reordered columns is silently misread.
        defaults = (
            {"header": "true", "enforceSchema": "false"} if self.format == "csv" else {}
        )
        return spark.read.load(self.path, self.format, **{**defaults, **self.options})


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partitioning options for parallel JDBC reads. Rows outside the bounds are still read."""

    column: str
    lower_bound: str
    upper_bound: str
    count: int


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC table source, read with column pruning and predicate pushdown.

    ``options`` holds additional JDBC options, such as the user and password; neither these nor the
    URL appear in error messages. Without ``slices``, the table is read as a single partition.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: JdbcPartitioning | None = None

    def reader_options(self) -> dict[str, str]:
        """Build the JDBC reader options; caller-supplied options take precedence."""
        # Some databases send the whole result set at once unless a fetch size is set.
        options = {"url": self.url, "dbtable": self.table, "fetchsize": "10000"}
        options["preferTimestampNTZ"] = "true"
        if self.slices:
            options["partitionColumn"] = self.slices.column
            options["lowerBound"] = self.slices.lower_bound
            options["upperBound"] = self.slices.upper_bound
            options["numPartitions"] = str(self.slices.count)
        return {**options, **self.options}

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(**self.reader_options()).load()


def create_source(config: Mapping[str, Any]) -> Source:
    """Create a ``JdbcSource`` from ``config`` if it has a ``url``, otherwise a ``FileSource``."""
    if "url" not in config:
        return FileSource(**config)
    partitioning = (
        JdbcPartitioning(**config["slices"]) if config.get("slices") else None
    )
    return JdbcSource(**{**config, "slices": partitioning})


def read_source(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read and cast ``schema`` columns, matched case-insensitively; failed casts become null."""
    df = source.load(spark)
    expected_schema = StructType.fromDDL(schema)
    source_columns = {name.lower(): name for name in df.columns}
    missing = [name for name in expected_schema.names if name not in source_columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; it has {df.columns}"
        )
    return df.select(
        *(
            F.col(source_columns[f.name]).try_cast(f.dataType).alias(f.name)
            for f in expected_schema
        )
    )
