"""Readers for the lake's input tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.columns import timestamp_ntz_literal
from hangarcast.sources.schemas import LAKE_SCHEMAS

# Arrival timestamp column of each feed, in the same order as the Feeds fields.
ARRIVAL_COLUMNS = ("loaded_at", "landed_at", "recorded_at")


class Feeds(NamedTuple):
    """The three inputs to the feature matrix, as batch or streaming DataFrames."""

    usage: DataFrame
    readings: DataFrame
    events: DataFrame

    def where_arrival(self, condition: Callable[[str], Column]) -> "Feeds":
        """Filter each feed by ``condition``, which receives the name of its arrival column."""
        return Feeds(
            *(
                feed.filter(condition(column))
                for feed, column in zip(self, ARRIVAL_COLUMNS)
            )
        )

    def arrived_before(self, cutoff: datetime) -> "Feeds":
        """Return the rows that arrived strictly before ``cutoff``, a timezone-naive datetime."""
        return self.where_arrival(
            lambda column: F.col(column) < timestamp_ntz_literal(cutoff)
        )


@dataclass(frozen=True)
class Lake:
    """Reads each table with its declared schema, using the files present at read time."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LAKE_SCHEMAS[name]).parquet(self.path(name))

    def usage(self) -> DataFrame:
        """Read the warehouse's usage fact table, typically one row per flight."""
        return self.table("aircraft_utilization")

    def readings(self) -> DataFrame:
        """Read archived sensor files, one row per line, with fields as unparsed strings."""
        return self.table("sensor_readings")

    def deliveries(self) -> DataFrame:
        """Read sensor files that have landed but are not archived, each as a single string."""
        return self.table("sensor_files")

    def events(self) -> DataFrame:
        """Read maintenance events for all event types and subsystems."""
        return self.table("maintenance_events")

    def requests(self) -> DataFrame:
        """Read raw prediction requests, including retries."""
        return self.table("prediction_requests")

    def text_matrix(self) -> DataFrame:
        """Read the training matrix stored as strings, without aircraft or date columns."""
        return self.table("training_matrix")

    def model_nodes(self) -> DataFrame:
        """Read saved decision trees, one row per node."""
        return self.table("model_nodes")

    def feeds(self) -> Feeds:
        """Read the usage, sensor and maintenance feeds."""
        return Feeds(self.usage(), self.readings(), self.events())
