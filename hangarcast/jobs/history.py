"""Build point-in-time snapshots of the feature matrix from a single scan of the raw data.

``operators.matrix.matrix_as_of`` rescans all sensor readings for each as-of time. This module
pre-aggregates them once into partial sums per flight and arrival date.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, DEFAULT_TARGET, Target
from hangarcast.operators.flights import (
    flight_parts,
    aggregate_sensor_daily,
    merge_flight_parts,
)
from hangarcast.operators.labels import with_label
from hangarcast.operators.matrix import join_daily_features, filter_mature_labels
from hangarcast.operators.usage import measure_sums, aggregate_usage_daily
from hangarcast.sources.lake import ARRIVAL_COLUMNS, Feeds
from hangarcast.sources.storage import write_table


@dataclass(frozen=True)
class FeedHistory:
    """Partial usage and flight aggregates plus events, each with an ``arrived_on`` date."""

    usage_parts: DataFrame
    flight_parts: DataFrame
    events: DataFrame

    @classmethod
    def store(cls, feeds: Feeds, output: str) -> "FeedHistory":
        """Pre-aggregate the feeds and write the partial sums to ``<output>/history``."""
        loaded_on, landed_on, recorded_on = (
            F.to_date(col_name).alias("arrived_on") for col_name in ARRIVAL_COLUMNS
        )
        return cls(
            write_table(
                aggregate_usage_daily(feeds.usage, loaded_on), f"{output}/history/usage"
            ),
            write_table(
                flight_parts(feeds.readings, landed_on), f"{output}/history/flights"
            ),
            feeds.events.select("*", recorded_on),
        )

    def before(self, as_of_date: date) -> "FeedHistory":
        """Filter the history to records that arrived strictly before ``as_of_date``."""
        tables = (self.usage_parts, self.flight_parts, self.events)
        return FeedHistory(
            *(table.filter(F.col("arrived_on") < as_of_date) for table in tables)
        )

    def usage_days(self) -> DataFrame:
        """Sum usage per aircraft and day across all arrival dates."""
        return self.usage_parts.groupBy(DAY_KEY).agg(*measure_sums())

    def flights(self) -> DataFrame:
        """Merge partial flight aggregates across arrival dates into one row per file."""
        return merge_flight_parts(self.flight_parts)

    def matrix_as_of(
        self, as_of_date: date, target: Target = DEFAULT_TARGET
    ) -> DataFrame:
        """Build the matrix as of the start of ``as_of_date``, keeping rows with mature labels."""
        snapshot = self.before(as_of_date)
        features = join_daily_features(
            snapshot.usage_days(), aggregate_sensor_daily(snapshot.flights())
        )
        return filter_mature_labels(
            with_label(features, snapshot.events, target), as_of_date, target
        )
