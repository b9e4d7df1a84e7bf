"""Small general-purpose column helpers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for ``select`` so they are evaluated once per row despite downstream filters.

    Predicate pushdown inlines projected expressions into the filter, so expensive ones are
    re-evaluated for each reference. Wrapping them in a generator blocks the pushdown.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").try_cast(
        f"array<{element_type}>"
    )


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the local time zone."""
    return F.lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def month_of(day: Column | str) -> Column:
    """Return the month of a date as ``yyyy-MM``."""
    return F.substring(F.to_date(day).cast("string"), 1, len("yyyy-MM"))


def aircraft_history_window() -> WindowSpec:
    """Return a per-aircraft window ordered by date, with ``rangeBetween`` in calendar days.

    Use only on rows that are unique per aircraft and day. Partition size is then bounded by the
    number of days, regardless of how many readings or events the aircraft has.
    """
    return Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
