"""Column helpers that avoid name collisions between temporary columns and the caller's columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names.

    The struct is evaluated once per row: it is wrapped in a generator (``explode``), which stops
    Spark from pushing down later filters and duplicating the expression.
    """
    existing_names = {name.lower() for name in df.columns}
    temp_col = "_fields"
    while temp_col in existing_names:
        temp_col += "_"
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )
