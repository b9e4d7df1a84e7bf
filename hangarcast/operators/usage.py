"""Usage facts from the warehouse: flight hours, cycles and delayed minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, OK
from hangarcast.functions.parsing import finite_or_null, is_registration

MEASURES = ["fh", "fc", "dm"]
USAGE_STATUSES = (OK, "null_key", "bad_measure")


def validate_usage(usage: DataFrame) -> DataFrame:
    """Cast the usage measures and add a ``status`` that flags null keys and invalid measures."""
    status = (
        F.when(_any_null(DAY_KEY), "null_key")
        .when(_any_null(MEASURES), "bad_measure")
        .otherwise(OK)
    )
    return _with_measures(usage).select(*DAY_KEY, *MEASURES, status.alias("status"))


def aggregate_usage_daily(usage: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum valid rows by aircraft, day and any ``extra_keys``. Rows are not deduplicated."""
    return (
        _with_measures(usage)
        .dropna(subset=[*DAY_KEY, *MEASURES])
        .groupBy(*DAY_KEY, *extra_keys)
        .agg(*measure_sums(), F.count("*").alias("n_rows"))
    )


def measure_sums() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def compute_usage_quality(usage: DataFrame) -> DataFrame:
    """Count null keys, invalid measures and IDs, truncated rows and duplicates per load day."""
    distinct_rows = _with_measures(
        usage.groupBy(usage.columns).agg(F.count("*").alias("copies"))
    )
    has_fraction = (F.col("flightcycles") != F.col("fc")) | (
        F.col("delayedminutes") != F.col("dm")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return distinct_rows.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.sum("copies").alias("n_rows"),
        count_rows_where(_any_null(DAY_KEY)).alias("n_null_key"),
        count_rows_where(_any_null(MEASURES)).alias("n_bad_measure"),
        count_rows_where(~is_registration(F.col("aircraftid"))).alias("n_bad_id"),
        count_rows_where(has_fraction).alias("n_truncated"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def _with_measures(usage: DataFrame) -> DataFrame:
    """Add typed measures. Cycles and minutes are truncated per row, so 2.9 and 2.9 sum to 4."""
    return usage.withColumns(
        {
            "fh": finite_or_null(F.col("flighthours")),
            "fc": F.col("flightcycles").try_cast("bigint"),
            "dm": F.col("delayedminutes").try_cast("bigint"),
        }
    )


def _any_null(columns: list[str]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))
