"""Approximate aggregations that scan every row but shuffle only mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.domain import FEATURES
from hangarcast.functions.columns import with_pushdown_barrier, array_literal
from hangarcast.functions.file_names import aircraft_from_file_name
from hangarcast.functions.parsing import readable_day, readable_number
from hangarcast.session import temporary_setting
from hangarcast.sources.workspace import pinned

# A quantile's rank error is at most the row count divided by the accuracy. Bands need one sketch
# per aircraft in every task, so they use a lower accuracy to keep the sketches small.
BIN_ACCURACY = 1_000
BAND_ACCURACY = 250
# Above this many aircraft, a task falls back to sort-based aggregation. Spark's default is 128.
BANDS_PER_TASK = 16_384
SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def estimate_feature_bins(examples: DataFrame, n_bins: int = 32) -> DataFrame:
    """Estimate the cut points that split each feature into ``n_bins`` equal-frequency bins."""
    quantiles = array_literal([k / n_bins for k in range(1, n_bins)], "double")
    cut_points = (
        F.percentile_approx(F.col(name).cast("double"), quantiles, BIN_ACCURACY).alias(
            name
        )
        for name in FEATURES
    )
    return (
        examples.agg(F.count("*").alias("n_rows"), *cut_points)
        .unpivot("n_rows", FEATURES, "feature", "cuts")
        .select("feature", "n_rows", F.posexplode("cuts").alias("index", "cut_value"))
        .select("feature", (F.col("index") + 1).alias("cut_no"), "n_rows", "cut_value")
    )


def estimate_sensor_bands(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each aircraft's valid sensor values.

    The result is materialised eagerly so the sort fallback threshold is raised only for this job.
    """
    reading = with_pushdown_barrier(reading=readable_number(F.col("value_text")))
    percentiles = F.percentile_approx("reading", [0.05, 0.5, 0.95], BAND_ACCURACY)
    bands = (
        readings.select(aircraft_from_file_name().alias("aircraftid"), reading)
        .filter("reading IS NOT NULL")
        .groupBy("aircraftid")
        .agg(F.count("*").alias("n_values"), percentiles.alias("band"))
        .selectExpr(
            "aircraftid",
            "n_values",
            "band[0] AS p05",
            "band[1] AS p50",
            "band[2] AS p95",
        )
    )
    with temporary_setting(
        readings.sparkSession, SORT_FALLBACK_SETTING, str(BANDS_PER_TASK)
    ):
        return pinned(bands)


def estimate_active_fleet(readings: DataFrame) -> DataFrame:
    """Count sensor lines and estimate distinct flights and aircraft per reading day.

    The trailing 7-day estimate merges the daily HyperLogLog sketches, so readings are scanned once.
    """
    # Hash first: a sketch ignores empty strings, and a short file name yields an empty aircraft ID.
    hashed_readings = readings.select(
        F.xxhash64("file_name").alias("flight"),
        F.xxhash64(aircraft_from_file_name()).alias("aircraft"),
        with_pushdown_barrier(reading_day=readable_day(F.col("date_text"))),
    )
    daily_sketches = (
        hashed_readings.filter("reading_day IS NOT NULL")
        .groupBy("reading_day")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("flight", HLL_LOG_REGISTERS)).alias(
                "flights"
            ),
            F.hll_sketch_agg("aircraft", HLL_LOG_REGISTERS).alias("fleet"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("reading_day", "days_later").alias("reading_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_lines"))).alias("n_lines"),
            F.max(F.when(is_same_day, F.col("flights"))).alias("approx_flights"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("fleet"))).alias(
                "approx_aircraft"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("fleet")).alias("approx_aircraft_7d"),
        )
        .filter("n_lines IS NOT NULL")
    )
