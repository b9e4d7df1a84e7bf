"""Parse raw sensor files, resolving columns from each file's header.

A delivery is a row of ``file_name``, ``landed_at`` and ``csv_text``. Lines end in LF or CRLF, and
empty lines are skipped. Fields are semicolon-delimited and never quoted. The first line is the
header: column names are case-insensitive and may appear in any order, and the first occurrence of
a repeated name is used. Rows with the same file name and landing time are duplicates, and a later
delivery of a file supersedes earlier ones.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.domain import OK
from hangarcast.functions.columns import with_pushdown_barrier
from hangarcast.functions.file_names import aircraft_from_file_name
from hangarcast.functions.parsing import readable_number, readable_time
from hangarcast.operators.flights import parse_day_and_reading, first_readable_day
from hangarcast.operators.joins import broadcast_if_small

DELIVERY_KEY = ["file_name", "landed_at"]

# Statuses of deliveries that produce no flight. Each tuple extends the previous one.
NO_HEADER_STATUSES = ("empty", "bad_header")
NO_LINES_STATUSES = (*NO_HEADER_STATUSES, "header_only")
NO_FLIGHT_STATUSES = (*NO_LINES_STATUSES, "no_time", "no_value")

# Lines per block. Files are split into blocks so that tasks can parse them in parallel.
BLOCK_LINES = 4096
# Files known to be at most this size are parsed by the task that reads them, without a shuffle.
LONG_FILE_BYTES = 1 << 20

_SEPARATOR = ";"
_NAME_BUCKETS = 1 << 16


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per file name. Duplicates are reduced before the shuffle."""
    value_columns = [
        column for column in deliveries.columns if column not in DELIVERY_KEY
    ]
    return deliveries.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        *(F.max_by(column, "landed_at").alias(column) for column in value_columns),
    )


def select_deliveries_by_key(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join deliveries to the materialised, distinct ``keys``, keeping the columns of both.

    Pre-filtering on a hash of the file name avoids opening most other files in the directory.
    """
    bucket_expr = f"pmod(xxhash64(file_name), {_NAME_BUCKETS})"
    n_keys, buckets = keys.agg(F.count("*"), F.collect_set(F.expr(bucket_expr))).first()
    bucket_filter = (
        F.expr(f"{bucket_expr} IN ({', '.join(map(str, buckets))})")
        if n_keys
        else F.lit(False)
    )
    return deliveries.filter(bucket_filter).join(
        broadcast_if_small(keys, n_keys), DELIVERY_KEY
    )


def latest_lines(deliveries: DataFrame) -> DataFrame:
    """Return the data lines of each file's latest delivery as text, in the sensor archive schema.

    Superseded deliveries are identified from file names and landing times alone. The remaining
    text is read once, and a single shuffle both distributes and deduplicates its blocks.
    """
    versions = deliveries.select(DELIVERY_KEY).distinct()
    latest_landed_at = F.max("landed_at").over(Window.partitionBy("file_name"))
    superseded = versions.withColumn("newest", latest_landed_at).filter(
        "landed_at < newest"
    )
    current = deliveries.join(
        broadcast_if_small(superseded, superseded.count()), DELIVERY_KEY, "anti"
    )
    lines = _explode_lines(
        _repartition_blocks(_split_into_blocks(current)).distinct()
    ).filter("has_columns AND line_no > 0")
    return lines.select(
        "file_name", "line_no", "date_text", "series", "value_text", "landed_at"
    )


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse each line's aircraft, time and value. Unparseable times and values become null."""
    return lines.select(
        "file_name",
        "line_no",
        aircraft_from_file_name().alias("aircraftid"),
        readable_time(F.col("date_text")).alias("reading_time"),
        readable_number(F.col("value_text")).alias("reading"),
    )


def delivery_summaries(deliveries: DataFrame) -> DataFrame:
    """Return one row per distinct delivery with its ``status``, counts and flight summary.

    Each file's text is read once. If ``n_bytes`` is available, only the blocks of large files are
    shuffled. Duplicates are all parsed, and the counts are divided by the number of copies.
    """
    if "n_bytes" in deliveries.columns:
        is_large = F.col("n_bytes") > LONG_FILE_BYTES
        small_file_blocks, large_file_blocks = (
            _split_into_blocks(deliveries.filter(condition))
            for condition in (~is_large, is_large)
        )
        blocks = small_file_blocks.union(_repartition_blocks(large_file_blocks))
    else:
        blocks = _repartition_blocks(_split_into_blocks(deliveries))
    lines = parse_day_and_reading(_explode_lines(blocks))
    totals = lines.groupBy(DELIVERY_KEY).agg(
        F.count_if(F.coalesce("line_no", F.lit(0)) == 0).alias("copies"),
        F.bool_or("has_columns").alias("has_columns"),
        F.max("line_no").alias("last_line"),
        F.count("reading_day").alias("n_times"),
        F.count("reading").alias("n_values"),
        first_readable_day().alias("flight_day"),
        F.avg("reading").alias("flight_mean"),
    )
    return totals.select(
        *DELIVERY_KEY,
        _delivery_status(
            F.col("last_line"), F.col("n_times") > 0, F.col("n_values") > 0
        ).alias("status"),
        F.coalesce("last_line", F.lit(0)).alias("n_lines"),
        F.expr("n_times div copies").alias("n_times"),
        F.expr("n_values div copies").alias("n_values"),
        aircraft_from_file_name().alias("aircraftid"),
        "flight_day",
        "flight_mean",
    )


def summarise_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Summarise each file's latest delivery, even if that delivery is invalid."""
    return get_latest_deliveries(delivery_summaries(deliveries))


def compute_file_quality(summaries: DataFrame) -> DataFrame:
    """Return each file's delivery count and the data quality metrics of its latest delivery."""
    quality_columns = ("status", "n_lines", "n_times", "n_values")
    latest = summaries.groupBy("file_name").agg(
        F.count("*").alias("n_versions"),
        *(F.max_by(column, "landed_at").alias(column) for column in quality_columns),
    )
    n_checked_lines = F.when(
        ~F.col("status").isin(*NO_HEADER_STATUSES), F.col("n_lines")
    )
    return latest.select(
        "file_name",
        "n_versions",
        "status",
        "n_lines",
        (n_checked_lines - F.col("n_times")).alias("n_bad_times"),
        (n_checked_lines - F.col("n_values")).alias("n_bad_values"),
    )


def find_invalid_deliveries(
    deliveries: DataFrame, statuses: tuple[str, ...]
) -> DataFrame:
    """Return distinct deliveries, with their text, for ``statuses`` from ``NO_LINES_STATUSES``.

    These statuses depend only on the header and line count, so no data lines are parsed and only
    invalid files are shuffled.
    """
    last_line = F.nullif(F.array_size("lines"), F.lit(0)) - 1
    status = with_pushdown_barrier(
        status=_delivery_status(last_line, F.lit(True), F.lit(True))
    )
    with_status = _parse_header_and_lines(deliveries).select(
        *DELIVERY_KEY, "csv_text", status
    )
    return with_status.filter(F.col("status").isin(*statuses)).dropDuplicates(
        DELIVERY_KEY
    )


def _parse_header_and_lines(deliveries: DataFrame) -> DataFrame:
    """Add the non-empty ``lines`` and each column's index in the header (-1 if missing)."""
    lines = F.array_remove(
        F.split(F.replace("csv_text", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    header = F.translate(
        F.get("lines", 0), string.ascii_uppercase, string.ascii_lowercase
    )
    positions = {
        f"{name}_at": (F.array_position(F.split(header, _SEPARATOR), name) - 1).cast(
            "int"
        )
        for name in ("date", "series", "value")
    }
    return (
        deliveries.select("*", with_pushdown_barrier(lines=lines))
        .withColumns(positions)
        .withColumn("has_columns", F.expr("date_at >= 0 AND value_at >= 0"))
    )


def _split_into_blocks(deliveries: DataFrame) -> DataFrame:
    """Split each file's ``lines`` into blocks with a ``first_line`` offset and header metadata."""
    last_line = F.greatest(F.array_size("lines") - 1, F.lit(0))
    blocks = F.transform(
        F.sequence(F.lit(0), last_line, F.lit(BLOCK_LINES)),
        lambda offset: F.struct(
            offset.alias("first_line"),
            F.slice("lines", offset + 1, BLOCK_LINES).alias("lines"),
        ),
    )
    header_columns = ("has_columns", "date_at", "series_at", "value_at")
    return _parse_header_and_lines(deliveries).select(
        *DELIVERY_KEY, *header_columns, F.inline(blocks)
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(n_partitions, *DELIVERY_KEY, "first_line")


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per line. The header is line 0; an empty file gets a null ``line_no``."""
    lines = blocks.select("*", F.posexplode_outer("lines").alias("position", "line"))
    line = F.when(F.col("has_columns"), F.col("line"))
    return lines.select(
        *DELIVERY_KEY,
        "has_columns",
        (F.col("first_line") + F.col("position")).cast("bigint").alias("line_no"),
        _extract_field(line, "date").alias("date_text"),
        _extract_field(line, "series").alias("series"),
        _extract_field(line, "value").alias("value_text"),
    )


def _extract_field(line: Column, name: str) -> Column:
    return F.get(F.split(line, _SEPARATOR), F.col(f"{name}_at"))


def _delivery_status(last_line: Column, has_time: Column, has_value: Column) -> Column:
    return (
        F.when(last_line.isNull(), "empty")
        .when(~F.col("has_columns"), "bad_header")
        .when(last_line == 0, "header_only")
        .when(~has_time, "no_time")
        .when(~has_value, "no_value")
        .otherwise(OK)
    )
