"""Detect recorder faults that bias flight means: dropouts, backward clock jumps and stuck values.

Detection depends on line order, but a file may be too large for one task. Lines are therefore
sorted and summarised per chunk, and each file's summaries are merged to account for time steps and
runs that cross chunk boundaries. A single-chunk file's summary is already its final result, so it
is not shuffled again.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hangarcast.functions.columns import before, cumulative_window
from hangarcast.functions.parsing import readable_number, readable_second

DROPOUT_SECONDS = 900
CHUNK_LINES = 100_000
# Maximum number of multi-chunk files to filter by name. Above it, all files count as multi-chunk.
FEW_LONG_FILES = 10_000


def detect_signal_faults(
    readings: DataFrame,
    dropout_seconds: int = DROPOUT_SECONDS,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Return each file's maximum time step, dropout and backward step counts and longest stuck run.

    Unparseable timestamps are skipped when computing steps, and unparseable values for runs.
    """
    is_multi_chunk = _is_multi_chunk_file(readings, chunk_lines)
    single_chunk_faults = _summarise_chunks(
        readings.filter(~is_multi_chunk), dropout_seconds, chunk_lines
    ).select(
        "file_name",
        F.col("max_step").alias("max_step_seconds"),
        "n_dropouts",
        "n_backward",
        F.zeroifnull("longest_run").alias("longest_stuck_run"),
    )
    chunk_summaries = _summarise_chunks(
        readings.filter(is_multi_chunk), dropout_seconds, chunk_lines
    )
    return single_chunk_faults.unionByName(
        _merge_chunk_summaries(chunk_summaries, dropout_seconds)
    )


def _is_multi_chunk_file(readings: DataFrame, chunk_lines: int) -> Column:
    """Build a non-null predicate matching files with any line outside the first chunk.

    Both the lookup filter and the predicate are pushed down to Parquet, which skips row groups
    without such files.
    """
    file_name = F.col("file_name")
    line_no = F.col("line_no")
    overflow_lines = readings.filter(
        (line_no >= chunk_lines) | (line_no < 0) | line_no.isNull()
    )
    file_names = [
        row.file_name
        for row in overflow_lines.select(file_name).distinct().take(FEW_LONG_FILES + 1)
    ]
    if len(file_names) > FEW_LONG_FILES:
        return F.lit(True)
    name_matches = file_name.isNotNull() & file_name.isin(
        [name for name in file_names if name is not None]
    )
    return name_matches | file_name.isNull() if None in file_names else name_matches


def _merge_chunk_summaries(
    chunk_summaries: DataFrame, dropout_seconds: int
) -> DataFrame:
    """Merge chunk summaries into per-file fault metrics."""
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    with_boundaries = chunk_summaries.withColumns(
        {
            "step": F.col("first_second")
            - _previous_non_null("last_second", file_window),
            "continues": F.col("first_value").eqNullSafe(
                _previous_non_null("last_value", file_window)
            ),
            "offset": F.zeroifnull(F.sum("n_values").over(before(file_window))),
        }
    )
    # Make value positions relative to the file. A chunk that only continues a run has no run start.
    tail_start = F.expr(
        "if(tail_start > 1 OR NOT continues, offset + tail_start, NULL)"
    )
    previous_run_start = F.max(tail_start).over(before(file_window))
    merged_run_length = F.when(
        F.col("continues"), F.expr("offset + head_run + 1") - previous_run_start
    )
    step = F.col("step")
    return (
        with_boundaries.withColumn("joined_run", merged_run_length)
        .groupBy("file_name")
        .agg(
            F.max(F.greatest("max_step", "step")).alias("max_step_seconds"),
            (F.sum("n_dropouts") + F.count_if(step > dropout_seconds)).alias(
                "n_dropouts"
            ),
            (F.sum("n_backward") + F.count_if(step < 0)).alias("n_backward"),
            F.max(F.greatest("longest_run", "joined_run", F.lit(0))).alias(
                "longest_stuck_run"
            ),
        )
    )


def _summarise_chunks(
    readings: DataFrame, dropout_seconds: int, chunk_lines: int
) -> DataFrame:
    """Compute each chunk's fault metrics and the boundary values needed to merge chunks."""
    parsed_readings = readings.select(
        "file_name",
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
        "line_no",
        readable_second(F.col("date_text")).alias("second"),
        readable_number(F.col("value_text")).alias("value"),
    )
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    has_value = F.col("value").isNotNull()
    step = F.col("step")
    with_steps = parsed_readings.withColumns(
        {
            "step": F.col("second") - _previous_non_null("second", chunk_window),
            "repeats": F.col("value").eqNullSafe(
                _previous_non_null("value", chunk_window)
            ),
            "position": F.when(
                has_value, F.count("value").over(before(chunk_window)) + 1
            ),
        }
    )
    run_start = F.max(F.when(~F.col("repeats"), F.col("position"))).over(
        cumulative_window(chunk_window)
    )
    timestamped_line_no = F.when(F.col("second").isNotNull(), F.col("line_no"))
    return (
        with_steps.withColumn("run_start", run_start)
        .groupBy("file_name", "chunk")
        .agg(
            F.min_by("second", timestamped_line_no).alias("first_second"),
            F.max_by("second", timestamped_line_no).alias("last_second"),
            F.max(step).alias("max_step"),
            F.count_if(step > dropout_seconds).alias("n_dropouts"),
            F.count_if(step < 0).alias("n_backward"),
            F.count("value").alias("n_values"),
            F.min_by("value", "position").alias("first_value"),
            F.max_by("value", "position").alias("last_value"),
            F.expr("max(if(run_start = 1, position, NULL))").alias("head_run"),
            F.max("run_start").alias("tail_start"),
            F.expr("max(position - run_start + 1)").alias("longest_run"),
        )
    )


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(before(window))
