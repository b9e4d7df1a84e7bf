"""Read a landing folder of per-flight CSV files as deliveries: name, landing time, text and size.

Spark's CSV reader assumes one column order per scan, but the order varies by recorder. Files are
therefore read whole, many per task, and ``operators.deliveries`` parses each using its own header.
The scan is recursive, because a corrected file may land in a subfolder under the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.sources.listing import list_files
from hangarcast.sources.workspace import pinned


def read_sensor_folder(
    spark: SparkSession,
    folder: str,
    materialize: Callable[[DataFrame], DataFrame] = pinned,
) -> DataFrame:
    """Return one delivery per file; ``landed_at`` is the file's modification time in UTC.

    Spark's reader skips zero-byte files, but failed uploads should be reported. They are found by
    listing files on the executors, and the result is stored with ``materialize``.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    # Filters on file metadata (every column except the text) prune files before they are opened.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    non_empty_files_df = files_df.select(
        file_name.alias("file_name"),
        _landed_at_column(F.unix_millis("_metadata.file_modification_time")),
        F.col("content").cast("string").alias("csv_text"),
        F.col("_metadata.file_size").alias("n_bytes"),
    )
    empty_files_df = materialize(list_files(spark, folder).filter("n_bytes = 0"))
    return non_empty_files_df.union(
        empty_files_df.select(
            "name", _landed_at_column(F.col("modified_ms")), F.lit(""), "n_bytes"
        )
    )


def _landed_at_column(epoch_ms: Column) -> Column:
    since_epoch = F.make_dt_interval(secs=epoch_ms / 1000)
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("landed_at")
