"""Jobs that ingest, validate and archive sensor files from the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.domain import OK
from hangarcast.jobs.result import JobResult, count_by_value, finish_job
from hangarcast.operators.deliveries import (
    DELIVERY_KEY,
    NO_FLIGHT_STATUSES,
    NO_HEADER_STATUSES,
    NO_LINES_STATUSES,
    find_invalid_deliveries,
    delivery_summaries,
    compute_file_quality,
    get_latest_deliveries,
    latest_lines,
    select_deliveries_by_key,
    parse_readings,
)
from hangarcast.operators.flights import compute_flight_means
from hangarcast.operators.joins import broadcast_if_small, anti_join_keys
from hangarcast.sources.layouts import layout_by_file_name_day
from hangarcast.sources.partitioned import KeyedTable
from hangarcast.sources.schemas import LAKE_SCHEMAS
from hangarcast.sources.sensor_folder import read_sensor_folder
from hangarcast.sources.storage import write_table_with_metrics, write_table


def ingest_deliveries(deliveries: DataFrame, output: str) -> JobResult:
    """Parse each file's latest delivery and write the readings to ``<output>/readings``.

    Files without a valid header are written to ``<output>/quarantine``.
    """
    metrics = {
        "lines": F.count("*"),
        "unreadable_times": F.count_if(F.col("reading_time").isNull()),
        "unreadable_values": F.count_if(F.col("reading").isNull()),
    }
    readings = parse_readings(latest_lines(deliveries))
    written_df, report = write_table_with_metrics(
        readings, f"{output}/readings", metrics
    )
    _, quarantine_counts = _quarantine_files(
        deliveries, NO_HEADER_STATUSES, f"{output}/quarantine"
    )
    return finish_job(written_df, output, **report, quarantined_files=quarantine_counts)


def ingest_folder(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Run ``ingest_deliveries`` on a folder of CSV files."""
    return ingest_deliveries(read_sensor_folder(spark, folder), output)


def validate_deliveries(deliveries: DataFrame, output: str) -> JobResult:
    """Write per-file validation results to ``<output>/quality`` and quarantine invalid files."""
    status_metrics = count_by_value("status", (OK, *NO_FLIGHT_STATUSES))
    summaries = write_table(delivery_summaries(deliveries), f"{output}/deliveries")
    quality_df, counts = write_table_with_metrics(
        compute_file_quality(summaries), f"{output}/quality", status_metrics
    )
    latest_statuses = get_latest_deliveries(summaries.select(*DELIVERY_KEY, "status"))
    invalid_keys = latest_statuses.filter(F.col("status") != OK)
    quarantined_df = select_deliveries_by_key(deliveries, invalid_keys).dropDuplicates(
        DELIVERY_KEY
    )
    write_table(quarantined_df, f"{output}/quarantine")
    return finish_job(quality_df, output, files_per_status=counts)


def archive_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the archive of sensor lines, partitioned by the month in the file name."""
    return KeyedTable(
        spark,
        f"{output}/archive",
        LAKE_SCHEMAS["sensor_readings"],
        **layout_by_file_name_day(),
    )


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of deliveries rejected for having no lines.

    It has one row per delivery, with the raw text and status.
    """
    schema = f"{LAKE_SCHEMAS['sensor_files']}, status string"
    return KeyedTable(
        spark, f"{output}/quarantine", schema, **layout_by_file_name_day()
    )


class ArchiveMerge:
    """A planned archive merge. Invalid files are quarantined on construction, before ``apply``.

    ``names`` lists the accepted files with their ``merge_action``; ``new_lines`` is their content.
    """

    def __init__(
        self, deliveries: DataFrame, output: str, start_from: DataFrame | None = None
    ):
        spark = deliveries.sparkSession
        self.archive = archive_table(spark, output)
        self.archive.recover()
        self._first_lines = None if self.archive.is_written() else start_from
        archived_lines = self._first_lines
        if archived_lines is None:
            archived_lines = self.archive.read(self.archive.partitions_of(deliveries))

        invalid_df, quarantine_counts = _quarantine_files(
            deliveries, NO_LINES_STATUSES, f"{output}/last_turned_away"
        )
        quarantine_table(spark, output).merge(
            invalid_df, DELIVERY_KEY, outdated=invalid_df
        )
        self._accepted, counts = write_table_with_metrics(
            _plan_merge_actions(deliveries, invalid_df, archived_lines),
            f"{output}/last_merge",
            count_by_value("merge_action", ("inserted", "replaced")),
        )
        self.report = {**counts, "quarantined_files": quarantine_counts}
        self.names = broadcast_if_small(self._accepted, sum(counts.values()))
        self.new_lines = latest_lines(
            deliveries.join(self.names, "file_name", "left_semi")
        )

    def lines_before(self) -> DataFrame:
        """Return the full pre-merge archive. The result must be read before calling ``apply``."""
        return self.archive.read() if self._first_lines is None else self._first_lines

    def apply(self) -> None:
        """Write the accepted files to the archive."""
        if self._first_lines is None:
            self.archive.merge(self.new_lines, ["file_name"], outdated=self._accepted)
            return
        replaced_files = self._accepted.filter(F.col("merge_action") == "replaced")
        unchanged_lines = anti_join_keys(
            self._first_lines, replaced_files, "file_name", self.report["replaced"]
        )
        # Skip rebalancing: the archive is too large to shuffle just to even out file sizes.
        self.archive.write(unchanged_lines.unionByName(self.new_lines), rebalance=False)


def merge_into_archive(
    deliveries: DataFrame, output: str, start_from: DataFrame | None = None
) -> JobResult:
    """Upsert deliveries into ``<output>/archive`` and return a summary of every archived file.

    A file's latest delivery is inserted if the file name is new, and replaces all of that file's
    archived lines if it landed after them. A delivery with no lines is quarantined instead. If the
    archive does not exist yet, it is seeded with the lines in ``start_from``.
    """
    merge = ArchiveMerge(deliveries, output, start_from)
    merge.apply()
    archived_files = compute_flight_means(
        merge.archive.read(), F.max("landed_at").alias("landed_at")
    )
    action = F.coalesce("merge_action", F.lit("kept")).alias("merge_action")
    file_summaries = archived_files.join(merge.names, "file_name", "left").select(
        "file_name", action, "n_lines", "flight_mean", "landed_at"
    )
    return finish_job(file_summaries, output, **merge.report)


def _plan_merge_actions(
    deliveries: DataFrame, invalid_df: DataFrame, archived_lines: DataFrame
) -> DataFrame:
    """Determine which files to insert or replace, using only file names and landing times."""
    archived_at = archived_lines.groupBy("file_name").agg(
        F.max("landed_at").alias("archived_at")
    )
    action = F.when(F.col("archived_at").isNull(), "inserted").otherwise("replaced")
    return (
        get_latest_deliveries(deliveries.select(DELIVERY_KEY))
        .join(invalid_df, "file_name", "left_anti")
        .join(archived_at, "file_name", "left")
        .filter("archived_at IS NULL OR landed_at > archived_at")
        .select("file_name", action.alias("merge_action"))
    )


def _quarantine_files(
    deliveries: DataFrame, statuses: tuple[str, ...], path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine the files whose latest delivery has one of the given statuses."""
    latest_keys = get_latest_deliveries(deliveries.select(DELIVERY_KEY))
    invalid_df = find_invalid_deliveries(deliveries, statuses).join(
        latest_keys, DELIVERY_KEY
    )
    return write_table_with_metrics(
        invalid_df, path, count_by_value("status", statuses)
    )
