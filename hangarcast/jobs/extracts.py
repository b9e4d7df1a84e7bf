"""Extract the feature matrix inputs from the warehouse and the maintenance system."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.jobs.result import JobResult, count_by_value, finish_job
from hangarcast.operators.events import get_unscheduled_events
from hangarcast.operators.usage import USAGE_STATUSES, validate_usage
from hangarcast.sources.external import Source, read_source
from hangarcast.sources.schemas import EVENT_FACTS_SCHEMA, USAGE_MEASURES_SCHEMA
from hangarcast.sources.storage import write_table_with_metrics


def extract_usage(spark: SparkSession, source: Source, output: str) -> JobResult:
    """Cast and validate usage rows in a single pass over the source.

    Valid rows are written to ``<output>/usage/status=ok``. Invalid rows are quarantined in the
    other ``status`` partitions.
    """
    validated_df = validate_usage(read_source(spark, source, USAGE_MEASURES_SCHEMA))
    status_metrics = count_by_value("status", USAGE_STATUSES)
    written_df, counts = write_table_with_metrics(
        validated_df, f"{output}/usage", status_metrics, partition_by=["status"]
    )
    return finish_job(written_df, output, rows_per_status=counts)


def extract_events(
    spark: SparkSession, source: Source, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return deduplicated target events, pushing subsystem and kind filters down to the source."""
    return get_unscheduled_events(
        read_source(spark, source, EVENT_FACTS_SCHEMA), target
    )
