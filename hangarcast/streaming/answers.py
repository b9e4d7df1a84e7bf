"""Score a stream of prediction requests, responding to each exactly once.

Retries are deduplicated against the response log rather than query state, so a duplicate may
arrive arbitrarily late. Duplicates share the same ``requested_at``, so only responses within the
batch's time range need to be checked.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.functions.columns import timestamp_ntz_literal, month_of
from hangarcast.models.saved import SavedModels, load_models
from hangarcast.operators.requests import answer, questions
from hangarcast.sources.partitioned import BatchLog, KeyedTable
from hangarcast.sources.schemas import AIRCRAFT_DAY_SCHEMA, FEATURE_VALUES_SCHEMA
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.batches import start_foreach_batch

_RESPONSE_SCHEMA = (
    f"request_id bigint, model_name string, {AIRCRAFT_DAY_SCHEMA}, requested_at timestamp_ntz, "
    f"status string, {FEATURE_VALUES_SCHEMA}, prediction int, verdict string"
)

# Takes a batch's parsed requests and the months in which they were made. Returns the requests,
# each with the name of the model that will score it, and the loaded models.
ModelSelector = Callable[[DataFrame, list[str]], tuple[DataFrame, SavedModels]]


def get_response_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of all responses, including rejections, partitioned by request month."""
    return BatchLog(
        spark, f"{output}/answers", _RESPONSE_SCHEMA, month_of("requested_at")
    )


def create_requested_model_selector(model_nodes: DataFrame) -> ModelSelector:
    """Create a selector that uses the model named in each request. Models are loaded once."""
    models = load_models(model_nodes)
    return lambda requests, months: (requests, models)


def start_request_scoring(
    requests: DataFrame,
    features: KeyedTable,
    model_selector: ModelSelector,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction or a rejection for every new request to ``<output>/answers``.

    ``features`` is the table written by ``jobs.scoring.publish_request_features``. Each batch reads
    only the monthly partitions that its requests refer to.
    """
    log = get_response_log(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        parsed_df = scratch.keep(questions(batch_df))
        stats = parsed_df.agg(
            F.collect_set(log.partition).alias("asked_in"),
            F.collect_set(features.partition).alias("asked_about"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        ).first()
        in_time_range = F.col("requested_at").between(
            timestamp_ntz_literal(stats.first), timestamp_ntz_literal(stats.last)
        )
        processed_df = log.earlier(batch_id, stats.asked_in).filter(in_time_range)
        new_df, models = model_selector(
            parsed_df.join(processed_df, "request_id", "left_anti"), stats.asked_in
        )
        log.append(answer(new_df, features.read(stats.asked_about), models), batch_id)

    return start_foreach_batch(requests, output, process_batch, interval)
