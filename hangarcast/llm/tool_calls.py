"""Format tool-use chats: link calls to results, order and validate them, and emit canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls`` of type
``CALLS_TYPE``, whose arguments are JSON strings. A message with role ``tool`` is a result and
references its call by ``tool_call_id``. All joins are keyed by conversation and call id, and long
conversations are split into parts, so no step has to collect an entire conversation.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hangarcast.llm.kernels.chat_records import (
    CALL,
    MESSAGE,
    RECORD_TYPE,
    RESULT,
    message_records,
)
from hangarcast.llm.kernels.json_values import check_schema
from hangarcast.llm.tables import WorkTables
from hangarcast.operators.distributions import add_running_totals
from hangarcast.operators.joins import broadcast_if_small, salted_left_join

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link tool calls to their results and return one record per text, call and result.

    The output columns are ``conv_id``, ``place``, ``kind``, ``json`` and ``problems``.
    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Sorting by ``place`` puts
    turns in order, a message's calls after their dependencies, and each result directly after its
    call, regardless of when it arrived. Unanswered, orphaned, repeated, cyclic or invalid records
    are not dropped: they stay at their original turn and are flagged in ``problems``.

    Identical rows are deduplicated. Distinct rows in the same turn are ordered by hash, and null
    turns sort first. Null text is treated as empty, null arguments as ``{}``, and null conversation
    ids as one conversation. The two tool columns are optional, and extra columns are ignored.
    """
    tables = WorkTables(messages.sparkSession, "tool-calls")
    records = tables.keep(_extract_records(messages, tool_schemas))
    links = tables.keep(_links(records))
    calls_and_results = records.where(F.col("kind") != MESSAGE)
    linked = salted_left_join(calls_and_results, links, ["link"], row_id="origin")
    linked = linked.join(_find_unmet_dependencies(records, links), "origin", "left")

    origin = F.col("origin")
    call = F.col("call")
    result = F.col("result")
    is_call = F.col("kind") == CALL
    is_result = F.col("kind") == RESULT
    checks = {
        "no call id": F.isnull("link"),
        "repeated call id": is_call & (origin != call),
        "no result": is_call & result.isNull(),
        "unmet dependency": F.col("unmet"),
        "no call": is_result & call.isNull(),
        "repeated result": is_result & (origin != result),
        "result before call": is_result & (origin["turn"] < call["turn"]),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    sort_origin = F.coalesce(F.when(is_result & (origin == result), call), origin)
    output_df = _placed(linked, sort_origin, F.concat("problems", problems)).union(
        _placed(records.where(F.col("kind") == MESSAGE), origin, F.col("problems"))
    )
    output_df = tables.keep(output_df)
    tables.drop_all_but(output_df)
    return output_df


def build_transcripts(records: DataFrame, max_records: int = 1000) -> DataFrame:
    """Aggregate linked records into canonical JSON with ``n_records``, ``n_calls``, ``problems``.

    Returns one row per ``conv_id`` and ``part``. Conversations are split into parts of at most
    ``max_records`` records, numbered from 0. Empty input produces no rows.
    """
    keyed = records.withColumn("conversation", F.struct("conv_id"))
    lengths = keyed.groupBy("conversation").count()
    long_keys = lengths.where(F.col("count") > max_records).select("conversation")
    n_long = long_keys.count()
    chunked = keyed.withColumn("part", F.lit(0).cast("long"))
    if n_long:
        long_keys = broadcast_if_small(long_keys, n_long)
        long_records = keyed.join(long_keys, "conversation", "semi").withColumns(
            {"value": F.col("place"), "records": F.lit(1)}
        )
        numbered = add_running_totals(long_records, ["conversation"], ["records"])
        split_df = numbered.withColumn(
            "part", F.floor((F.col("records_so_far") - 1) / max_records)
        )
        short_records = chunked.join(long_keys, "conversation", "anti")
        chunked = short_records.unionByName(split_df.select(chunked.columns))

    sorted_json = F.sort_array(F.collect_list(F.struct("place", "json")))["json"]
    return chunked.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("kind") == CALL).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _extract_records(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode messages into records with an id and sort key ``origin`` and a call key ``link``."""
    for schema in tool_schemas.values():
        check_schema(schema)
    tool_schemas, arrow_type = dict(tool_schemas), to_arrow_type(
        DataType.fromDDL(f"array<{RECORD_TYPE}>")
    )

    @F.arrow_udf(f"array<{RECORD_TYPE}>")
    def parse_messages(contents: pa.Array) -> pa.Array:
        return pa.array(
            [message_records(content.as_py(), tool_schemas) for content in contents],
            arrow_type,
        )

    optional = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    missing = {
        name: F.lit(None).cast(optional[name])
        for name in optional.keys() - messages.columns
    }
    content = F.struct("role", "text", *optional).alias("content")
    deduped = (
        messages.withColumns(missing).select("conv_id", "turn", content).distinct()
    )
    message_hash = F.xxhash64(F.to_json("content")).alias("message")
    parsed = deduped.select(
        "conv_id", "turn", message_hash, parse_messages("content").alias("all")
    )
    # Every message has at least one record. Plain inline would run the UDF twice to check that.
    return parsed.select("*", F.inline_outer("all")).select(
        "conv_id",
        F.struct("conv_id", "turn", "message", "step").alias("origin"),
        _link(F.col("call_id")),
        "kind",
        "json",
        "needs",
        "problems",
    )


def _link(call_id: Column) -> Column:
    return F.when(
        call_id.isNotNull(), F.struct("conv_id", call_id.alias("call_id"))
    ).alias("link")


def _links(records: DataFrame) -> DataFrame:
    """Return the origins of the first ``call`` and first ``result`` for each call id.

    Both sides are aggregated to one row per id before the hash join, however often an id is reused.
    """
    calls, results = (
        records.where((F.col("kind") == kind) & F.isnotnull("link"))
        .groupBy("link")
        .agg(F.min("origin").alias(kind))
        for kind in (CALL, RESULT)
    )
    return calls.join(results.hint("shuffle_hash"), "link", "full")


def _find_unmet_dependencies(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the origins of calls that depend on a call not made in any earlier message."""
    dependencies = records.select(
        "conv_id", "origin", F.explode("needs").alias("needed")
    )
    joined = salted_left_join(
        dependencies.select("origin", _link(F.col("needed"))), links, ["link"], "origin"
    )
    unmet = joined.where(F.isnull("call") | (F.col("call") > F.col("origin")))
    return unmet.select("origin", F.lit(True).alias("unmet")).distinct()


def _placed(records: DataFrame, sort_origin: Column, problems: Column) -> DataFrame:
    sort_key = F.struct(
        *(sort_origin[name].alias(name) for name in ("turn", "message", "step")),
        (F.col("kind") == RESULT).alias("is_result"),
    )
    return records.select(
        "conv_id", sort_key.alias("place"), "kind", "json", problems.alias("problems")
    )
