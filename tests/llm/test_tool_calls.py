"""Test tool-call linking. All chat turns in this file are synthetic."""

import json

import pytest

from hangarcast.llm.kernels.json_values import (
    canonical,
    check_schema,
    parse,
    iter_violations,
)
from hangarcast.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from hangarcast.sources.storage import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SCHEMA = f"{TURNS_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {"type": "array", "items": {"type": "integer"}, "maxItems": 2}
        },
        "additionalProperties": False,
    }
}


def make_tool_call(call_id, *depends_on, name="add", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {call_id}", None, call_id


def make_user_turn(conv_id, turn, text):
    return conv_id, turn, "user", text, None, None


def summarize_transcript(transcript):
    messages = json.loads(transcript)["messages"]
    return [
        m["tool_call"]["id"] if "tool_call" in m else m["content"] for m in messages
    ]


def test_orders_calls_by_dependency_and_pairs_them_with_results(spark):
    rows = [
        make_user_turn(1, 0, 'Add "é"\x1f'),
        make_tool_call_turn(
            1,
            1,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a", arguments='{ "terms": [1.0, 2] }'),
        ),
        result(1, 2, "c"),
        make_user_turn(1, 3, "Well?"),
        result(1, 4, "a"),
        result(1, 5, "b"),
        make_tool_call_turn(1, 6, make_tool_call("d", "a")),
        result(1, 7, "d"),
    ]
    messages_df = create_small_dataframe(spark, rows[::-1] * 2, SCHEMA).selectExpr(
        "*", "1 AS json", "2 AS link"
    )
    (transcript,) = build_transcripts(link_tool_calls(messages_df, TOOLS)).collect()
    expected = [
        "a",
        "result a",
        "b",
        "result b",
        "c",
        "result c",
        "Well?",
        "d",
        "result d",
    ]
    assert summarize_transcript(transcript.json) == ['Add "é"\x1f', *expected]
    assert transcript.json == canonical(json.loads(transcript.json))
    assert '"arguments":{"terms":[1,2]}' in transcript.json
    assert (
        transcript.part,
        transcript.n_records,
        transcript.n_calls,
        transcript.problems,
    ) == (0, 10, 4, [])


def test_invalid_records_are_retained_and_flagged(spark):
    cases = {
        "no result": [make_tool_call_turn(0, 1, make_tool_call("a"))],
        "no call": [result(1, 1, "a")],
        "repeated result": [
            make_tool_call_turn(2, 1, make_tool_call("a")),
            result(2, 2, "a"),
            result(2, 3, "a"),
        ],
        "repeated call id": [
            make_tool_call_turn(3, 1, make_tool_call("a"), make_tool_call("a")),
            result(3, 2, "a"),
        ],
        "result before call": [
            result(4, 0, "a"),
            make_tool_call_turn(4, 1, make_tool_call("a")),
        ],
        "cyclic dependency": [
            make_tool_call_turn(5, 1, make_tool_call("a", "a")),
            result(5, 2, "a"),
        ],
        "unmet dependency": [
            make_tool_call_turn(6, 1, make_tool_call("a", "z", None)),
            result(6, 2, "a"),
        ],
        "unknown tool": [
            make_tool_call_turn(7, 1, make_tool_call("a", name=None)),
            result(7, 2, "a"),
        ],
        "malformed arguments": [
            make_tool_call_turn(8, 1, make_tool_call("a", arguments="{")),
            result(8, 2, "a"),
        ],
        "type at $": [
            make_tool_call_turn(9, 1, make_tool_call("a", arguments="7")),
            result(9, 2, "a"),
        ],
        "no call,no call id": [result(10, 1, None)],
        "no role": [(None,) * 6],
    }
    messages_df = create_small_dataframe(spark, sum(cases.values(), []), SCHEMA)
    transcripts = {
        row.conv_id: row
        for row in build_transcripts(link_tool_calls(messages_df, TOOLS)).collect()
    }
    for problems, rows in cases.items():
        assert transcripts[rows[0][0]].problems == problems.split(",")
        assert transcripts[rows[0][0]].n_records >= len(rows)


def test_long_conversation_without_tool_columns_is_split_into_parts(spark):
    rows = [(None, turn * 3, "user", str(turn)) for turn in range(250)]
    rows.append((1, 0, "user", "x" * 2**21))
    messages_df = create_small_dataframe(spark, rows, TURNS_SCHEMA)
    records_df = link_tool_calls(messages_df, {})
    parts = (
        build_transcripts(records_df, max_records=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [part.n_records for part in parts] == [100, 100, 50, 1]
    assert [text for part in parts for text in summarize_transcript(part.json)] == [
        row[3] for row in rows
    ]


def test_empty_table(spark):
    assert (
        build_transcripts(
            link_tool_calls(create_small_dataframe(spark, [], SCHEMA), TOOLS)
        ).collect()
        == []
    )


def test_schema_violations_report_constraint_and_path():
    assert list(iter_violations({"terms": [1, True, 3], "x": 0}, TOOLS["add"])) == [
        "maxItems at $.terms",
        "type at $.terms[1]",
        "not allowed at $.x",
    ]
    any_of_schema = {"anyOf": [{"enum": ["a"]}, {"type": "number", "minimum": 1}]}
    assert [list(iter_violations(value, any_of_schema)) for value in ("a", 1.5, 0)] == [
        [],
        [],
        ["anyOf at $"],
    ]
    with pytest.raises(ValueError, match="ref"):
        check_schema({"items": {"$ref": "#"}})


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '"\\ud800"', "[" * 100_000], ids=range(4)
)
def test_parse_rejects_non_portable_json(text):
    with pytest.raises(ValueError):
        parse(text)
