"""Convert a chat message to records for its text and its topologically sorted tool calls."""

import heapq
from collections import defaultdict
from collections.abc import Mapping

from hangarcast.llm.kernels.json_values import canonical, parse, iter_violations

RECORD_TYPE = (
    "struct<step: int, kind: string, call_id: string, json: string, needs: array<string>, "
    "problems: array<string>>"
)
MESSAGE = "message"
CALL = "call"
RESULT = "result"
TOOL_ROLE = "tool"


def message_records(message: dict, tool_schemas: Mapping[str, Mapping]) -> list[dict]:
    """Return a message's ``RECORD_TYPE`` records. ``needs`` lists dependencies outside it."""
    role = message["role"]
    calls = [call for call in message["tool_calls"] or [] if call]
    text_payload = {"content": message["text"] or "", "role": role}
    records = []
    if role == TOOL_ROLE:
        call_id = message["tool_call_id"]
        records.append(
            _make_record(
                RESULT, call_id, text_payload | {"tool_call_id": call_id}, [], []
            )
        )
    elif message["text"] or not calls:
        records.append(
            _make_record(MESSAGE, None, text_payload, [], [] if role else ["no role"])
        )

    local_ids = {call["id"] for call in calls}
    order = _topological_order(calls)
    cyclic_indices = sorted(set(range(len(calls))) - set(order))
    for position, index in enumerate(order + cyclic_indices):
        call = calls[index]
        arguments, errors = _validate_arguments(call, tool_schemas)
        errors += ["cyclic dependency"] * (position >= len(order))
        deps = _dependencies(call)
        call_payload = {
            "role": role,
            "tool_call": call | {"arguments": arguments, "depends_on": deps},
        }
        external_deps = [dep_id for dep_id in deps if dep_id not in local_ids]
        records.append(
            _make_record(CALL, call["id"], call_payload, external_deps, errors)
        )
    return [record | {"step": step} for step, record in enumerate(records)]


def _make_record(
    kind: str, call_id: str | None, payload: dict, deps: list, errors: list
) -> dict:
    json_text = canonical(payload)
    return {
        "kind": kind,
        "call_id": call_id,
        "json": json_text,
        "needs": deps,
        "problems": errors,
    }


def _dependencies(call: dict) -> list[str]:
    return sorted(set(call["depends_on"] or []) - {None})


def _topological_order(calls: list[dict]) -> list[int]:
    """Order calls with Kahn's algorithm, lowest ready index first. Omit calls blocked by a cycle."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependents = defaultdict(list)
    in_degree = [0] * len(calls)
    for index, call in enumerate(calls):
        for dep_id in first_index_by_id.keys() & _dependencies(call):
            dependents[first_index_by_id[dep_id]].append(index)
            in_degree[index] += 1
    order = []
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order


def _validate_arguments(
    call: dict, tool_schemas: Mapping[str, Mapping]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw text if invalid JSON) and any validation errors."""
    errors = [] if call["name"] in tool_schemas else ["unknown tool"]
    try:
        arguments = parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*errors, "malformed arguments"]
    return arguments, errors or list(
        iter_violations(arguments, tool_schemas[call["name"]])
    )
