"""Strict JSON parsing, canonical serialization, and validation of common JSON Schema keywords."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Lower- and upper-bound keywords for each value type.
_LIMITS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = {
    *("type", "enum", "const", "anyOf", "pattern", "items"),
    *("properties", "required", "additionalProperties"),
    *(keyword for pair in _LIMITS.values() for keyword in pair),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers. Raises ``ValueError`` on invalid input."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: Mapping | bool) -> None:
    """Reject a schema with keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [*schema.get("properties", {}).values(), *schema.get("anyOf", [])]
    for subschema in [
        *subschemas,
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation as ``<keyword> at <path>``."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"not allowed at {path}"]
        return
    yield from (
        f"{keyword} at {path}" for keyword in _iter_failed_keywords(value, schema)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"required at {path}.{key}"
            for key in schema.get("required", [])
            if key not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")


def _iter_failed_keywords(value: Any, schema: Mapping) -> Iterator[str]:
    type_names = schema.get("type", list(_TYPES))
    type_names = [type_names] if isinstance(type_names, str) else type_names
    if not any(type(value) in _TYPES[name] for name in type_names):
        yield "type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "const"
    if "anyOf" in schema and all(
        any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield "anyOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if type(value) in _LIMITS:
        min_keyword, max_keyword = _LIMITS[type(value)]
        size = len(value) if isinstance(value, str | list) else value
        if size < schema.get(min_keyword, size):
            yield min_keyword
        if size > schema.get(max_keyword, size):
            yield max_keyword


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no JSON number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
