"""Pure-Python reference JSON traversal and synthetic adversarial payloads for parser tests."""

from __future__ import annotations

import json
import re


def nested(key, depth, innermost):
    """Return JSON text that wraps ``innermost`` in ``depth`` nested objects."""
    return f'{{"{key}":' * depth + innermost + "}" * depth


LONG_KEY_PAYLOAD = '{"' + "n" * 5_000 + '": [1]}'
_DEEP_PAIR = ", ".join([nested("x", 1_010, "{}")] * 2)
DEEP_DUPLICATE_KEY_PAYLOAD = (
    '{"again": ' + nested("lost", 1_050, "1") + ', "again": [' + _DEEP_PAIR + "]}"
)
# Valid objects: keys that differ only by a lone surrogate, control characters, and duplicate keys with deep nesting.
ADVERSARIAL_PAYLOADS = [
    '{"half": {"\\ud800": 1, "?": 2, "\\uDC00": 3, "\\ud83d\\ude00": 4, "\\\\ud800": 5}}',
    '{"\\u0000": {"\\n": 1, " ": 2, "a b": 3}, "huge": 1e999, "tiny": -1e-999}',
    LONG_KEY_PAYLOAD,
    DEEP_DUPLICATE_KEY_PAYLOAD,
]
REJECTED_PAYLOADS = {
    nested("a", 1_100, "1")[:-1]: "malformed_json",
    nested("a", 1_100, "1") + "}": "malformed_json",
    nested("a", 1_100, "1,"): "malformed_json",
    nested("a", 99, "{" + nested("b", 1_000, "1") + ": 1}"): "malformed_json",
    '{"a": ' + "[" * 50_000: "malformed_json",
    '{"a": ' + "9" * 2_000 + "}": "beyond_parser_limits",
    '{"' + "n" * 60_000 + '": 1}': "beyond_parser_limits",
    '{"' + "n" * 40_000 + '": [' + "0," * 50_000 + "0]}": "paths_too_long",
    nested("deepest", 20_000, "1"): "paths_too_long",
}


def parse_json_object(payload):
    """Parse the payload, or return None if it is not a JSON object. Lone surrogates in keys are replaced with ``?``."""

    def sanitize_keys(pairs):
        return {re.sub("[\ud800-\udfff]", "?", key): value for key, value in pairs}

    try:
        parsed = json.loads(payload or "", object_pairs_hook=sanitize_keys)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def infer_value_type(value):
    """Return the library's type name for a non-null value."""
    if isinstance(value, int) and not isinstance(value, bool):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        bool: "boolean",
        float: "double",
        str: "string",
        list: "array",
        dict: "struct",
    }[type(value)]


def walk(value, path="", field="", closed=()):
    """Yield ``(path, field, value)`` for every non-null descendant, without recursing into ``closed`` fields."""
    if field in closed or not isinstance(value, dict | list):
        return
    if isinstance(value, dict):
        children = [
            (*[key.replace("~", "~0").replace("/", "~1")] * 2, child)
            for key, child in value.items()
        ]
    else:
        children = [(index, "~*", child) for index, child in enumerate(value)]
    for path_segment, field_segment, child in children:
        if child is not None:
            yield f"{path}/{path_segment}", f"{field}/{field_segment}", child
            yield from walk(
                child, f"{path}/{path_segment}", f"{field}/{field_segment}", closed
            )
