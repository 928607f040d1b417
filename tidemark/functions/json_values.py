"""Strict JSON parsing and typed accessors.

Keys are case-sensitive and values are never coerced: ``"7"`` is not a number and ``7`` is not a
string. ``parse_json_map`` parses an object once into a map of variants, which the accessors then
read. In a session configured with ``PARSER_SETTINGS``, a duplicate key resolves to its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    create_map,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The JSON grammar allows duplicate keys, but Spark rejects them by default.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_JSON_MAP_TYPE = "map<string,variant>"
# Maps the first three letters of a ``schema_of_variant`` result to our type name.
_VALUE_TYPES = {
    "STR": "string",
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "struct",
}
# Matches through the next unpaired surrogate escape, capturing the preceding text in group 1.
_LONE_SURROGATE_PATTERN = r"(?i)\G((?:[^\\]++|\\[^u]|\\u(?!d[89a-f])|\\ud[89ab]..\\ud[c-f]..)*+)\\(?-i:u)d[89a-f][0-9a-f]{2}"
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def fields_to_json(*fields: Column) -> Column:
    """Serialize the non-null fields as a single-line JSON object. Timestamps keep microsecond precision."""
    return struct_to_json(F.struct(*fields))


def struct_to_json(struct: Column) -> Column:
    """Serialize a struct in the same format as ``fields_to_json``."""
    return to_json(struct, _WRITE_OPTIONS)


def parse_json_map(text: Column) -> Column:
    """Parse ``text`` into a map of its top-level fields, or null unless it is exactly one JSON object."""
    return _parse_strict(text, _JSON_MAP_TYPE)


def parse_json_variant(text: Column) -> Column:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON object."""
    return when(text.rlike(r"^\s*\{"), json_value(text))


def json_value(text: Column) -> Column:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON value."""
    return _parse_strict(text, "variant")


def value_type(value: Column) -> Column:
    """Return the type name: ``bigint``, ``double``, ``boolean``, ``string``, ``array`` or ``struct``.

    A number is ``bigint`` if it has no fraction or exponent and fits in 64 bits, otherwise ``double``.
    Returns null for JSON null.
    """
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return create_map(*[lit(text) for pair in _VALUE_TYPES.items() for text in pair])[
        type_prefix
    ]


def is_missing_or_null(value: Column) -> Column:
    """Check whether a field is missing or JSON null. Never returns null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return _cast_if_type(value, "string")


def as_bigint(value: Column) -> Column:
    """Return the number if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return _cast_if_type(value, "bigint")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return _cast_if_type(value, "boolean")


def as_double(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(value_type(value).isin("bigint", "double"), value.try_cast("double"))


def as_strings(value: Column) -> Column:
    """Return the array if it is empty or contains only strings, otherwise null."""
    strings = value.try_cast("array<string>")
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(
        is_string_array & (size(array_compact(strings)) == size(strings)), strings
    )


def variant_to_map(value: Column) -> Column:
    """Return a nested object as a map of variants, or null for any other type."""
    return value.try_cast(_JSON_MAP_TYPE)


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect trailing content,
    parse the array ``[<text>, <hash of text>]`` instead. The hash is the second element only if the
    text is a single complete value, since an input cannot feasibly embed its own hash.

    Unpaired surrogates are replaced with ``?`` before parsing, because two keys that only collide
    after parsing would fail the whole job.
    """
    checksum = xxhash64(text)
    has_surrogates = text.contains("\\ud") | text.contains("\\uD")
    sanitized = when(
        has_surrogates, regexp_replace(text, _LONE_SURROGATE_PATTERN, "$1?")
    ).otherwise(text)
    parsed = try_parse_json(
        concat(lit("["), sanitized, lit(","), checksum.cast("string"), lit("]"))
    )
    verified = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "bigint") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", data_type)


def _cast_if_type(value: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )
