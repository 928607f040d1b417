"""JSON serialization, parsing and key extraction for documents."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    size,
    transform,
    when,
)

from tidemark.functions import json_trees, json_values
from tidemark.functions.timestamps import (
    format_epoch_millis,
    format_seconds,
    now,
    parse_instant,
)
from tidemark.operators.columns import exact_column, with_computed_once
from tidemark.session import apply_defaults

log = logging.getLogger(__name__)

# Maps column names to JSON member names where the two differ.
MEMBER_NAMES = {
    "doc_version": "_version_",
    "file_name": "file",
    "time_stamp": "timeStamp",
}
KEY_MEMBER = MEMBER_NAMES["time_stamp"]

# Allows a few thousand levels of nesting; total path size grows quadratically with depth.
MAX_PATH_BYTES = 2**25

# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999

_READERS = {
    "string": json_values.as_string,
    "bigint": json_values.as_bigint,
    "double": json_values.as_double,
    "boolean": json_values.as_boolean,
    "array<string>": json_values.as_strings,
}


def document_to_json(fields: Sequence[str]) -> Column:
    """Serialize the given columns to single-line JSON using their member names, omitting nulls."""
    return json_values.fields_to_json(
        *[exact_column(field).alias(MEMBER_NAMES.get(field, field)) for field in fields]
    )


def doc_to_json(documents: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Add ``payload``: the document's ``fields`` (default: all columns) serialized as JSON."""
    return documents.withColumn(
        "payload", document_to_json(fields or documents.columns)
    )


def with_json_members(records: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``members``: the JSON object parsed from ``column``, or null if it is not a valid JSON object."""
    apply_defaults(records.sparkSession, json_values.PARSER_SETTINGS)
    return with_computed_once(
        records, "members", json_values.parse_json_map(col(column))
    )


def with_json_tree(records: DataFrame) -> DataFrame:
    """Fully parse each ``payload`` and add its inferred schema, or a rejection ``reason``.

    See ``json_trees`` for ``document`` and ``layers``. ``entries`` holds the distinct ``field`` and ``value_type``
    pairs of the payload's non-null values. Bad payloads never fail the job. The rejection reasons are:

    - ``malformed_json``: the payload is not exactly one JSON object;
    - ``beyond_parser_limits``: a number, name or string is longer than Spark's parser allows;
    - ``paths_too_long``: its paths would exceed ``MAX_PATH_BYTES`` plus 32 times its size and exhaust task memory.
    """
    apply_defaults(records.sparkSession, json_values.PARSER_SETTINGS)
    payload = col("payload")
    document = col("_tree.document")
    layers = col("_tree.layers")
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = regexp_count(payload, lit(r"[\[{]"))
    max_bytes = MAX_PATH_BYTES + 32 * octet_length(payload).cast("long")
    nodes = json_trees.walk(
        json_trees.whole_tree(document), layers, max_depth, most_bytes=max_bytes
    )
    entries = array_distinct(
        transform(nodes, lambda node: node.dropFields("path", "value"))
    )
    parsed = with_computed_once(records, "_tree", json_trees.parse_tree(payload))
    with_entries = with_computed_once(
        parsed, "entries", when(document.isNotNull(), entries)
    )

    has_entries = col("entries").isNotNull()
    reason = (
        when(has_entries, None)
        .when(document.isNotNull(), "paths_too_long")
        .when(json_trees.exceeds_parser(payload), "beyond_parser_limits")
        .otherwise("malformed_json")
    )
    new_cols = {
        "document": when(has_entries, document),
        "layers": when(has_entries, layers),
        "reason": reason,
    }
    return with_entries.withColumns(new_cols).drop("_tree")


def log_rejects(rejects: DataFrame, location: str) -> None:
    """Log the number of rejected records per ``reason`` and where they are stored."""
    for reason, count in sorted(rejects.groupBy("reason").count().collect()):
        log.warning(
            "%d payloads were set aside as %s; they are in %s", count, reason, location
        )


def json_to_table(
    records: DataFrame,
    schema: Mapping[str, tuple[str | Sequence[str], str]],
    column: str = "payload",
) -> DataFrame:
    """Replace the JSON text in ``column`` with a ``readable`` flag and typed columns.

    ``schema`` maps each output column to its member name (or nested member path) and data type. A missing
    member or a type mismatch yields null for that column only.
    """
    typed_cols = []
    for name, (member, data_type) in schema.items():
        if data_type not in _READERS:
            raise ValueError(
                f"column {name} has type {data_type}; expected one of {', '.join(_READERS)}"
            )
        root_key, *nested_keys = [member] if isinstance(member, str) else member
        value = col("members")[root_key]
        for key in nested_keys:
            value = json_values.variant_to_map(value)[key]
        typed_cols.append(_READERS[data_type](value).alias(name))
    other_cols = [name for name in records.columns if name != column]
    return with_json_members(records, column).select(
        *other_cols, col("members").isNotNull().alias("readable"), *typed_cols
    )


def member_key(member: str = KEY_MEMBER, missing_key: str | None = None) -> Column:
    """Return the string in ``member``, ``missing_key`` if it is absent, or else null.

    Requires the ``members`` column added by ``with_json_members``.
    """
    value = col("members")[member]
    is_missing = col("members").isNotNull() & json_values.is_missing_or_null(value)
    return when(is_missing, lit(missing_key).cast("string")).otherwise(
        json_values.as_string(value)
    )


def extract_key(
    records: DataFrame, member: str = KEY_MEMBER, missing_key: str | None = None
) -> DataFrame:
    """Add ``row_key``, the string in the payload's top-level ``member``, or a rejection ``reason``.

    The reasons are ``malformed_json``, ``missing_key`` and ``non_string_key``. If ``missing_key`` is
    given, a record without the member gets that key instead of being rejected.
    """
    reason = (
        when(col("members").isNull(), "malformed_json")
        .when(json_values.is_missing_or_null(col("members")[member]), "missing_key")
        .otherwise("non_string_key")
    )
    keyed = with_json_members(records).withColumn(
        "row_key", member_key(member, missing_key)
    )
    return keyed.withColumn("reason", when(col("row_key").isNull(), reason)).drop(
        "members"
    )


def quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid (non-null ``row_key``) and rejected (null ``row_key``) DataFrames."""
    return records.filter(col("row_key").isNotNull()), records.filter(
        col("row_key").isNull()
    )


def recover_keys(records: DataFrame, member: str = KEY_MEMBER) -> DataFrame:
    """Return the JSON objects with a missing or non-string key, recovering ``row_key`` where possible.

    ``recovery`` names the rule applied: ``single_value`` for a one-element string array, ``epoch_millis``
    for an integer, ``other_case`` for a match on the lowercased member name, or ``none``.
    """
    value = col("members")[member]
    strings = json_values.as_strings(value)
    millis = json_values.as_bigint(value)
    rules = {
        "single_value": when(size(strings) == 1, strings[0]),
        "epoch_millis": when(
            millis.between(0, _MAX_EPOCH_MILLIS), format_epoch_millis(millis)
        ),
        "other_case": when(
            json_values.is_missing_or_null(value),
            json_values.as_string(col("members")[member.lower()]),
        ),
    }
    rejected = with_json_members(records).filter(
        col("members").isNotNull() & json_values.as_string(value).isNull()
    )
    recovery = coalesce(
        *[when(key.isNotNull(), name) for name, key in rules.items()], lit("none")
    )
    return rejected.withColumns(
        {"row_key": coalesce(*rules.values()), "recovery": recovery}
    ).drop("members")


def parse_timestamp(df: DataFrame, column: str = "time_stamp") -> DataFrame:
    """Add ``parsed``, the timestamp parsed from ``column``, and ``outcome``: ok, missing or invalid."""
    outcome = (
        when(col(column).isNull(), "missing")
        .when(col("parsed").isNull(), "invalid")
        .otherwise("ok")
    )
    return df.withColumn("parsed", parse_instant(col(column))).withColumn(
        "outcome", outcome
    )


def format_timestamp(df: DataFrame, column: str | None = None) -> DataFrame:
    """Add ``formatted``: the timestamp in ``column`` (default: the current time), formatted for search queries."""
    return df.withColumn("formatted", format_seconds(col(column) if column else now()))
