"""Schema inference for JSON documents, producing a table with nested structs and typed arrays.

Inference records every type observed for each field. A mixed-type field is stored as a variant, so each value keeps
its original type. On read it is widened to ``double`` if it mixes integers and floats, and to ``string`` otherwise.

Documents can have any depth and any number of fields, but a table schema cannot. Data nested deeper than
``MAX_TYPED_DEPTH`` is stored as a variant, and fields beyond ``MAX_FIELDS`` (e.g. from dynamic keys) are stored
alongside the document. Both preserve every value and its type, and are read back by the same rules as other fields.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tidemark.functions import json_trees
from tidemark.functions.json_trees import ELEMENT, SUBTREES
from tidemark.operators.columns import with_computed_once
from tidemark.operators.documents import with_json_tree
from tidemark.operators.joins import salted_lookup_join
from tidemark.workspace import ScratchSpace, materialize

MAX_TYPED_DEPTH = 32
MAX_FIELDS = 4_096
MAX_FIELD_LENGTH = 2_048

STORED_COLUMNS = ("document", "overflow", "layers")
# A record that does not fully fit the schema keeps its raw payload and a rescue reason.
RECORD_COLUMNS = {
    "feed_seq": "bigint",
    "received_at": "timestamp_ntz",
    "rescued_payload": "string",
    "rescue_reason": "string",
}

_SCALAR_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
_NUMERIC_TYPES = ["bigint", "double"]
# Parquet cannot store empty structs, so they get a placeholder column that no JSON key maps to.
_NO_MEMBERS, _NO_NAME = "_no_members", uuid4().hex


class FieldType(NamedTuple):
    """A field path and one type observed for it."""

    field: str
    value_type: str


class TableLayout:
    """A table schema built from a list of field types. Fields keep the list order, so their column names are stable.

    Column names are sanitized and case-insensitively unique among siblings. Top-level names also avoid
    ``reserved``. ``is_complete`` indicates that the list covers every field in the documents.
    """

    def __init__(
        self,
        field_types: Sequence[FieldType],
        reserved: Collection[str] = (),
        is_complete: bool = False,
    ):
        self.field_types = list(field_types)
        self._is_complete = is_complete
        self._types: dict[str, set[str]] = {"": {"struct"}}
        self._members: dict[str, dict[str, str]] = defaultdict(dict)
        used_names = defaultdict(set, {"": {name.lower() for name in reserved}})
        for field, value_type in field_types:
            self._types.setdefault(field, set()).add(value_type)
            parent, _, segment = field.rpartition("/")
            if not field.endswith(ELEMENT) and segment not in self._members[parent]:
                self._members[parent][segment] = _allocate_column_name(
                    segment, used_names[parent]
                )

    @property
    def stored_type(self) -> StructType:
        """The struct type used to store documents."""
        return self._type("", as_stored=True, as_columns=True)

    def store(self, document: Column) -> Column:
        """Cast a variant document to ``stored_type``."""
        return document.cast(self._type("", as_stored=True, as_columns=False)).cast(
            self.stored_type
        )

    def overflow(self, document: Column) -> Column:
        """Return the ``path``, ``field`` and ``value`` of each field that ``store`` omits."""
        if self._is_complete:
            return array().cast(SUBTREES)
        typed_fields = [field for field in self._types if not self._is_variant(field)]
        no_layers = lit(None).cast(json_trees.LAYERS)
        depth = lit(MAX_TYPED_DEPTH)
        nodes = json_trees.walk(
            json_trees.whole_tree(document),
            no_layers,
            depth,
            lambda field: ~field.isin(typed_fields),
        )
        overflow_nodes = F.filter(
            nodes,
            lambda node: ~(
                node["field"].isin(*self._types) | node["field"].endswith(ELEMENT)
            ),
        )
        return transform(overflow_nodes, lambda node: node.dropFields("value_type"))

    def restore(self, stored_document: Column) -> Column:
        """Convert a stored document back to a variant."""
        return to_variant_object(
            stored_document.cast(self._type("", as_stored=True, as_columns=False))
        )

    def show(self, stored_document: Column) -> Column:
        """Widen the mixed-type fields of a stored document."""
        return stored_document.cast(self._type("", as_stored=False, as_columns=True))

    def values(self, df: DataFrame) -> DataFrame:
        """Flatten ``STORED_COLUMNS`` into one row per non-null value, with ``path``, ``data_type`` and a typed column.

        The remaining columns form the document key. Values of a field widened to ``string`` are not flattened
        further, and its non-string values are returned in ``json_value``.
        """
        key = [column for column in df.columns if column not in STORED_COLUMNS]
        widened_types = {
            field: self._wide(field)
            for field, types in self._types.items()
            if len(types) > 1
        }
        if not self._is_complete:
            df = df.join(self._mixed_without_columns(df, key), key, "left")

        def get_widened_type(field: Column) -> Column:
            cases = [
                when(
                    field.isin(
                        [f for f in widened_types if widened_types[f] == target]
                    ),
                    target,
                )
                for target in ("string", "double")
            ]
            return coalesce(
                *cases, lit(None) if self._is_complete else col("wide_types")[field]
            )

        def to_typed_node(node: Column) -> Column:
            data_type = coalesce(get_widened_type(node["field"]), node["value_type"])
            is_json = (data_type == "string") & (node["value_type"] != "string")
            json_value = when(
                is_json, json_trees.spelt_out(node["value"], col("layers"))
            )
            struct_fields = {
                "path": node["path"],
                "data_type": data_type,
                "value": node["value"],
                "json_value": json_value,
            }
            return struct(
                *[column.alias(name) for name, column in struct_fields.items()]
            )

        nodes = transform(
            self._walk_stored(lambda field: get_widened_type(field).isNotNull()),
            to_typed_node,
        )
        scalar_type = when(col("json_value").isNull(), col("data_type"))
        scalar_columns = [
            when(scalar_type == name, col("value").cast(name)).alias(f"{name}_value")
            for name in _SCALAR_TYPES
        ]
        return df.select(*key, inline(nodes)).select(
            *key, "path", "data_type", *scalar_columns, "json_value"
        )

    def _walk_stored(self, is_leaf: Callable[[Column], Column]) -> Column:
        subtrees = concat(
            json_trees.whole_tree(self.restore(col("document"))), "overflow"
        )
        depth = json_trees.PARSER_DEPTH * (1 + greatest(size("layers"), lit(0)))
        if self._is_complete:
            depth = lit(max(field.count("/") for field in self._types))
        return json_trees.walk(subtrees, col("layers"), depth, is_leaf)

    def _mixed_without_columns(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Return each document's ``wide_types`` for mixed-type fields outside the schema, which may be too many to collect."""
        nodes = F.filter(
            self._walk_stored(lambda _: lit(False)),
            lambda node: ~node["field"].isin(*self._types),
        )
        entries = array_distinct(
            transform(nodes, lambda node: node.dropFields("path", "value"))
        )
        with ScratchSpace() as scratch:
            fields_df = scratch.store(df.select(*key, inline(entries)), "fields")
            types_df = fields_df.groupBy("field").agg(
                sort_array(collect_set("value_type")).alias("types")
            )
            widened_type = when(
                col("types") == lit(_NUMERIC_TYPES), "double"
            ).otherwise("string")
            mixed_by_document = salted_lookup_join(
                fields_df, types_df.filter(size("types") > 1), "field"
            ).groupBy(*key)
            wide_types = map_from_entries(
                collect_set(struct("field", widened_type))
            ).alias("wide_types")
            return materialize(mixed_by_document.agg(wide_types), "mixed-fields")

    def _wide(self, field: str) -> str:
        return (
            "double"
            if sorted(self._types.get(field, ())) == _NUMERIC_TYPES
            else "string"
        )

    def _is_variant(self, field: str) -> bool:
        types = self._types.get(field, ())
        return len(types) != 1 or (
            min(types) not in _SCALAR_TYPES and field.count("/") >= MAX_TYPED_DEPTH
        )

    def _type(self, field: str, as_stored: bool, as_columns: bool) -> DataType:
        types = self._types.get(field, set())
        if self._is_variant(field):
            return (
                VariantType()
                if as_stored or len(types) == 1
                else _SCALAR_TYPES[self._wide(field)]
            )
        if types == {"array"}:
            return ArrayType(self._type(field + ELEMENT, as_stored, as_columns))
        if types != {"struct"}:
            return _SCALAR_TYPES[min(types)]
        names = {
            segment: column if as_columns else _unescape_path_segment(segment)
            for segment, column in self._members[field].items()
        }
        struct_fields = [
            StructField(
                names[segment], self._type(f"{field}/{segment}", as_stored, as_columns)
            )
            for segment in names
        ]
        return StructType(
            struct_fields
            or [StructField(_NO_MEMBERS if as_columns else _NO_NAME, BooleanType())]
        )


def infer_layout(
    parsed_df: DataFrame,
    arrival_col: str,
    known_types: Sequence[FieldType] = (),
    reserved: Collection[str] = (),
) -> TableLayout:
    """Infer a layout from ``with_json_tree`` output: ``known_types`` first, then new types by first arrival and name.

    The most frequent new fields take at most half of the remaining capacity, so a burst of new keys cannot crowd out
    later fields. At most ``MAX_FIELDS`` fields are collected.
    """
    field = col("field")
    accepted_fields = {"", *(field_type.field for field_type in known_types)}
    is_within_limits = (length(field) <= MAX_FIELD_LENGTH) & (
        regexp_count(field, lit("/")) <= MAX_TYPED_DEPTH
    )
    field_stats_df = (
        parsed_df.select(arrival_col, inline("entries"))
        .groupBy(when(is_within_limits, field).alias("field"))
        .agg(
            F.min(arrival_col).alias("arrival"),
            collect_set("value_type").alias("types"),
            F.count("*").alias("uses"),
        )
    )
    known_df = parsed_df.sparkSession.createDataFrame(
        pa.table({"field": list(accepted_fields)})
    ).withColumn("is_old", lit(True))
    ranked_df = field_stats_df.join(broadcast(known_df), "field", "left").orderBy(
        field.isNotNull(), col("is_old").isNull(), desc("uses"), field
    )
    field_limit = (len(accepted_fields) + MAX_FIELDS) // 2
    top_fields = ranked_df.limit(field_limit + 1).collect()
    candidates = [
        row for row in top_fields if row["field"] is not None and not row["is_old"]
    ][: field_limit - len(accepted_fields)]
    for name in sorted(row["field"] for row in candidates):
        if name.rpartition("/")[0] in accepted_fields:
            accepted_fields.add(name)
    selected_fields = sorted(
        (row["arrival"], row["field"], sorted(row["types"]))
        for row in top_fields
        if row["field"] in accepted_fields
    )
    inferred_types = [
        FieldType(name, value_type)
        for _, name, types in selected_fields
        for value_type in types
    ]
    return TableLayout(
        list(dict.fromkeys([*known_types, *inferred_types])),
        reserved,
        is_complete=len(selected_fields) == len(top_fields),
    )


def infer_table(records_df: DataFrame) -> DataFrame:
    """Infer a schema from the records and apply it to them. The input is read twice."""
    parsed_df = with_json_tree(records_df)
    layout = infer_layout(parsed_df, "feed_seq", reserved=RECORD_COLUMNS)
    return expand_document_columns(to_stored_records(parsed_df, layout), layout)


def to_stored_records(parsed_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert ``with_json_tree`` output to ``RECORD_COLUMNS`` plus the ``document`` cast to its stored type.

    In addition to the reasons set by ``with_json_tree``, a payload can be rescued as ``too_deep_for_a_variant`` or
    ``members_without_columns``. The columns are still populated as far as possible.
    """
    document = col("document")
    reason = coalesce(
        "reason",
        when(col("layers").isNotNull(), "too_deep_for_a_variant"),
        when(size(layout.overflow(document)) > 0, "members_without_columns"),
    )
    rescued_payload = when(col("rescue_reason").isNotNull(), col("payload"))
    records_df = with_computed_once(parsed_df, "rescue_reason", reason).withColumn(
        "rescued_payload", rescued_payload
    )
    return records_df.select(*RECORD_COLUMNS, layout.store(document).alias("document"))


def expand_document_columns(stored_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Expand each stored document into one column per top-level field."""
    widened_df = with_computed_once(stored_df, "shown", layout.show(col("document")))
    return widened_df.select(*RECORD_COLUMNS, "shown.*").drop(_NO_MEMBERS)


def _unescape_path_segment(segment: str) -> str:
    return segment.replace("~1", "/").replace("~0", "~")


def _allocate_column_name(segment: str, used_names: set[str]) -> str:
    """Return a unique, sanitized column name for a path segment and add its lowercase form to ``used_names``."""
    base_name = (
        "_".join(re.findall(r"[^\W_]+", _unescape_path_segment(segment))) or "field"
    )
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    name = next(name for name in candidates if name.lower() not in used_names)
    used_names.add(name.lower())
    return name
