"""Schema inference and schema drift detection for a schemaless feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    size,
    sort_array,
    to_date,
    when,
)

from tidemark.functions import json_values
from tidemark.operators.documents import with_json_members

_NUMERIC_TYPES = ("bigint", "double")


def infer_schema(records: DataFrame) -> DataFrame:
    """Return one row per top-level payload field, with a data type that fits all its values.

    A mix of integers and fractional numbers widens to ``double``. Any other mix of types, or a field
    that is always null, falls back to ``string``.
    """
    counts = (
        _fields(records)
        .groupBy("field_name", json_values.value_type(col("value")).alias("type"))
        .count()
    )
    fields = counts.groupBy("field_name").agg(
        collect_set("type").alias("types"),
        F.sum(when(col("type").isNotNull(), col("count")).otherwise(0)).alias(
            "filled_docs"
        ),
    )
    types = col("types")
    data_type = (
        when(size(types) == 1, types[0])
        .when(sort_array(types) == lit(list(_NUMERIC_TYPES)), "double")
        .otherwise("string")
    )
    return fields.select(
        "field_name",
        data_type.alias("data_type"),
        "filled_docs",
        (size(types) > 1).alias("mixed"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count records per day, field and JSON type, and flag the fields and types first seen on that day."""
    typed_fields = _fields(records).select(
        to_date("received_at").alias("received_day"),
        "field_name",
        _json_type().alias("json_type"),
    )
    daily_counts = typed_fields.groupBy("received_day", "field_name", "json_type").agg(
        count("*").alias("records")
    )

    # Window partitions stay small: a field has at most one row per day and type, regardless of the record count.
    def is_first_seen(*partition_cols: str) -> Column:
        return col("received_day") == F.min("received_day").over(
            Window.partitionBy(*partition_cols)
        )

    drift = (
        when(is_first_seen("field_name"), "new_field")
        .when(is_first_seen("field_name", "json_type"), "new_type")
        .otherwise("known")
    )
    return daily_counts.filter(col("json_type").isNotNull()).withColumn("drift", drift)


def _fields(records: DataFrame) -> DataFrame:
    return with_json_members(records).select(
        *records.columns, explode("members").alias("field_name", "value")
    )


def _json_type() -> Column:
    """Return the value's JSON type, where an integer is any number without a fraction or exponent."""
    value_type = json_values.value_type(col("value"))
    # A variant loses the original notation of numbers beyond 64 bits, so read the raw text only for those.
    raw_text = from_json("payload", "map<string,string>")[col("field_name")]
    is_large_integer = when(
        F.abs(col("value").try_cast("double")) >= 2.0**63,
        raw_text.rlike(r"\A-?[0-9]+\z"),
    )
    return (
        when(
            value_type == "double",
            when(is_large_integer, "integer").otherwise("fraction"),
        )
        .when(value_type == "bigint", "integer")
        .when(value_type == "struct", "object")
        .otherwise(value_type)
    )
