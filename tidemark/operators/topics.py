"""Topics: standing queries on the feed, each with a field list."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    sort_array,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from tidemark.operators.columns import exact_column
from tidemark.operators.joins import broadcast_or_salted_join
from tidemark.operators.latest import CHANGE_KEY

# A topic without a checkpoint starts after this version.
START_VERSION = 1
ALL_FIELDS = "*"
MATCH_ALL = "*"

_CONDITION_COLUMNS = ("file_prefix", "severity", "needle")


@dataclass(frozen=True)
class Topic:
    """A subscription to the feed, defined by a filter and a field list.

    Attributes:
        topic_id: The name under which the topic's checkpoint is saved.
        query: A boolean column or Spark SQL condition; ``*`` matches every change.
        fields: Column names as a list or comma-separated string, or ``*`` for all columns.
    """

    topic_id: str
    query: Column | str = MATCH_ALL
    fields: Sequence[str] | str = ALL_FIELDS

    def select(self, changes: DataFrame) -> DataFrame:
        """Filter the changes by the topic's query and select its fields."""
        return select_topic_fields(apply_topic_filter(changes, self.query), self.fields)

    def payload_fields(self, changes: DataFrame) -> list[str]:
        """Return the listed fields without adding the change key. A payload requires at least one field."""
        if not (names := resolve_field_list(changes, self.fields)):
            raise ValueError(
                f"the field list {self.fields!r} names no field of the feed"
            )
        return names


def get_topic_folder(root: str, topic_id: str) -> str:
    """Return the topic's folder under ``root``. The id may contain letters, digits, ``_``, ``.`` and ``-``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", topic_id or ""):
        raise ValueError(f"{topic_id!r} can't serve as a topic id")
    if not root:
        raise ValueError("a topic needs a checkpoint location")
    return f"{root.rstrip('/')}/{topic_id}"


def apply_topic_filter(
    changes: DataFrame, query: Column | str = MATCH_ALL
) -> DataFrame:
    """Return the changes that match ``query``, which may reference any of their columns."""
    return (
        changes
        if isinstance(query, str) and query == MATCH_ALL
        else changes.filter(query)
    )


def select_topic_fields(
    changes: DataFrame, fields: Sequence[str] | str = ALL_FIELDS
) -> DataFrame:
    """Select the listed fields. Shard and version are always included because checkpoints depend on them."""
    names = dict.fromkeys([*CHANGE_KEY, *resolve_field_list(changes, fields)])
    return changes.select(*[exact_column(name) for name in names])


def resolve_field_list(changes: DataFrame, fields: Sequence[str] | str) -> list[str]:
    """Resolve a field list to distinct column names. Unknown names are ignored."""
    names = [
        name.strip(" ")
        for name in (fields.split(",") if isinstance(fields, str) else fields)
    ]
    if ALL_FIELDS in names:
        return changes.columns
    return [name for name in dict.fromkeys(names) if name in changes.columns]


def filter_after_start_version(changes: DataFrame) -> DataFrame:
    """Return the changes after ``START_VERSION``, which are the ones a new topic receives."""
    return changes.filter(col("doc_version") > START_VERSION)


def match_topics(changes: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per matching change and topic, including the topic's non-condition columns.

    A topic's ``file_prefix``, ``severity`` and ``needle`` are matched literally; null means no condition.
    Each distinct condition is evaluated once, and only against changes with the same join key: a hash of
    the severity and the truncated prefix. Prefix lengths are rounded down to a power of two, so each
    change generates only a few join keys.
    """
    topic_columns = [
        column for column in topics.columns if column not in _CONDITION_COLUMNS
    ]
    prefix_length = coalesce(
        F.pow(2, floor(log2(length("file_prefix")))).cast("int"), lit(0)
    )
    spec = struct(
        prefix_length.alias("head"), col("severity").isNotNull().alias("by_severity")
    )
    conditions = topics.groupBy(*_CONDITION_COLUMNS).agg(
        collect_list(struct(*topic_columns)).alias("_topics")
    )
    conditions = conditions.withColumn("_shape", spec).withColumn(
        "_offer", _offer("file_prefix", col("_shape"))
    )
    specs = [
        struct(*map(lit, row))
        for row in topics.select(spec.alias("s")).select("s.*").distinct().collect()
    ]

    exploded_spec = explode(
        array(*specs).cast("array<struct<head int, by_severity boolean>>")
    )
    keyed = changes.withColumn("_shape", exploded_spec).withColumn(
        "_offer", _offer("file_name", col("_shape"))
    )
    lookup = conditions.withColumnsRenamed(
        {"file_prefix": "_prefix", "severity": "_wanted", "needle": "_needle"}
    )
    has_severity = col("_wanted").isNull() | (col("severity") == col("_wanted"))
    has_prefix = col("_prefix").isNull() | col("file_name").startswith(col("_prefix"))
    has_substring = col("_needle").isNull() | col("message").contains(col("_needle"))
    matches = broadcast_or_salted_join(keyed, lookup.drop("_shape"), "_offer").filter(
        has_severity & has_prefix & has_substring
    )
    return matches.select(inline("_topics"), *changes.columns)


def compute_topic_coverage(changes: DataFrame, topics: DataFrame) -> DataFrame:
    """For each combination of ``topic_ids``, count the ``changes`` that match exactly those topics."""
    # Add a catch-all topic with a null id and no conditions, so unmatched changes get an empty list.
    with_catch_all = topics.unionByName(
        topics.sparkSession.range(1).select(), allowMissingColumns=True
    )
    topic_ids = sort_array(collect_set("topic_id")).alias("topic_ids")
    topics_per_change = (
        match_topics(changes, with_catch_all).groupBy(*CHANGE_KEY).agg(topic_ids)
    )
    return topics_per_change.groupBy("topic_ids").agg(count("*").alias("changes"))


def with_field_flags(topics: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``shows_<field>`` flag per field, true if the topic's ``doc_fields`` contains that field or ``*``."""
    listed_fields = split(trim("doc_fields"), " *, *")
    flags = {
        f"shows_{field}": arrays_overlap(listed_fields, lit([ALL_FIELDS, field]))
        for field in fields
    }
    return topics.withColumns(flags)


def mask_unlisted_fields(matches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields``, nulling those the topic doesn't list. Requires the flags from ``with_field_flags``."""
    masked_columns = [
        when(col(f"shows_{field}"), col(field)).alias(field) for field in fields
    ]
    return matches.select("topic_id", *CHANGE_KEY, *masked_columns)


def _offer(column: str, spec: Column) -> Column:
    """Build a join key from a file name or prefix and the severity.

    ``spec`` gives the prefix length to use (``head``) and whether to include the severity (``by_severity``).
    """
    prefix = substring(coalesce(column, lit("")), 1, spec["head"])
    return xxhash64(
        spec["head"],
        spec["by_severity"],
        prefix,
        when(spec["by_severity"], col("severity")),
    )
