"""Document version history and field-level diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, size, struct

from tidemark.operators.latest import CHANGE_KEY, CHANGE_ORDER
from tidemark.operators.sequences import OrderedGroups

COMPARED_FIELDS = ("file_name", "message", "time_stamp", "severity", "host")


def build_version_history(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per change, numbered per document and valid until the next is indexed."""
    versions = _versions(changes.select("id", *CHANGE_KEY, "indexed_at", *fields))
    history = (
        versions.with_position("version_no")
        .with_following("indexed_at", 1, "successors")
        .rows
    )
    return history.select(
        "id",
        "version_no",
        *CHANGE_KEY,
        col("indexed_at").alias("valid_from"),
        get("successors", 0).alias("valid_to"),
        (size("successors") == 0).alias("is_current"),
        *fields,
    )


def compute_field_changes(
    changes: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Return one row per update and changed field, with the old and new values as strings."""
    versions = _versions(
        changes.select("id", *CHANGE_KEY, struct(*fields).alias("new"))
    )
    updates = versions.with_last_known("new", "old").rows.filter(
        col("old") != col("new")
    )
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col("old")[field].cast("string").alias("old_value"),
            col("new")[field].cast("string").alias("new_value"),
        )
        for field in fields
    ]
    field_values = updates.select("id", *CHANGE_KEY, inline(array(*comparisons)))
    changed_fields = field_values.filter(~col("old_value").eqNullSafe(col("new_value")))
    return changed_fields.select(
        *CHANGE_KEY, "field_name", "id", "old_value", "new_value"
    )


def _versions(changes: DataFrame) -> OrderedGroups:
    return OrderedGroups(changes, "id", CHANGE_ORDER, drop_copies=True)
