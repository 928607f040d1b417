"""Null-safe predicates for topic queries.

These follow search engine semantics rather than SQL's: a predicate on a missing field is false and its
negation is true. They never return null, so they can be combined freely with ``&``, ``|`` and ``~``.
Text is matched literally, without wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, lit


def is_in(field: str, *values: object) -> Column:
    """Check whether the field equals one of ``values``."""
    return _is_not_null(field) & col(field).isin(*values)


def starts_with(field: str, prefix: str) -> Column:
    """Check whether the field starts with ``prefix``."""
    return _is_not_null(field) & col(field).startswith(prefix)


def contains(field: str, substring: str, *, ignore_case: bool = False) -> Column:
    """Check whether the field contains ``substring``. ``ignore_case`` applies to ASCII letters only."""
    if not ignore_case:
        return _is_not_null(field) & col(field).contains(substring)
    escaped = "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in substring
    )
    return _is_not_null(field) & col(field).rlike(f"(?i){escaped}")


def in_range(field: str, low: object, high: object) -> Column:
    """Check whether the field is between ``low`` and ``high``, inclusive."""
    return _is_not_null(field) & col(field).between(low, high)


def holds(field: str, element: object) -> Column:
    """Check whether the array field contains ``element``."""
    return coalesce(array_contains(field, element), lit(False))


def _is_not_null(field: str) -> Column:
    # Unlike wrapping the whole predicate in coalesce, this allows predicate pushdown to the Parquet scan.
    return col(field).isNotNull()
