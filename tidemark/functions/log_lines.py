"""Column expressions derived from log document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, substring_index, when

from tidemark.functions.timestamps import micros_between, parse_instant

# Fields that the main job loads from the collection at startup.
SNAPSHOT_FIELDS = ("file_name", "message", "time_stamp")

SEVERITIES = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
ERROR_SEVERITIES = ("ERROR", "FATAL")

# Matches a whole ASCII alphanumeric token containing at least one digit. The lookbehind and possessive
# quantifiers keep matching time linear on long runs of letters.
_IDENTIFIER_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def is_error() -> Column:
    """Check whether the severity is exactly ERROR or FATAL. Returns null if the severity is null."""
    return col("severity").isin(*ERROR_SEVERITIES)


def severity_class() -> Column:
    """Return the severity if it is in ``SEVERITIES``, otherwise ``OTHER``."""
    return when(col("severity").isin(*SEVERITIES), col("severity")).otherwise("OTHER")


def event_time() -> Column:
    """Return the time the line was logged, or null if ``time_stamp`` cannot be parsed."""
    return parse_instant(col("time_stamp"))


def indexing_delay() -> Column:
    """Return the microseconds from event time to indexing. Can be negative if the host's clock is ahead."""
    return micros_between(event_time(), col("indexed_at"))


def first_line(text: Column) -> Column:
    """Return the text before the first line feed or carriage return."""
    return substring_index(substring_index(text, "\n", 1), "\r", 1)


def mask_identifiers(text: Column) -> Column:
    """Replace every number and every word containing a digit with ``#``."""
    return regexp_replace(text, _IDENTIFIER_PATTERN, "#")
