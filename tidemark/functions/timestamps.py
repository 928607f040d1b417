"""Timestamp parsing, truncation and formatting.

Timestamps are ``timestamp_ntz`` values in UTC. Spark's ``date_trunc``, ``date_format`` and
``to_timestamp`` depend on the session time zone, so they are avoided here.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    format_string,
    left,
    length,
    lit,
    pmod,
    substring,
    translate,
    unix_micros,
    when,
)

from tidemark.functions.numbers import int_divide

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_INSTANT_PATTERN = (
    rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?(?:Z|{_OFFSET_PATTERN})?"
)
_OFFSET_LENGTH = len("+00:00")
_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")

MICROSECOND = timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse ``text`` into a UTC timestamp, or null if it is not exactly a valid date and time.

    The format is ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, up to six optional fractional digits
    and an optional ``Z``, ``+HH:mm`` or ``-HH:mm``. Values without an offset are treated as UTC.
    """
    suffix = substring(text, -_OFFSET_LENGTH, _OFFSET_LENGTH)
    has_offset = ~text.endswith("Z") & substring(suffix, 1, 1).isin("+", "-")
    offset_minutes = substring(suffix, 2, 2).try_cast("int") * 60 + substring(
        suffix, 5, 2
    ).try_cast("int")
    offset = when(suffix.startswith("-"), -offset_minutes).otherwise(
        offset_minutes
    ) * lit(timedelta(minutes=1))
    utc_timestamp = (
        left(text, length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz") - offset
    )
    instant = when(has_offset, utc_timestamp).otherwise(text.try_cast("timestamp_ntz"))
    return when(text.rlike(rf"\A{_INSTANT_PATTERN}\z"), instant)


def parse_seconds(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_seconds(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, _SECONDS_LENGTH)


def format_epoch_millis(millis: Column) -> Column:
    """Format non-negative epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    formatted = format_seconds(_epoch() + millis * lit(timedelta(milliseconds=1)))
    return concat(
        translate(formatted, " ", "T"), format_string(".%03dZ", millis % 1000)
    )


def instant_literal(text: str) -> Column:
    """Build a timestamp literal from user input, in any format that ``parse_instant`` accepts.

    Raises:
        ValueError: if ``text`` is not a valid timestamp.
    """
    if not isinstance(text, str) or not re.fullmatch(_INSTANT_PATTERN, text):
        raise ValueError(f"{text!r} is no timestamp: expected yyyy-MM-dd HH:mm:ss")
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is no timestamp: {error}") from error
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def now() -> Column:
    """Return the query start time in UTC."""
    return _epoch() + unix_micros(current_timestamp()) * lit(MICROSECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return int_divide(end - start, lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch."""
    return timestamp - pmod(
        epoch_micros(timestamp), lit(interval // MICROSECOND)
    ) * lit(MICROSECOND)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return floor_time(timestamp, timedelta(hours=1))


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")
