"""Tests for timestamp parsing and formatting."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import at, create_df, records
from tidemark.functions import timestamps
from tidemark.operators.documents import format_timestamp, parse_timestamp

TIMES = st.datetimes(datetime(2, 1, 1), datetime(9998, 12, 31))
INVALID_TIMESTAMPS = [
    "",
    "2024-01-05",
    " 2024-01-05 00:00:00",
    "2024-01-05 00:00:00\n",
    "2024-02-30 00:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "2024-01-05T00:00:00.1234567Z",
    "2024-01-05T00:00:00+0200",
    "2024-01-05T00:00:00+02:60",
    "0000-01-01 00:00:00",
    "1704067200000",
    "05/01/2024 00:00:00",
]


def values(df, column):
    return [row["value"] for row in records(df.select(column.alias("value")))]


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(TIMES, st.integers(-1439, 1439), st.sampled_from("T ")),
        min_size=20,
        max_size=40,
    )
)
def test_parse_instant_converts_any_offset_and_separator_to_utc(spark, cases):
    aware_times = [
        (dt.replace(tzinfo=timezone(timedelta(minutes=offset))), sep)
        for dt, offset, sep in cases
    ]
    df = create_df(
        spark, "text string", [(dt.isoformat(sep),) for dt, sep in aware_times]
    )
    assert values(df, timestamps.parse_instant(col("text"))) == [
        dt.astimezone(UTC).replace(tzinfo=None) for dt, _ in aware_times
    ]


def test_parse_timestamp_classifies_valid_missing_and_invalid_values(spark):
    df = create_df(
        spark,
        "time_stamp string",
        [(text,) for text in ["2024-03-10 02:30:00", None, *INVALID_TIMESTAMPS]],
    )
    assert [
        (row["parsed"], row["outcome"]) for row in records(parse_timestamp(df))
    ] == [
        (at("2024-03-10 02:30"), "ok"),
        (None, "missing"),
        *[(None, "invalid")] * len(INVALID_TIMESTAMPS),
    ]


@pytest.mark.parametrize("text", [*INVALID_TIMESTAMPS, None])
def test_instant_literal_rejects_invalid_timestamp(spark, text):
    with pytest.raises(ValueError, match="no timestamp"):
        timestamps.instant_literal(text)


def test_instant_literal_applies_utc_offset(spark):
    literal = timestamps.instant_literal("2024-01-05T01:00:00.5+02:00")
    assert values(spark.range(1), literal) == [at("2024-01-04 23:00:00.5")]


@settings(max_examples=8)
@given(st.lists(TIMES, min_size=20, max_size=40))
def test_arithmetic_and_formatting_match_python_datetime(spark, times):
    times = [*times, at("2024-03-10 02:59:59.999999"), at("1969-12-31 23:59:59.5")]
    df = create_df(spark, "time timestamp_ntz", [(t,) for t in times])
    time_col = col("time")
    epoch = at("1970-01-01")
    assert values(df, timestamps.epoch_micros(time_col)) == [
        (t - epoch) // timedelta(microseconds=1) for t in times
    ]
    assert values(df, timestamps.hour_start(time_col)) == [
        t.replace(minute=0, second=0, microsecond=0) for t in times
    ]
    assert values(df, timestamps.format_seconds(time_col)) == [
        t.isoformat(" ", "seconds") for t in times
    ]


def test_format_timestamp_defaults_to_current_utc_time(spark):
    (row,) = records(format_timestamp(spark.range(1)))
    assert abs(
        at(row["formatted"]) - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(minutes=5)
