"""Hourly volume forecasting per shard.

A forecast is the shard's recent level multiplied by the feed's weekly seasonality. Seasonality is
estimated across all shards, which is far more stable than estimating it from a single shard's history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_diff,
    explode,
    greatest,
    hour,
    lit,
    sequence,
    to_date,
    weekday,
)

from tidemark.functions.timestamps import hour_start
from tidemark.workspace import materialize

HORIZON_HOURS = 168
HALF_LIFE_DAYS = 10

# Prevents the total weight from underflowing to zero when the history contains only very old days.
_MIN_WEIGHT = 1e-100


def forecast_volume(
    changes: DataFrame, start: Column, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return ``forecast`` and ``actual_changes`` per shard and hour from ``start``, which must be a midnight.

    The model is fitted only on changes before ``start``; shards without any are not forecast.
    """
    by_hour = changes.groupBy(
        "shard", hour_start(col("indexed_at")).alias("hour_start")
    )
    hourly = materialize(
        by_hour.agg(count_distinct("doc_version").alias("changes")), "hourly-volume"
    )
    history = hourly.filter(col("hour_start") < start).select(
        "shard", "changes", to_date("hour_start").alias("day"), *_calendar_features()
    )
    day_factors = _compute_weekday_factors(history)

    hours_ahead = explode(sequence(lit(0), lit(hours - 1)))
    horizon = _compute_daily_levels(history, day_factors, start).withColumn(
        "hours_ahead", hours_ahead
    )
    forecast = (
        col("daily_level")
        * coalesce("weekday_factor", lit(1.0))
        * coalesce("hour_share", lit(0.0))
    )
    return (
        horizon.withColumn(
            "hour_start", start + col("hours_ahead") * lit(timedelta(hours=1))
        )
        .select("*", *_calendar_features())
        .join(
            day_factors.select("weekday", "weekday_factor").distinct(),
            "weekday",
            "left",
        )
        .join(_compute_hourly_shares(history), "hour", "left")
        .join(hourly, ["shard", "hour_start"], "left")
        .select(
            "shard",
            "hour_start",
            col("changes").alias("actual_changes"),
            forecast.alias("forecast"),
        )
        .fillna(0, "actual_changes")
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    """Return the share of changes for each hour of the day. The unpartitioned window covers at most 24 rows."""
    totals = history.groupBy("hour").agg(F.sum("changes").alias("changes"))
    return totals.select(
        "hour",
        (col("changes") / F.sum("changes").over(Window.partitionBy())).alias(
            "hour_share"
        ),
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each active day with its weekday's seasonal factor. The windows process only one row per day."""
    totals = history.groupBy("day", "weekday").agg(F.sum("changes").alias("changes"))
    factor = avg("changes").over(Window.partitionBy("weekday")) / avg("changes").over(
        Window.partitionBy()
    )
    return totals.withColumn("weekday_factor", factor)


def _compute_daily_levels(
    history: DataFrame, day_factors: DataFrame, start: Column
) -> DataFrame:
    """Return each shard's average daily change count, exponentially weighted toward recent days."""
    weight = greatest(
        F.pow(0.5, date_diff(to_date(start), "day") / HALF_LIFE_DAYS), lit(_MIN_WEIGHT)
    )
    weighted_days = day_factors.agg(F.sum(weight * col("weekday_factor"))).scalar()
    weighted_totals = history.groupBy("shard").agg(
        F.sum(weight * col("changes")).alias("changes")
    )
    return weighted_totals.select(
        "shard", (col("changes") / weighted_days).alias("daily_level")
    )


def _calendar_features() -> list[Column]:
    return [
        weekday(to_date("hour_start")).alias("weekday"),
        hour("hour_start").alias("hour"),
    ]
