"""Hourly anomaly detection on each host's change volume, error rate and indexing delay.

Each metric is transformed into a score that is approximately standard normal in typical hours, and is then
scaled by the host's own dispersion. Baselines and dispersions use medians where possible, so that the
anomalies themselves don't bias them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asin,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    log1p,
    median,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sqrt,
    to_date,
    try_divide,
    weekday,
    when,
)

from tidemark.functions.log_lines import is_error
from tidemark.functions.numbers import int_divide
from tidemark.functions.timestamps import MICROSECOND, epoch_micros, hour_start
from tidemark.operators.feed import compute_first_index_delays
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.latest import CHANGE_KEY
from tidemark.workspace import materialize

ANOMALY_THRESHOLD = 4.0
# A feed-wide gap of at least this length is reported as one finding instead of one per host and hour.
LONG_OUTAGE_THRESHOLD = timedelta(days=14)

# Minimum documents per hour for a reliable estimate of error rate and delay.
_MIN_DOCUMENTS = 5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
_MIN_LOG_DELAY_SPREAD = 0.5
_MEDIAN_ACCURACY = 200


def detect_anomalies(
    changes: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return observed metrics, baselines and ``findings`` for each host and hour that has changes or is anomalous.

    The findings are ``volume_spike``, ``volume_drop``, ``error_surge`` and ``slow_indexing``. A feed-wide gap of at
    least ``LONG_OUTAGE_THRESHOLD`` yields one ``feed_outage`` row with a null host and its duration in ``hours``.
    """
    observed = materialize(_aggregate_by_host_hour(changes), "host-hours")
    host_hours = _with_expected_volume(observed)

    # Each window partition has one row per hour, regardless of the host's volume.
    host_window = Window.partitionBy("host")
    log_delay = when(
        col("timed") >= _MIN_DOCUMENTS, log1p(greatest("median_delay_s", lit(0.0)))
    )
    with_baselines = host_hours.withColumns(
        {
            "usual_error_share": F.sum("errors").over(host_window)
            / F.sum("changes").over(host_window),
            "usual_delay_s": median("median_delay_s").over(host_window),
        }
    )
    residuals = with_baselines.withColumns(
        {
            "volume_score": 2
            * (sqrt(col("changes") + 3 / 8) - sqrt(col("expected_changes") + 3 / 8)),
            "error_score": _proportion_z_score(
                "errors", "changes", "usual_error_share"
            ),
            "delay_score": log_delay - log1p(greatest("usual_delay_s", lit(0.0))),
        }
    )
    min_scales = {
        "volume_score": 1.0,
        "error_score": 1.0,
        "delay_score": _MIN_LOG_DELAY_SPREAD,
    }
    mad = {
        score: median(when(col("is_active"), F.abs(score))).over(host_window)
        for score in min_scales
    }
    scores = residuals.withColumns(
        {
            score: col(score) / greatest(mad[score] / _MAD_PER_SIGMA, lit(min_scale))
            for score, min_scale in min_scales.items()
        }
    )

    conditions = {
        "volume_spike": col("volume_score") >= threshold,
        "volume_drop": col("volume_score") <= -threshold,
        "error_surge": col("error_score") >= threshold,
        "slow_indexing": col("delay_score") >= threshold,
    }
    findings = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    flagged = scores.withColumn("findings", findings).withColumn(
        "is_anomaly", size("findings") > 0
    )
    hourly = flagged.filter((col("changes") > 0) | col("is_anomaly")).select(
        "host",
        "hour_start",
        "changes",
        "expected_changes",
        "errors",
        "usual_error_share",
        "median_delay_s",
        "usual_delay_s",
        *min_scales,
        "findings",
        "is_anomaly",
        lit(1).alias("hours"),
    )
    return hourly.unionByName(_find_long_outages(observed), allowMissingColumns=True)


def _find_long_outages(observed: DataFrame) -> DataFrame:
    """Return one row per long feed outage. The unpartitioned window only processes one row per active hour."""
    hour = timedelta(hours=1)
    micros = epoch_micros(col("hour_start"))
    gap_hours = (
        int_divide(
            lead(micros).over(Window.orderBy("hour_start")) - micros,
            lit(hour // MICROSECOND),
        )
        - 1
    )
    gaps = observed.select("hour_start").distinct().withColumn("hours", gap_hours)
    return gaps.filter(col("hours") >= LONG_OUTAGE_THRESHOLD // hour).select(
        (col("hour_start") + lit(hour)).alias("hour_start"),
        lit(0).alias("changes"),
        array(lit("feed_outage")).alias("findings"),
        lit(True).alias("is_anomaly"),
        "hours",
    )


def _aggregate_by_host_hour(changes: DataFrame) -> DataFrame:
    """Aggregate volume, errors and median delay by host and hour.

    Volume and errors count deduplicated changes. Delay covers only new documents, because updates arrive late.
    """
    group_keys = ["host", hour_start(col("indexed_at")).alias("hour_start")]
    deduplicated = (
        changes.filter(col("host").isNotNull())
        .select(*CHANGE_KEY, *group_keys, is_error().alias("is_error"))
        .distinct()
    )
    counts = deduplicated.groupBy("host", "hour_start").agg(
        count("*").alias("changes"), count_if("is_error").alias("errors")
    )
    median_delay = (percentile_approx("delay", 0.5, _MEDIAN_ACCURACY) / 1e6).alias(
        "median_delay_s"
    )
    delays = (
        compute_first_index_delays(changes)
        .groupBy(*group_keys)
        .agg(count("delay").alias("timed"), median_delay)
    )
    return counts.join(delays, ["host", "hour_start"], "left")


def _with_expected_volume(observed: DataFrame) -> DataFrame:
    """Gap-fill each host's hours and add ``expected_changes``, its share of the feed's seasonal baseline.

    ``is_active`` marks a host's hours up to its last change. Only those hours contribute to its baseline.
    """
    feed_hours = broadcast_if_small(_build_hourly_baseline(observed))

    # Expand each observed hour with the empty hours that follow, up to the host's next observation or the period end.
    host_window = Window.partitionBy("host")
    fill_end = least(
        lead("hour_no").over(host_window.orderBy("hour_no")) - 1, "period_end"
    )
    runs = observed.join(feed_hours, "hour_start").withColumn(
        "run", sequence("hour_no", fill_end)
    )
    metrics = [
        column for column in observed.columns if column not in ("host", "hour_start")
    ]
    filled = (
        runs.select("host", *metrics, posexplode("run").alias("hours_later", "hour_no"))
        .withColumns(
            {metric: when(col("hours_later") == 0, col(metric)) for metric in metrics}
        )
        .fillna(0, ["changes", "errors", "timed"])
        .join(feed_hours, "hour_no")
        .withColumn(
            "is_active",
            col("hour_no")
            <= F.max(when(col("changes") > 0, col("hour_no"))).over(host_window),
        )
    )
    baseline_total = F.sum(when(col("is_active"), col("usual_total"))).over(host_window)
    host_share = coalesce(
        try_divide(F.sum("changes").over(host_window), baseline_total), lit(0.0)
    )
    return filled.withColumn("expected_changes", col("usual_total") * host_share)


def _build_hourly_baseline(observed: DataFrame) -> DataFrame:
    """Return every hour of the feed's active periods with ``usual_total``, the median volume for that hour of the week.

    A gap of at least ``LONG_OUTAGE_THRESHOLD`` ends a period, so an outlier timestamp adds only one hour.
    The windows here only process one row per hour.
    """
    hour = timedelta(hours=1)
    hour_index = int_divide(epoch_micros(col("hour_start")), lit(hour // MICROSECOND))
    totals = (
        observed.groupBy("hour_start")
        .agg(F.sum("changes").alias("total"))
        .withColumn("hour_no", hour_index)
    )
    gap = lead("hour_no").over(Window.orderBy("hour_no")) - col("hour_no")
    with_gaps = totals.withColumn(
        "bridged", when(gap <= LONG_OUTAGE_THRESHOLD // hour, gap)
    )
    period_end = F.min(when(col("bridged").isNull(), col("hour_no"))).over(
        Window.orderBy(desc("hour_no"))
    )
    hour_offset = explode(sequence(lit(0), coalesce(col("bridged") - 1, lit(0))))
    hours = (
        with_gaps.withColumn("period_end", period_end)
        .withColumn("later", hour_offset)
        .select(
            (col("hour_start") + col("later") * lit(hour)).alias("hour_start"),
            (col("hour_no") + col("later")).alias("hour_no"),
            when(col("later") == 0, col("total")).otherwise(0).alias("total"),
            "period_end",
        )
    )
    hour_of_week_window = Window.partitionBy(
        weekday(to_date("hour_start")), F.hour("hour_start")
    )
    return hours.withColumn(
        "usual_total", median("total").over(hour_of_week_window)
    ).drop("total")


def _proportion_z_score(successes: str, trials: str, baseline_rate: str) -> Column:
    """Return the z-score of a binomial proportion against its baseline, using the variance-stabilizing arcsine transform."""
    proportion = (col(successes) + 3 / 8) / (col(trials) + 3 / 4)
    score = (
        2
        * sqrt(col(trials) + 1 / 2)
        * (asin(sqrt(proportion)) - asin(sqrt(baseline_rate)))
    )
    return when(col(trials) >= _MIN_DOCUMENTS, score)
