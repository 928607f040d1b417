"""Jobs that train and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.log_lines import SEVERITIES
from tidemark.functions.predicates import is_in
from tidemark.functions.stages import is_pending
from tidemark.functions.timestamps import instant_literal
from tidemark.models import anomalies, templates, volume
from tidemark.models.replay_risk import ReplayRiskModel
from tidemark.models.severity import SeverityModel
from tidemark.sources.tables import read_table


def severity_prediction(
    spark: SparkSession, data_dir: str, training_cutoff: str = "2024-01-15 00:00:00"
) -> DataFrame:
    """Train a severity classifier on earlier labeled messages and score the rest, so that all can be routed."""
    documents_df = read_table(spark, data_dir, "log_docs")
    is_training_row = is_in("severity", *SEVERITIES) & (
        col("indexed_at") < instant_literal(training_cutoff)
    )
    predictions_df = SeverityModel.fit(documents_df.filter(is_training_row)).predict(
        documents_df.filter(~is_training_row)
    )
    return predictions_df.select("id", "severity", "predicted_severity", "confidence")


def replay_risk_scores(
    spark: SparkSession, data_dir: str, training_cutoff: str = "2024-01-15 00:00:00"
) -> DataFrame:
    """Train on files created before the cutoff and score newer files by their risk of remaining pending."""
    files_df = read_table(spark, data_dir, "replay_tracker")
    is_training_row = col("created_date") < instant_literal(training_cutoff)
    scored_df = ReplayRiskModel.fit(files_df.filter(is_training_row)).predict(
        files_df.filter(~is_training_row)
    )
    return scored_df.select("id", is_pending().alias("is_pending"), "risk")


def feed_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-01-24",
    horizon_hours: int = volume.HORIZON_HOURS,
) -> DataFrame:
    """Forecast each shard's hourly change volume from ``start_date`` onward, to plan polling capacity."""
    start = instant_literal(f"{start_date} 00:00:00")
    return volume.forecast_volume(
        read_table(spark, data_dir, "doc_changes"), start, horizon_hours
    )


def feed_anomaly_detection(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute per-host baselines for volume, error rate and latency, and flag the hours that deviate."""
    return anomalies.detect_anomalies(
        read_table(spark, data_dir, "doc_changes"), threshold
    )


def message_template_mining(
    spark: SparkSession, data_dir: str, min_variants: int = templates.MIN_VARIANTS
) -> DataFrame:
    """Cluster similar messages into templates and assign each document to one, to suggest candidate topics."""
    return templates.mine_templates(
        read_table(spark, data_dir, "log_docs"), min_variants
    )
