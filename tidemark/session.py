"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import MISSING, fields

from pyspark.sql import SparkSession

# DataFrame debugging captures each column's call site, which slows down jobs that replan every micro-batch.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Let AQE optimize skewed joins even when that introduces an extra shuffle.
_DEFAULT_SQL_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The Spark UI is disabled unless ``settings`` enables it."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _DEFAULT_SQL_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the SQL settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session, unsetting them on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def validate_required_settings(settings: object) -> None:
    """Raise ``ValueError`` if any settings dataclass field without a default is None or empty."""
    required_values = {
        field.name: getattr(settings, field.name)
        for field in fields(settings)
        if field.default is MISSING
    }
    missing = [
        name
        for name, value in required_values.items()
        if value is None or (isinstance(value, Sequence) and not value)
    ]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
