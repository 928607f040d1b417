"""Read tables from a data directory with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.collection import Source, scan_collection, topic_subscribe


def get_table_source(data_dir: str, table: str) -> Source:
    """Return the source for ``table`` in the data directory."""
    return Source(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the full table as a batch DataFrame."""
    return scan_collection(spark, get_table_source(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table's files as a streaming DataFrame."""
    return topic_subscribe(spark, get_table_source(data_dir, table))


def register_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register the table as a temporary view and return the view name."""
    view_name = f"tidemark_{table}"
    read_table(spark, data_dir, table).createOrReplaceTempView(view_name)
    return view_name
